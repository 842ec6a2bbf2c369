"""Toxicity classifier: a factorization machine over hashed terms.

A text is the set of its terms: runs of letters and digits, a-z for A-Z, and the beginnings of
longer ones, which inflected and compound forms share. Each is hashed to a bucket. Its score adds a weight for every term and, for every pair of terms, the product of
their learned vectors. So two terms can be harmless alone and toxic together, such as an
insult and the name of a group, which a sum of weights can't express. The pairs cost no more
than the terms: the sum over all pairs is half of (sum of vectors)^2 - sum of (vectors^2).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm.words import FOLDED, hash_spans, hashed_words, mix, row_groups, text_bytes

BUCKET_BITS = 20
#: Bytes of a word's beginnings that are terms of their own.
STEMS = (4, 6)
#: Length of the vector of a term.
FACTORS = 4
#: Labelled texts that the machine learns from, the ones with the least hash of their id, and their greatest length.
SAMPLE, SAMPLE_BYTES = 8000, 50_000
#: How many terms without meaning take part in the training by chance, on average and at most.
NOISE_TERMS = 1
STEPS, RATE = 200, 0.3
#: Cost of each unit of a weight or vector, in units of a text's loss.
PENALTY = 0.1

_TERM_BYTE = np.full(256, ord(" "), np.uint8)
for _byte in [*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]:
    _TERM_BYTE[_byte] = _byte


@dataclass
class ToxicityModel:
    """Terms by bucket in rising order, with their weights and vectors."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def places(self, buckets: np.ndarray) -> np.ndarray:
        """Places of the known ones among some buckets."""
        at = np.minimum(np.searchsorted(self.terms, buckets), len(self.terms) - 1)
        return at[self.terms[at] == buckets] if len(self.terms) else at[:0]

    def score(self, buckets: np.ndarray) -> float:
        """Probability that a text with these terms is toxic."""
        at = self.places(buckets)
        return float(1 / (1 + np.exp(-np.clip(self.bias + margin(self.weights[at], self.vectors[at]), -500, 500))))


def margin(weights: np.ndarray, vectors: np.ndarray) -> float:
    """What the terms of one text and all their pairs add to its score."""
    total = vectors.sum(axis=0)
    return weights.sum() + (total @ total - (vectors * vectors).sum()) / 2


def term_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct buckets of each text's terms; none for a null or empty text."""
    data, offsets = text_bytes(texts)
    for first, last in row_groups(offsets):
        words = hashed_words(_TERM_BYTE[data[offsets[first] : offsets[last]]], offsets[first : last + 1] - offsets[first])
        terms = [words.hashes]
        for length in STEMS:
            longer = words.ends - words.starts > length
            stems = np.zeros(len(longer), np.uint64)
            stems[longer] = mix(hash_spans(words.data, words.starts[longer], words.starts[longer] + length, FOLDED) + np.uint64(length))
            terms.append(np.where(longer, stems, words.hashes))
        buckets = (np.stack(terms) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        for i in range(last - first):
            yield np.unique(buckets[:, words.rows[i] : words.rows[i + 1]])


def telling_terms(texts: list[np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """Terms whose share of toxic texts differs from that of all texts by more than chance gives the most telling of meaningless terms."""
    terms, place, counts = np.unique(np.concatenate([*texts, np.zeros(0, np.int32)]), return_inverse=True, return_counts=True)
    toxic = np.bincount(place, np.repeat(wanted, [len(t) for t in texts]), len(terms))
    all_toxic = (wanted.sum() + 1) / (len(wanted) + 2)
    share = toxic / counts
    with np.errstate(divide="ignore", invalid="ignore"):
        distance = np.nan_to_num(share * np.log(share / all_toxic)) + np.nan_to_num((1 - share) * np.log((1 - share) / (1 - all_toxic)))
    return terms[counts * distance > np.log(max(len(terms), 1) / NOISE_TERMS)]


def train(texts: list[np.ndarray], labels: list[int], seed: int = 0) -> ToxicityModel:
    """Fit the machine to term sets by gradient steps over all of them, each followed by a pull of ``PENALTY`` to zero.

    Only ``telling_terms`` take part, and the pull makes what explains one or two mislabelled texts cost more than it gains.
    """
    wanted = np.array(labels, np.float64)
    terms = telling_terms(texts, wanted)
    bias = float(np.log((wanted.sum() + 1) / (len(labels) - wanted.sum() + 1)))
    m = ToxicityModel(terms, np.zeros(len(terms)), np.random.default_rng(seed).normal(0, 0.05, (len(terms), FACTORS)), bias)
    known = [m.places(t) for t in texts]
    term, text = np.concatenate([*known, np.zeros(0, np.int64)]), np.repeat(np.arange(len(known)), [len(k) for k in known])
    by_text = lambda values: np.bincount(text, values, len(known))
    by_term = lambda values: np.bincount(term, values, len(terms))
    parameters = [m.weights, *m.vectors.T]
    squares = [np.full(len(terms), 1e-6) for _ in parameters]
    for _ in range(STEPS):
        totals = [by_text(v[term]) for v in m.vectors.T]
        scores = m.bias + by_text((m.weights - (m.vectors**2).sum(axis=1) / 2)[term]) + sum(t * t for t in totals) / 2
        error = 1 / (1 + np.exp(-np.clip(scores, -500, 500))) - wanted
        of_term = by_term(error[text])
        gradients = [of_term, *(by_term((error * t)[text]) - of_term * v for t, v in zip(totals, m.vectors.T))]
        for values, gradient, seen in zip(parameters, gradients, squares):
            seen += gradient**2
            step = RATE / np.sqrt(seen)
            moved = values - step * gradient
            values[:] = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
        m.bias -= error.mean()
    used = (m.weights != 0) | (m.vectors != 0).any(axis=1)
    return ToxicityModel(terms[used], m.weights[used], m.vectors[used], m.bias)


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A machine from ``documents(doc_id, text)`` and ``labels(doc_id, toxic)``; None where no text has a label.

    Learns from at most ``SAMPLE`` texts of at most ``SAMPLE_BYTES`` bytes. Where a document has several labels,
    toxic counts. Repeated documents count once each; null labels and ids are ignored.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))  # at most SAMPLE narrow rows
    rows = documents.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_BYTES).join(chosen, "doc_id")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array(list(term_sets(batch["text"])), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], sets], ["doc_id", "toxic", "terms"])

    rows = rows.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text").mapInArrow(terms, "doc_id long, toxic int, terms array<int>")
    rows = rows.orderBy("doc_id", "terms").limit(SAMPLE).toPandas()
    return train([np.asarray(t, np.int32) for t in rows["terms"]], [int(t > 0) for t in rows["toxic"]]) if len(rows) else None


def score_toxicity(spark: SparkSession, documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``documents`` with ``score``, the probability that a document is toxic, from the whole of ``text`` alone.

    Null and empty texts, and texts without a known term, get the score of a text without terms; without a model
    every score is 0.5. Repeated rows get equal scores, other columns pass unchanged, and an input column named
    ``score`` is replaced.
    """
    documents = documents.drop("score")
    shared = spark.sparkContext.broadcast(model)  # at most 2^BUCKET_BITS terms

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = [0.5 if model is None else model.score(terms) for terms in term_sets(batch["text"])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return documents.mapInArrow(score, documents.withColumn("score", F.lit(0.0)).schema)
