"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts of up to three bytes with the counts of
what followed them. A byte's probability comes from the longest context known to
the language; a byte never seen there escapes to the next shorter context, with
the probability that as many novel bytes as so far follow (method C), and with
the bytes excluded that the longer context would have predicted. A text belongs
to the language whose frozen statistics encode it in the fewest bits. Letters
A-Z count as a-z, digits as 0 and white space as a space, and all bytes that no
sampled text holds count as one.

The statistics are computed once and laid out as a table of code lengths by
context and next byte, so a text costs a few array lookups per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklens.llm.tables import free_name, limit_batches
from decklens.llm.words import PIECE_BYTES, SPACES, text_bytes

#: Labelled texts per language from which the statistics come (those with the least hash of their id).
SAMPLE = 1000
#: Contexts of three bytes with statistics of their own, the most frequent ones; others use two bytes.
MOST_CONTEXTS = 20_000

UNDETERMINED = "und"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[48:58] = 48
_FOLD[list(SPACES)] = 32
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True


@dataclass
class LanguageModel:
    """Code lengths in bits: ``bits[contexts[three symbols] * symbols + next symbol]`` has one column per language."""

    languages: list[str]
    symbol: np.ndarray
    symbols: int
    contexts: np.ndarray
    bits: np.ndarray

    def text_bits(self, text: np.ndarray) -> np.ndarray:
        """Code length of one text (UTF-8 bytes) in every language; a text starts as if after spaces."""
        total = np.zeros(len(self.languages))
        codes = np.full(3, self.symbol[32], np.int32)
        for at in range(0, len(text), PIECE_BYTES):
            codes = np.concatenate([codes[-3:], self.symbol[text[at : at + PIECE_BYTES]]])
            history = (codes[:-3] * self.symbols + codes[1:-2]) * self.symbols + codes[2:-1]
            total += self.bits[self.contexts[history] * self.symbols + codes[3:]].sum(axis=0, dtype=np.float64)
        return total


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run of four folded bytes occurs, per language; three spaces stand before a text."""
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        for i, lang in enumerate(batch["lang"].to_pylist()):
            codes = np.concatenate([np.full(3, 32, np.uint32), _FOLD[data[offsets[i] : offsets[i + 1]]]]).astype(np.uint32)
            runs, n = np.unique(codes[:-3] << 24 | codes[1:-2] << 16 | codes[2:-1] << 8 | codes[3:], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(runs), pa.string()), pa.array(runs.astype(np.int64)), pa.array(n)], ["lang", "run", "n"])


def _with_escapes(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of the next symbol (axis 1) from a context's counts and those of the next shorter context."""
    total, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
    novel = np.where(counts > 0, 0.0, shorter)
    left = novel.sum(axis=1, keepdims=True)
    escape = np.where(left > 0, kinds / np.maximum(total + kinds, 1), 0.0)
    seen = counts / np.maximum(total, 1) * (1 - escape)
    return np.where(total > 0, seen + escape * novel / np.where(left > 0, left, 1), shorter)


def build_model(counts: list[tuple[str, int, int]]) -> LanguageModel:
    """Context trees from ``(language, run of four folded bytes, count)``."""
    languages = sorted({lang for lang, _, _ in counts})
    runs = np.array([run for _, run, _ in counts], np.int64)
    of = np.array([languages.index(lang) for lang, _, _ in counts], np.int64)
    n = np.array([c for _, _, c in counts], np.float64)
    parts = np.stack([runs >> 24, runs >> 16 & 255, runs >> 8 & 255, runs & 255])
    known = np.union1d(np.unique(parts), [32])
    symbols = len(known) + 1  # the last stands for every byte that no sampled text holds
    symbol = np.full(256, symbols - 1, np.int32)
    symbol[known] = np.arange(len(known))
    symbol = symbol[_FOLD]
    a, b, c, d = symbol[parts]
    size = len(languages)

    def table(context: np.ndarray, contexts: int) -> np.ndarray:
        out = np.zeros((contexts, symbols, size))
        np.add.at(out, (context, d, of), n)
        return out

    shortest = _with_escapes(table(np.zeros_like(c), 1), np.full((1, symbols, size), 1 / symbols))
    one = _with_escapes(table(c, symbols), np.repeat(shortest, symbols, axis=0))
    pairs, pair_of = np.unique(b * symbols + c, return_inverse=True)
    two = _with_escapes(table(pair_of, len(pairs)), one[pairs % symbols])
    triples, triple_of = np.unique((a * symbols + b) * symbols + c, return_inverse=True)
    frequent = np.sort(np.argsort(-np.bincount(triple_of, n), kind="stable")[:MOST_CONTEXTS])
    place = np.full(len(triples), -1)
    place[frequent] = np.arange(len(frequent))
    inside = place[triple_of] >= 0
    counts_three = np.zeros((len(frequent), symbols, size))
    np.add.at(counts_three, (place[triple_of][inside], d[inside], of[inside]), n[inside])
    pair_place = np.full(symbols**2, -1)
    pair_place[pairs] = np.arange(len(pairs))
    three = _with_escapes(counts_three, two[pair_place[triples[frequent] % symbols**2]])

    by_pair = np.where(pair_place >= 0, symbols + pair_place, np.arange(symbols**2) % symbols)
    contexts = np.tile(by_pair.astype(np.int32), symbols)
    contexts[triples[frequent]] = symbols + len(pairs) + np.arange(len(frequent))
    bits = -np.log2(np.concatenate([one, two, three])).astype(np.float32)
    return LanguageModel(languages, symbol, symbols, contexts, np.ascontiguousarray(bits.reshape(-1, size)))


def fit_languages(spark: SparkSession, labelled: DataFrame) -> LanguageModel | None:
    """A model from ``labelled(doc_id, text, lang)``; rows without text or language are ignored, none at all give None.

    Only the counts of byte runs reach the driver, never texts. Their number is
    bounded by ``SAMPLE`` texts per language.
    """
    limit_batches(spark)
    labelled = labelled.where("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("lang", "doc_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE)
    chosen = F.broadcast(chosen.select("lang", "doc_id").distinct())  # at most SAMPLE ids per language
    sample = labelled.select("lang", "doc_id", "text").join(chosen, ["lang", "doc_id"], "left_semi").select("lang", "text")
    counts = sample.mapInArrow(_count_windows, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    rows = counts.orderBy("lang", "run").toPandas()
    return build_model(list(rows.itertuples(index=False, name=None))) if len(rows) else None


def identify_languages(spark: SparkSession, documents: DataFrame, model: LanguageModel | None,
                       names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, both from ``text`` alone.

    ``score`` is the probability of the language given the text, each language
    being as likely beforehand. A null text, one without any letter, and every
    text where nothing was learned are ``und`` with score 0. Input columns that
    carry one of the two names, which the caller may change, are replaced.
    """
    limit_batches(spark)
    documents = documents.drop(*names)
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            languages, scores = [], []
            for begin, end in zip(offsets[:-1], offsets[1:]):
                text = data[begin:end]
                if model is None or not (_ASCII_LETTER[text].any() or any(map(str.isalpha, text.tobytes().decode()))):
                    languages.append(UNDETERMINED), scores.append(0.0)
                    continue
                bits = model.text_bits(text)
                best = int(bits.argmin())
                languages.append(model.languages[best])
                scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
            added = [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *names])

    schema = documents.withColumns({names[0]: F.lit(""), names[1]: F.lit(0.0)}).schema
    return documents.mapInArrow(predict, schema)


def keep_identified(spark: SparkSession, documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents written in some language, which replaces ``lang`` where there is that column; texts without a letter go.

    Repeated rows stay, and other columns pass unchanged. Where nothing was learned, every text with a letter stays as it is.
    """
    if model is None:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    names = free_name(documents.columns, "lang_pred"), free_name(documents.columns, "score")
    named = identify_languages(spark, documents, model, names).where(F.col(names[0]) != UNDETERMINED)
    return named.select(*(F.col(names[0]).alias(c) if c == "lang" else F.col(f"`{c}`") for c in documents.columns))
