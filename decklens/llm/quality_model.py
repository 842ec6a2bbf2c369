"""Quality classifier: a convolutional network over the bytes of a text, in numpy.

Every byte becomes a few learned numbers, and one more input marks bytes that
repeat a recent run. Learned filters look at chunks of ``2 * BLOCK`` bytes that
start every ``BLOCK`` bytes and so overlap by half and cover the whole text. The
strongest response of each filter anywhere in the text goes into a logistic
combination, which gives one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm.words import text_bytes

BLOCK = 8
WIDTH = 4
FILTERS = 32
#: Labelled texts that the network learns from, the ones with the least hash of their id, and their greatest length.
SAMPLE, SAMPLE_BYTES = 6000, 50_000
EPOCHS = 12
#: How far back a run of four bytes counts as a repetition.
LAGS = range(2, 25)
#: Bytes of one text that are scored at once.
PIECE = 1 << 18


@dataclass
class QualityModel:
    """Byte values, filters over two neighbouring blocks, and the weights of their strongest responses."""

    embed: np.ndarray
    left: np.ndarray
    right: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: np.ndarray) -> float:
        """Probability that a text of UTF-8 bytes is of good quality."""
        peak = np.zeros(FILTERS, np.float32)
        for at in range(0, max(len(text), 1), PIECE):
            # Some bytes before the piece tell repetitions in it, and its last chunk reaches into the next block.
            lead = min(at, 4 * BLOCK)
            x = blocks(self.embed, text[at - lead : at + PIECE + BLOCK])[lead // BLOCK :][: PIECE // BLOCK + 1]
            peak = np.maximum(peak, self.responses(x).max(axis=0))
        return float(1 / (1 + np.exp(-np.float64(peak @ self.weights + self.bias[0]))))

    def responses(self, x: np.ndarray) -> np.ndarray:
        return x[:-1] @ self.left + x[1:] @ self.right + self.shift


def repeats(text: np.ndarray) -> np.ndarray:
    """1 at each byte whose last four bytes also occur up to 24 bytes earlier."""
    out = np.zeros(len(text), bool)
    if len(text) > 8:
        wide = text.astype(np.uint32)
        runs = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
        for lag in LAGS:
            out[3 + lag :] |= runs[lag:] == runs[:-lag]
    return out


def padded(text: np.ndarray) -> np.ndarray:
    """The text with a block of zeros at its end and up to the next full block, so every byte lies in two chunks or one."""
    return np.concatenate([text, np.zeros(BLOCK + -len(text) % BLOCK + BLOCK * (len(text) == 0), np.uint8)])


def blocks(embed: np.ndarray, text: np.ndarray) -> np.ndarray:
    """One row of inputs per block of the padded text."""
    text = padded(text)
    inputs = np.empty((len(text), WIDTH + 1), np.float32)
    inputs[:, :WIDTH] = embed[text]
    inputs[:, WIDTH] = repeats(text)
    return inputs.reshape(-1, BLOCK * (WIDTH + 1))


def train(texts: list[bytes], labels: list[int], seed: int = 0) -> QualityModel:
    """Fit the network by stochastic gradient steps (Adam); only the strongest chunk of each filter passes its gradient on."""
    rng = np.random.default_rng(seed)
    inputs = BLOCK * (WIDTH + 1)
    m = QualityModel(
        rng.normal(0, 0.5, (256, WIDTH)).astype(np.float32), rng.normal(0, 0.15, (inputs, FILTERS)).astype(np.float32),
        rng.normal(0, 0.15, (inputs, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.1, FILTERS).astype(np.float32), np.full(1, np.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1)), np.float32))
    names = [f.name for f in fields(m)]
    moments = {k: (np.zeros_like(getattr(m, k)), np.zeros_like(getattr(m, k))) for k in names}
    data = [np.frombuffer(t, np.uint8) for t in texts]
    step, each = 0, np.arange(FILTERS)
    for epoch in range(EPOCHS):
        order = rng.permutation(len(data))
        for at in range(0, len(order), 32):
            grads = {k: np.zeros_like(getattr(m, k)) for k in names}
            batch = order[at : at + 32]
            for i in batch:
                x = blocks(m.embed, data[i])
                r = m.responses(x)
                top = r.argmax(axis=0)
                peak = np.maximum(r[top, each], 0)
                error = 1 / (1 + np.exp(-(peak @ m.weights + m.bias[0]))) - labels[i]
                grads["weights"] += error * peak
                grads["bias"] += error
                back = error * m.weights * (peak > 0)
                grads["shift"] += back
                grads["left"] += x[top].T * back
                grads["right"] += x[top + 1].T * back
                text = padded(data[i]).reshape(-1, BLOCK)
                for side, filters in ((top, m.left), (top + 1, m.right)):
                    to_bytes = (filters * back).T.reshape(FILTERS, BLOCK, WIDTH + 1)[:, :, :WIDTH]
                    np.add.at(grads["embed"], text[side], to_bytes)
            step += 1
            rate = 0.01 * (1 - epoch / EPOCHS)
            for k in names:
                first, second = moments[k]
                g = grads[k] / len(batch) + 1e-4 * getattr(m, k) * (k != "bias")
                first += 0.1 * (g - first)
                second += 0.001 * (g * g - second)
                getattr(m, k)[...] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return m


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel | None:
    """A network from ``documents(doc_id, text)`` and ``labels(doc_id, quality)``; None where no text has a label.

    Learns from at most ``SAMPLE`` texts of at most ``SAMPLE_BYTES`` bytes.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))  # at most SAMPLE narrow rows
    rows = documents.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_BYTES).join(chosen, "doc_id")
    rows = rows.orderBy("doc_id", "text").limit(SAMPLE).select("text", "quality").toPandas()
    return train([t.encode() for t in rows["text"]], [int(q > 0) for q in rows["quality"]]) if len(rows) else None


def score_quality(spark: SparkSession, documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """``documents`` with ``score``, the probability of good quality, from ``text`` alone.

    Null and empty texts get the score of a text without bytes; without a model
    every score is 0.5. An input column named ``score`` is replaced.
    """
    documents = documents.drop("score")
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            scores = [0.5 if model is None else model.score(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return documents.mapInArrow(score, documents.withColumn("score", F.lit(0.0)).schema)
