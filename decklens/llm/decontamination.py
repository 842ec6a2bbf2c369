"""Benchmark decontamination by template canonicalisation.

Words that a question can be re-parameterised with become typed placeholders: a
word with a digit is a number, a capitalised word inside a sentence a name, and a
word of ``UNITS`` a unit; a run of placeholders of one type is one placeholder, so
names of one and of two words are alike. Every run of ``WINDOW`` words of this template is hashed
and joined with the runs of all benchmark items, so a copy with other numbers,
names or units still meets its original. Matches of one copy lie on one diagonal
(the same distance between the places in text and item), or on neighbouring ones
where words were inserted or left out. A copy counts if it covers enough of the item
and its slots are consistent: whatever stands for one word of the item is the same
everywhere in the copy. The item's first and last word are free of that, as in a text
they may run on into what stands beside the copy.

An item with at most one such run, because it is short or mostly numbers and names,
is also looked for word by word as a whole. If it is short only because runs of
placeholders count as one, its whole template is looked for too.

The windows of the corpus are not shuffled: a bit table of fixed size, set by the
benchmark's windows, first drops those that cannot match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklens.llm.tables import broadcast_if_small, limit_batches, same_document
from decklens.llm.words import FOLDED, hash_spans, mix, row_groups, text_bytes, windows, word_spans
from decklens.sources.sinks import materialize

WINDOW = 8
#: Words of a window that must not be placeholders, so that it says something.
LITERALS = 4
#: Share of an item's distinct windows that a copy must cover, in percent.
COVERED = 50
#: How far the diagonals of one copy may lie apart from its main one, in words.
SHIFT = 8
#: Bits of the table that windows of the corpus are first looked up in.
TABLE_BITS = 24

#: Measures that a question may be restated in.
UNITS = """
mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms pound pounds ounce ounces
ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months
year years meter meters metre metres kilometer kilometers kilometre kilometres dollar dollars cent cents euro euros
percent mph kph kmh celsius fahrenheit
""".split()

_DIGIT, _UPPER, _TRIM = np.zeros((3, 256), bool)
_DIGIT[48:58] = True
_UPPER[65:91] = True
_TRIM[list(b".,;:!?\"'()[]{}")] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?:\"")] = True
_PLACEHOLDERS = mix(np.arange(101, 104, dtype=np.uint64))
_unit_bytes = np.frombuffer("".join(UNITS).encode(), np.uint8)
_unit_ends = np.cumsum([len(u) for u in UNITS])
_UNIT_HASHES = np.sort(hash_spans(_unit_bytes, np.append(0, _unit_ends[:-1]), _unit_ends, FOLDED))

_MATCHES = "id long, text_hash long, place int, window long, words array<long>, run int"


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values, put together from runs of 1, 2, 4 and so on."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    total, at, step = np.full(len(values) - size + 1, size, np.uint64), 0, 1
    while True:
        if size & step:
            total = mix(total + values[at : at + len(total)])
            at += step
        if 2 * step > size:
            return total
        values = mix(values[:-step] * np.uint64(3) + values[step:])
        step *= 2


def _runs(data: np.ndarray, offsets: np.ndarray, whole: list[int] | None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Kind, row, place in the row, hash and compared words of runs in ``data``'s rows.

    Kind 0 are the informative windows, ``n`` runs of n words as they stand and ``-n``
    runs of n words of the template. ``whole`` names the kinds to list besides 0;
    None takes the rows as benchmark items and lists what each is looked for by.
    """
    starts, ends = word_spans(data, offsets)
    if not len(starts):
        return
    rows = np.searchsorted(starts, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(rows))
    begins, stops = starts.copy(), ends.copy()
    for _ in range(2):
        stops -= _TRIM[data[stops - 1]] & (stops - begins > 1)
        begins += _TRIM[data[begins]] & (stops - begins > 1)
    words = hash_spans(data, begins, stops, FOLDED)
    digits = np.append(0, np.cumsum(_DIGIT[data]))
    number = digits[stops] > digits[begins]
    opens = np.ones(len(starts), bool)  # a sentence
    opens[1:] = _STOP[data[ends[:-1] - 1]] | (row[1:] != row[:-1]) | (data[starts[1:] - 1] == 10)
    name = _UPPER[data[begins]] & ~opens & ~number
    unit = _UNIT_HASHES[np.minimum(np.searchsorted(_UNIT_HASHES, words), len(UNITS) - 1)] == words
    template = np.where(number, _PLACEHOLDERS[0], np.where(name, _PLACEHOLDERS[1], np.where(unit, _PLACEHOLDERS[2], words)))
    slot = number | name | unit
    first = np.ones(len(starts), bool)  # of a run of equal placeholders, or a word of its own
    first[1:] = ~slot[1:] | (template[1:] != template[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(first)
    inside = np.arange(len(starts)) - begin[np.cumsum(first) - 1]
    literal, literal_row, literal_rows = words, row, rows
    words = np.add.reduceat(words * (2 * inside + 1).astype(np.uint64), begin)
    template, slot, row = template[begin], slot[begin], row[begin]
    rows = np.searchsorted(begin, rows)
    words &= ~np.uint64(3)  # the two lowest bits mark an item's first and last word
    slots = np.append(0, np.cumsum(slot))
    found = np.zeros(0, np.int64)
    if len(words) >= WINDOW:
        hashes = windows(template, WINDOW)
        n = len(hashes)
        good = (row[:n] == row[WINDOW - 1 :]) & (slots[WINDOW:] - slots[:n] <= WINDOW - LITERALS)
        at = np.flatnonzero(good)
        found, compared = row[at], np.lib.stride_tricks.sliding_window_view(words, WINDOW)[at]
        if whole is None:
            compared[:, 0] |= (at == rows[found]).astype(np.uint64)
            compared[:, -1] |= np.uint64(2) * (at + WINDOW == rows[found + 1]).astype(np.uint64)
        yield 0, found, at - rows[found], hashes[at], compared
    if whole is None:
        for i in np.flatnonzero((np.bincount(found, minlength=len(rows) - 1) <= 1) & (np.diff(rows) > 0)):
            one, first = np.array([i]), np.zeros(1, np.int64)
            text, a, b = literal[literal_rows[i] : literal_rows[i + 1]], rows[i], rows[i + 1]
            yield len(text), one, first, run_hashes(text, len(text)), np.zeros((1, 0), np.uint64)
            if b - a < WINDOW <= len(text) and b - a - (slots[b] - slots[a]) >= LITERALS:
                compared = words[None, a:b].copy()
                compared[:, 0] |= np.uint64(1)
                compared[:, -1] |= np.uint64(2)
                yield int(a - b), one, first, ~run_hashes(template[a:b], b - a), compared
        return
    for kind in whole:
        size = abs(kind)
        values, of, begins = (literal, literal_row, literal_rows) if kind > 0 else (template, row, rows)
        if len(values) < size:
            continue
        hashes = run_hashes(values, size)
        at = np.flatnonzero(of[: len(hashes)] == of[size - 1 :])
        compared = np.lib.stride_tricks.sliding_window_view(words, size) if kind < 0 else np.zeros((len(hashes), 0), np.uint64)
        yield kind, of[at], at - begins[of[at]], (hashes if kind > 0 else ~hashes)[at], compared[at]


def _find(batches: Iterator[pa.RecordBatch], table: np.ndarray | None, whole: list[int] | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        for first, last in row_groups(offsets):
            piece = data[offsets[first] : offsets[last]]
            for kind, row, place, hashes, words in _runs(piece, offsets[first : last + 1] - offsets[first], whole):
                if table is not None:
                    bit = hashes >> np.uint64(64 - TABLE_BITS)
                    maybe = (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
                    row, place, hashes, words = row[maybe], place[maybe], hashes[maybe], words[maybe]
                row = pa.array(row + first)
                listed = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(place) + 1, dtype=np.int32) * words.shape[1]), pa.array(np.ascontiguousarray(words).view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(row), batch["text_hash"].take(row), pa.array(place.astype(np.int32)), pa.array(hashes.view(np.int64)), listed,
                     pa.array(np.full(len(place), kind, np.int32))],
                    ["id", "text_hash", "place", "window", "words", "run"])


def find_contamination(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds a copy of.

    Takes ``documents(doc_id, text)`` and ``benchmark(item_id, text)``, returns
    ``doc_id, text_hash, item_id, covered`` (percent of the item's windows in the
    copy) and ``changed`` (words of the item that the copy replaces). Null and
    empty texts and items match nothing, and an item of one common word matches every
    text with it; repeated rows give one row per id and text. Other columns are ignored.
    """
    limit_batches(spark)
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), F.lit(0).cast("long").alias("text_hash"), "text")
    items = items.mapInArrow(lambda batches: _find(batches, None, None), _MATCHES).distinct()
    items = materialize(spark, items.select(F.col("id").alias("item_id"), F.col("place").alias("item_place"), "window",
                                            F.col("words").alias("item_words"), "run"), "benchmark-windows")
    whole = [r.run for r in items.where("run <> 0").select("run").distinct().orderBy("run").collect()]  # a few lengths
    # At most 2 ** TABLE_BITS small numbers, however large the benchmark is.
    bits = items.select(F.shiftrightunsigned("window", 64 - TABLE_BITS).cast("int").alias("bit")).distinct().toPandas()["bit"]
    flags = np.zeros(1 << TABLE_BITS, np.uint8)
    flags[bits.to_numpy(np.int64)] = 1
    table = spark.sparkContext.broadcast(np.packbits(flags, bitorder="little"))

    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    found = texts.mapInArrow(lambda batches: _find(batches, table.value, whole), _MATCHES)
    sizes = items.groupBy("item_id").agg(F.countDistinct("item_place").alias("windows"))
    met = found.drop("run").join(broadcast_if_small(items).drop("run"), "window")
    slots = F.arrays_zip(F.col("item_words").alias("old"), F.col("words").alias("new"))
    copies = met.groupBy("id", "text_hash", "item_id", (F.col("place") - F.col("item_place")).alias("diagonal")).agg(
        F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"))
    consistent = lambda slots: F.size(slots) == F.size(F.array_distinct(slots["old"]))
    near = Window.partitionBy("id", "text_hash", "item_id").orderBy("diagonal").rangeBetween(-SHIFT, SHIFT)
    part = F.struct((-F.size("places")).alias("order"), "diagonal", "places", "slots")
    copies = copies.where(consistent(F.col("slots"))).withColumn("parts", F.array_sort(F.collect_list(part).over(near)))

    def joined(copy: Column, part: Column) -> Column:
        """The copy with one more diagonal, unless that contradicts its slots."""
        slots = F.array_union(copy["slots"], part["slots"])
        both = F.struct(F.array_union(copy["places"], part["places"]).alias("places"), slots.alias("slots"))
        return F.when(consistent(slots), both).otherwise(copy)

    copies = copies.withColumn("copy", F.aggregate("parts", F.struct("places", "slots"), joined))
    copies = copies.select("id", "text_hash", "item_id", F.size("copy.places").alias("n"), F.col("copy.slots").alias("slots")).join(sizes, "item_id")
    copies = copies.withColumn("covered", 100 * F.col("n") / F.col("windows"))
    changed = F.size(F.filter("slots", lambda s: s["old"].bitwiseAND(F.lit(-4)) != s["new"]))
    return copies.where(F.col("covered") >= COVERED).groupBy(
        F.col("id").alias("doc_id"), "text_hash", "item_id").agg(
        F.max("covered").alias("covered"), F.min(changed).alias("changed"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a copy of a benchmark item, repeated rows included, with all columns unchanged."""
    found = find_contamination(spark, documents, benchmark).select("doc_id", "text_hash")
    found = broadcast_if_small(materialize(spark, found.distinct(), "contaminated"))
    return documents.alias("d").join(found.alias("f"), same_document("d", "f"), "left_anti")
