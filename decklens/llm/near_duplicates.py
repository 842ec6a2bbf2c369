"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct runs of five words. Two documents are
linked when their sets' Jaccard similarity reaches the threshold, and a group is
everything reachable over links. The steps:

1. Each text becomes a set hash, band keys of full hash minima, and a packed
   signature that retains only the lowest two bits of every minimum.
2. Texts with equal sets collapse into one class, however many copies there are.
3. Classes that share a band key are candidates. The packed signatures give a
   similarity estimate by counting equal positions, corrected for the quarter of
   positions that agree by chance; candidates far below the threshold go.
4. What remains is confirmed on the full sets, each pair once.

A band with many classes is not compared pair by pair. First every class meets
the smallest of its band; the links join most of a group of near copies. Then, in
rounds, every class meets some classes of its band that lie outside the band's
largest component; these have then met everyone and leave the band. A band is
finished when all classes left in it are in one component, and the search ends when
every band is finished, so no two classes of a band stay uncompared unless links join
them. The number met in a round starts at ``PIVOTS`` and doubles up to
``MOST_PIVOTS``. Two classes share several bands as a rule, so each class first
gathers whom it meets in all of its bands and keeps every one of them once.

A family of texts that are almost similar enough has many classes that stay apart and
all meet. So the classes that take part in the rounds are read once more for a second
signature, of the lowest bit of many more minima, whose estimate is close enough to
tell most of these pairs from links. Their sets are kept at the same time, and no round
reads texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklens.llm.components import connected_components
from decklens.llm.tables import broadcast_if_small, limit_batches, same_document
from decklens.llm.words import hashed_words, mix, row_groups, text_bytes, windows
from decklens.sources.sinks import materialize

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 6
#: Similarity in percent from which two documents are linked.
THRESHOLD = 85
#: Minima that the packed signature keeps bits of; the bands are made of the first ones.
SIGNATURE_MINIMA = 512
#: How far below the threshold an estimate may lie and still be confirmed on the sets: five standard deviations.
MARGIN = 0.095
#: Minima of the second signature, and its distance of five standard deviations.
FINE_MINIMA, FINE_MARGIN = 2048, 0.058
#: The estimate from the first minima of it alone, which settles most pairs, and five standard deviations of that.
FIRST_MINIMA, FIRST_MARGIN = 512, 0.117
#: Classes of one band that all its other classes are compared with in the first round, and in any later one at most.
PIVOTS, MOST_PIVOTS = 16, 256

_SEEDS = np.random.default_rng(85).integers(0, 2**32, (2, SIGNATURE_MINIMA), dtype=np.uint32)
_FINE_SEEDS = np.random.default_rng(58).integers(0, 2**32, (2, FINE_MINIMA), dtype=np.uint32)
_BAND_TAGS = mix(np.arange(1, BANDS + 1, dtype=np.uint64))


def _minima(shingles: np.ndarray, seeds: np.ndarray = _SEEDS) -> np.ndarray:
    """The least value of each hash function, given by a factor and a shift, over a non-empty set."""
    codes = (shingles >> np.uint64(32)).astype(np.uint32)
    factors, shifts = seeds[0] | np.uint32(1), seeds[1][:, None]
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    for at in range(0, len(codes), 512):
        hashed = np.multiply.outer(factors, codes[at : at + 512])
        hashed += shifts
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def _packed(minima: np.ndarray) -> np.ndarray:
    """The lowest two bits of each scrambled minimum: first all low bits, then all high ones, 64 to a number."""
    low = mix(minima.astype(np.uint64))
    bits = np.concatenate([(low & np.uint64(1)), (low >> np.uint64(1)) & np.uint64(1)]).astype(np.uint8)
    return np.packbits(bits, axis=0, bitorder="little").view(np.int64)


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = text_bytes(texts)
    for first, last in row_groups(offsets):
        words = hashed_words(data, offsets[first : last + 1])
        for i in range(last - first):
            yield np.unique(windows(words.hashes[words.rows[i] : words.rows[i + 1]], SHINGLE_WORDS))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, bands, bits = [], [], [], []
        for shingles in _shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            if not len(shingles):
                sets.append(None), bands.append(None), bits.append(None)
                continue
            minima = _minima(shingles)
            keys = _BAND_TAGS.copy()
            for column in minima[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).T:
                keys = mix(keys + column)
            sets.append(int(mix(np.array([shingles.sum(dtype=np.uint64)])).view(np.int64)[0]))
            bands.append(keys.view(np.int64))
            bits.append(_packed(minima))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
            ["doc_id", "text_hash", "n_shingles", "set_id", "bands", "bits"])


def _read_closely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full set of each text and its second signature."""
    for batch in batches:
        sets = list(_shingle_sets(batch["text"]))
        bits = [np.packbits(mix(_minima(s, _FINE_SEEDS).astype(np.uint64)).astype(np.uint8) & 1, bitorder="little").view(np.int64) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch["set_id"], pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
            ["set_id", "shingles", "fine"])


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.view(np.int64) for s in _shingle_sets(batch["text"])], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch["set_id"], sets], ["set_id", "shingles"])


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity from two packed signatures: equal positions, less those that agree by chance."""
    half = SIGNATURE_MINIMA // 64
    differ = sum((F.bit_count(a[i].bitwiseXOR(b[i]).bitwiseOR(a[i + half].bitwiseXOR(b[i + half]))) for i in range(half)), F.lit(0))
    equal = 1 - differ / SIGNATURE_MINIMA
    return (equal - 0.25) / 0.75


def finely_estimated_similarity(a: Column, b: Column, minima: int = FINE_MINIMA) -> Column:
    """Jaccard similarity from the first ``minima`` single bits of two second signatures; half of them agree by chance."""
    differ = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(minima // 64)), F.lit(0))
    return 1 - 2 * differ / minima


def _sizes_allow(x: Column, y: Column) -> Column:
    """Two sets, given as structs with their sizes, can be as similar as the threshold."""
    small, large = F.least(x["n_shingles"], y["n_shingles"]), F.greatest(x["n_shingles"], y["n_shingles"])
    return 100 * small >= THRESHOLD * large


def _maybe_linked(x: Column, y: Column) -> Column:
    """Set sizes and second signatures allow two classes to be linked."""
    least = lambda minima, margin: finely_estimated_similarity(x["fine"], y["fine"], minima) >= THRESHOLD / 100 - margin
    return _sizes_allow(x, y) & least(FIRST_MINIMA, FIRST_MARGIN) & least(FINE_MINIMA, FINE_MARGIN)


def _texts_of(spark: SparkSession, documents: DataFrame, classes: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id, text`` of one document for each of the ``wanted(set_id)`` classes; a repeated row gives its text again."""
    named = wanted.join(classes, "set_id").select("set_id", F.col("doc.doc_id").alias("doc_id"), F.col("doc.text_hash").alias("text_hash"))
    named = broadcast_if_small(materialize(spark, named, "classes-to-read"))
    return documents.alias("d").join(
        named.alias("n"), F.col("d.text_hash").eqNullSafe(F.col("n.text_hash")) & F.col("d.doc_id").eqNullSafe(F.col("n.doc_id"))).select("n.set_id", "d.text")


def _confirmed(spark: SparkSession, near: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of ``near`` whose full ``sets(set_id, shingles)`` reach the threshold."""
    both = near.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b")), "b")
    both = both.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a")), "a")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    linked = both.where(100 * shared >= THRESHOLD * (F.size("of_a") + F.size("of_b") - shared))
    return materialize(spark, linked.select("a", "b"), "confirmed-links")


def near_duplicate_groups(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, kept`` for every row of ``documents(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` of the document's group and
    ``kept`` marks the row that carries it. A text of fewer than five words is one
    shingle; an empty or null text has none and stays alone, as does its row.
    Repeated rows share a group. A row without ``doc_id`` is grouped by its text
    and kept only where nothing in its group has an id. Other columns are ignored.
    """
    limit_batches(spark)
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = materialize(spark, documents.mapInArrow(
        _sign, "doc_id long, text_hash long, n_shingles long, set_id long, bands array<long>, bits array<long>"), "signatures")
    classes = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("doc"),
        F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits"), F.first("bands").alias("bands"))
    classes = materialize(spark, classes, "set-classes")
    narrow = classes.drop("bands")

    banded = classes.select("set_id", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min(F.struct("n_shingles", "set_id")).alias("least"), F.count("*").alias("n")).where("n > 1")
    shared = broadcast_if_small(materialize(spark, shared.select("band", F.col("least.set_id").alias("least")), "shared-bands"))
    banded = materialize(spark, banded.drop("n_shingles").join(shared, "band"), "banded-classes")
    stars = banded.where("set_id <> least").select(F.col("least").alias("a"), F.col("set_id").alias("b")).distinct()
    about = F.struct("n_shingles", "bits")
    x, y = narrow.select(F.col("set_id").alias("a"), about.alias("x")), narrow.select(F.col("set_id").alias("b"), about.alias("y"))
    similar = estimated_similarity(F.col("x.bits"), F.col("y.bits")) >= THRESHOLD / 100 - MARGIN
    stars = stars.join(y, "b").join(x, "a").where(_sizes_allow(F.col("x"), F.col("y")) & similar)
    met = materialize(spark, stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), "near-pairs")
    ends = met.select(F.col("a").alias("set_id")).union(met.select("b")).distinct()
    sets = _texts_of(spark, documents, narrow, ends).mapInArrow(_list_shingles, "set_id long, shingles array<long>")
    links = _confirmed(spark, met, materialize(spark, sets, "near-sets").dropDuplicates(["set_id"]))

    left, pivots_now, sets = banded.select("band", "set_id"), PIVOTS, None
    groups = connected_components(spark, links)
    while True:
        placed = left.join(groups, left["set_id"] == groups["node"], "left").select(
            "band", "set_id", F.coalesce("component", "set_id").alias("component"))
        placed = materialize(spark, placed, "placed-classes")
        sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
        unfinished = sizes.groupBy("band").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("n")).where("n > 1")
        unfinished = materialize(spark, unfinished.drop("n"), "unfinished-bands")
        if unfinished.isEmpty():
            break
        placed = materialize(spark, placed.join(broadcast_if_small(unfinished), "band"), "unfinished-classes")
        if sets is None:  # later rounds have some of the same classes
            sets = _texts_of(spark, documents, narrow, placed.select("set_id").distinct()).mapInArrow(
                _read_closely, "set_id long, shingles array<long>, fine array<long>")
            sets = materialize(spark, sets.dropDuplicates(["set_id"]), "sets-at-hand")
        signed_here = placed.join(narrow.select("set_id", "n_shingles"), "set_id").join(sets.select("set_id", "fine"), "set_id")
        order = Window.partitionBy("band").orderBy("n_shingles", "set_id")
        pivots = signed_here.where("component <> largest").withColumn("place", F.row_number().over(order)).where(F.col("place") <= pivots_now)
        pivots = materialize(spark, pivots.select("band", "set_id", "component", "n_shingles", "fine"), "pivots")
        by_band = pivots.groupBy("band").agg(F.collect_list(F.struct("set_id", "component", "n_shingles", "fine")).alias("pivots"))
        about = F.struct("n_shingles", "fine")
        apart = F.filter("pivots", lambda x: (x["component"] != F.col("component")) & _maybe_linked(x, about))
        found = signed_here.join(by_band, "band").select("set_id", apart["set_id"].alias("others")).where(F.size("others") > 0)
        found = found.groupBy("set_id").agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others"))
        found = found.select("set_id", F.explode("others").alias("other"))
        near = found.select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct()
        near = materialize(spark, near.join(met, ["a", "b"], "left_anti"), "near-pairs")
        met = met.union(near)
        more = _confirmed(spark, near, sets)
        if not more.isEmpty():
            links = links.union(more)
            groups = connected_components(spark, links)
        left = placed.select("band", "set_id").join(pivots.select("band", "set_id"), ["band", "set_id"], "left_anti")
        pivots_now = min(2 * pivots_now, MOST_PIVOTS)

    named = narrow.join(groups, narrow["set_id"] == groups["node"], "left").select(
        "set_id", F.col("doc.doc_id").alias("least_id"), F.coalesce("component", "set_id").alias("component"))
    named = materialize(spark, named, "named-classes")
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.join(least, "component").select("set_id", "component_id")
    alone = F.col("set_id").isNull()
    return signed.join(named, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents with one of each group left, all columns unchanged.

    A row that repeats a kept document's id and text is a copy of it and goes
    too. Texts without a word are no copies of each other.
    """
    groups = near_duplicate_groups(spark, documents.select("doc_id", "text"))
    rows = groups.groupBy("doc_id", "text_hash").agg(F.first("kept").alias("kept"), F.count("*").alias("rows"), F.max("n_shingles").alias("n"))
    odd = materialize(spark, rows.where("not kept or (rows > 1 and n > 0)").drop("n"), "copied-documents")
    odd, d = broadcast_if_small(odd), documents.alias("d")
    single = d.join(odd.alias("f"), same_document("d", "f"), "left_anti")
    repeated = d.join(odd.where("kept").alias("f"), same_document("d", "f"), "left_semi").dropDuplicates(["doc_id", "text"])
    return single.union(repeated)
