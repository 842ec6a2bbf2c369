"""Mixing sources to target weights with Pareto order sampling.

Every source gets a share of a word budget by weight, at most a given multiple
of its own size; what a full source cannot take is shared again by weight. The
source's share is divided among its length classes in the same way, with more
for longer documents, so documents of different length have different expected
numbers of copies. The whole part of that number is certain. The rest is an
inclusion probability: each source's documents are ranked by their random odds
divided by their inclusion odds, and taken in that order until the words that
remain of the target are reached.

All steps are DataFrame operations. The ranking is never sorted as a whole: the
words of narrow rank intervals are summed first, and only the one interval in
which a source reaches its target is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklens.llm.tables import broadcast_if_small
from decklens.sources.sinks import materialize

#: Words of the mix in proportion to all words.
BUDGET = 1.5
#: Most copies of a document, and of a source's words.
MOST_COPIES = 2
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: How much more often than documents of half their length longer ones are repeated: weight times 2 to this power.
LENGTH_TILT = 0.1
#: Rank intervals per source.
INTERVALS = 1 << 14


def word_count(text: Column) -> Column:
    """Runs of characters other than space and tab to carriage return; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_by_weight(parts: DataFrame, total: Column, group: list[str]) -> DataFrame:
    """Adds ``share``: ``total`` divided by ``weight`` within each group, no part above its ``most``.

    Parts fill in the order of ``most / weight``. The first part that an even
    level by weight does not fill, with those before it full, sets the level (it
    is the highest level that leaves its part unfilled).
    """
    ratio = F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(0.0)
    parts = parts.withColumn("_ratio", ratio)
    order = Window.partitionBy(*group).orderBy("_ratio")
    everything = Window.partitionBy(*group)
    earlier = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Words left and weight left once this part and all of a smaller ratio are full.
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(earlier) + F.sum("weight").over(
        order.rangeBetween(Window.currentRow, Window.currentRow))
    before = F.sum("most").over(earlier) - F.sum("most").over(order.rangeBetween(Window.currentRow, Window.currentRow))
    parts = parts.withColumn("_level", F.when(open_weight > 0, (total - before) / open_weight).otherwise(0.0))
    level = F.max(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))).over(everything)
    share = F.least(F.col("most").cast("double"), F.coalesce(F.col("weight") * level, F.col("most").cast("double")))
    return parts.withColumn("share", F.when(F.col("weight") > 0, share).otherwise(0.0)).drop("_ratio", "_level")


def mix_sources(spark: SparkSession, documents: DataFrame, carry: list[str] | None = None, seed: int = 0) -> DataFrame:
    """Every row of ``documents(doc_id, text, source)`` with the mix's decision; ``carry`` names the columns to return (all).

    Adds ``size`` (words), ``source_size``, ``target`` (words that the mix wants of
    the source), ``copies`` (0 to 2) and ``taken`` (``copies * size``). A missing
    source is a source of its own, last in order. Texts without a word are never
    taken. Rows that repeat id and text tie in rank and share their fate but for the
    last ones taken. Columns of the input that carry one of the added names are
    replaced. The result depends only on the rows and ``seed``.
    """
    added = ("size", "source_size", "target", "copies", "taken")
    carry = [c for c in (carry or documents.columns) if c not in added]
    rows = documents.select(F.struct(*(f"`{c}`" for c in carry)).alias("carried"), "doc_id", "text", "source", word_count(F.col("text")).alias("size"))
    rows = rows.withColumn("_class", F.when(F.col("size") > 0, F.floor(F.log2("size"))).otherwise(-1).cast("int"))
    rows = rows.withColumn("_u", (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52))
    rows = materialize(spark, rows.drop("text"), "mix-rows")

    parts = materialize(spark, rows.groupBy("source", "_class").agg(F.sum("size").alias("words")), "mix-classes")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    sources = parts.groupBy("source").agg(F.sum("words").alias("source_size")).withColumn("weight", weight.cast("double"))
    sources = sources.withColumn("most", MOST_COPIES * F.col("source_size")).withColumn("_all", F.lit(0))
    sources = fill_by_weight(sources, BUDGET * F.sum("source_size").over(Window.partitionBy("_all")), ["_all"])
    sources = sources.select("source", "source_size", F.col("share").alias("target"))

    s = sources.withColumnRenamed("source", "_source")
    parts = parts.join(s, parts["source"].eqNullSafe(s["_source"]))
    parts = parts.withColumn("weight", F.col("words") * F.pow(F.lit(2.0), LENGTH_TILT * F.col("_class")))
    parts = parts.withColumn("most", MOST_COPIES * F.col("words"))
    parts = fill_by_weight(parts, F.col("target"), ["source"])
    expected = F.when(F.col("words") > 0, F.col("share") / F.col("words")).otherwise(0.0)
    parts = parts.withColumn("whole", F.least(F.floor(expected + 1e-9), F.lit(MOST_COPIES)).cast("int"))
    parts = parts.withColumn("part", F.greatest(expected - F.col("whole"), F.lit(0.0)))
    wanted = F.col("target") - F.sum(F.col("whole") * F.col("words")).over(Window.partitionBy("source"))
    parts = materialize(spark, parts.select(
        F.col("source").alias("_source"), F.col("_class").alias("_of"), "source_size", "target", "whole", "part",
        F.greatest(wanted, F.lit(0.0)).alias("wanted")), "mix-plan")

    p = broadcast_if_small(parts)
    rows = rows.join(p, rows["source"].eqNullSafe(p["_source"]) & (rows["_class"] == p["_of"]))
    # Random odds over inclusion odds, brought to (0, 1) without changing the order.
    odds = F.col("_u") * (1 - F.col("part")) / ((1 - F.col("_u")) * F.col("part"))
    rows = rows.withColumn("_rank", F.when(F.col("part") > 1e-9, odds / (1 + odds)))
    rows = rows.withColumn("_interval", F.floor(F.col("_rank") * INTERVALS).cast("int"))

    open_rows = rows.where("_rank is not null")
    sums = open_rows.groupBy("source", "_interval").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    upto = Window.partitionBy("source").orderBy("_interval").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = sums.withColumn("end", F.sum("words").over(upto))
    last = sums.where("end >= wanted").groupBy("source").agg(
        F.min(F.struct("_interval", (F.col("wanted") - F.col("end") + F.col("words")).alias("left"))).alias("at"))
    last = materialize(spark, last.select(F.col("source").alias("_last_source"), "at._interval", "at.left")
                       .withColumnRenamed("_interval", "_last"), "mix-last-intervals")
    rows = rows.join(broadcast_if_small(last), rows["source"].eqNullSafe(F.col("_last_source")), "left")

    inner = F.col("_interval") == F.col("_last")
    before = rows.where(~F.coalesce(inner, F.lit(False))).withColumn(
        "_extra", (F.col("_rank").isNotNull() & (F.col("_last").isNull() | (F.col("_interval") < F.col("_last")))).cast("int"))
    order = Window.partitionBy("source").orderBy("_rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.sum("size").over(order) - F.col("size") / 2
    within = rows.where(inner).withColumn("_extra", (reached <= F.col("left")).cast("int"))
    out = before.unionByName(within)
    out = out.withColumn("copies", F.when(F.col("size") > 0, F.col("whole") + F.col("_extra")).otherwise(0).cast("int"))
    out = out.withColumn("taken", F.col("copies") * F.col("size"))
    return out.select("carried.*", *added)


def take_mix(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents that the mix takes, each once, with ``copies``: how often a training run reads it; other columns pass unchanged."""
    rows = documents.select("doc_id", "text", "source", F.struct("*").alias("row"))
    taken = mix_sources(spark, rows, carry=["row"]).where("copies > 0")
    return taken.select(*(F.col(f"row.`{c}`").alias(c) for c in documents.columns if c != "copies"), "copies")
