"""Streaming checks: the quarantine of invalid records, late and stale arrivals, and the page audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklens.functions import utc_date
from decklens.operators.quality import LATE_AFTER_SECONDS, validate_records
from decklens.sources.pages import page_audit, with_parsed
from decklens.streaming.common import BATCH, committed, run_available, write_batch_partition

#: What is known of a deck's latest fetch: its time, the greatest update time in it, and the greatest one fetched strictly before it.
NEWEST = "newest struct<fetched:bigint,updatedDate:bigint,earlier:bigint>"
#: Micro-batches between two snapshots of the latest fetches.
SNAPSHOT_EVERY = 50


def quarantine_stream(records: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append every failed check of the arriving raw records to ``out_dir`` (exactly once)."""
    run_available(
        lambda: validate_records(records)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def _newest_fetches(spark: SparkSession, log_dir: str, snapshots: str, batch_id: int) -> DataFrame:
    """``id, newest`` after all micro-batches before ``batch_id``: the last snapshot and what was logged since."""
    last = (batch_id - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
    taken = next((i for i in range(last, 0, -SNAPSHOT_EVERY) if committed(spark, f"{snapshots}/{i}")), 0)
    log = spark.read.schema(f"id bigint, {NEWEST}, {BATCH} bigint").parquet(log_dir)
    known = log.where((F.col(BATCH) < batch_id) & (F.col(BATCH) >= taken)).select("id", "newest")
    if taken:
        known = known.union(spark.read.schema(f"id bigint, {NEWEST}").parquet(f"{snapshots}/{taken}"))
    return known.groupBy("id").agg(F.max("newest").alias("newest"))


def count_arrivals(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Rows, late rows and stale rows per deck and fetch date, with the deck's ``newest`` fetch on that date.

    A row is stale if it is older than a version of its deck that was fetched strictly before it, be it one of ``rows`` or one
    ``known`` from micro-batches before. Rows that share a fetch time may be split between two micro-batches, so the greatest
    update time at the latest fetch is kept apart from the one before it.
    """
    before = Window.partitionBy("id").orderBy("fetched").rangeBetween(Window.unboundedPreceding, -1)
    later = F.col("fetched") > F.col("newest.fetched")
    carried = F.greatest("newest.earlier", F.when(later, F.col("newest.updatedDate")))
    rows = rows.join(known, "id", "left").withColumn("earlier", F.greatest(F.max("updatedDate").over(before), carried))
    return rows.groupBy("id", "fetchDate").agg(
        F.count("*").alias("rows"), F.count_if("late").alias("lateRows"), F.count_if(F.col("updatedDate") < F.col("earlier")).alias("staleRows"),
        F.max(F.struct("fetched", "updatedDate", "earlier")).alias("newest"))


def late_arrivals_stream(raw: DataFrame, out_dir: str, checkpoint: str, late_after: int = LATE_AFTER_SECONDS) -> None:
    """Count rows, late rows and stale rows per fetch date as records arrive, in the order of their fetch times.

    Each micro-batch writes its counts per deck and fetch date to a log partitioned by batch id. They come with the latest
    fetch of each deck, against which later micro-batches judge staleness. A replayed micro-batch reads only those before it and
    writes its own partition again.
    """
    reference = F.coalesce(F.greatest("createdDate", "updatedDate"), F.col("createdDate"))
    rows = raw.select(
        "id",
        F.unix_micros("fetchedAt").alias("fetched"),
        "updatedDate",
        utc_date("fetchedAt").alias("fetchDate"),
        ((F.unix_micros("fetchedAt") - reference * 1_000_000) > late_after * 1_000_000).alias("late"),
    )
    snapshots = f"{out_dir.rstrip('/')}-newest"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = _newest_fetches(spark, out_dir, snapshots, batch_id) if batch_id else spark.createDataFrame([], f"id bigint, {NEWEST}")
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            known.write.mode("overwrite").parquet(f"{snapshots}/{batch_id}")
        write_batch_partition(count_arrivals(batch, known), out_dir, batch_id)

    run_available(
        lambda: rows.writeStream.outputMode("append")
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_late_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per fetch date, the counts summed over every micro-batch."""
    return spark.read.parquet(out_dir).groupBy("fetchDate").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "lateRows", "staleRows")]
    )


def page_audit_stream(pages: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Audit each arriving page; the body digests kept in the log are the state for repeats."""
    audited = with_parsed(pages).select(
        "page_id", "fetched_at", "readable",
        F.when(F.col("readable"), F.size("_objects")).alias("objects"),
        F.when(F.col("readable"), F.col("_total")).alias("total"),
        F.sha2("body", 256).alias("digest"),
    )
    run_available(
        lambda: audited.writeStream.outputMode("append")
        .foreachBatch(lambda batch, batch_id: write_batch_partition(batch, out_dir, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_page_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """The audit of every page seen so far; repeats are judged against all pages that arrived."""
    log = spark.read.parquet(out_dir).drop(BATCH).dropDuplicates(["page_id"])
    first = log.groupBy("digest").agg(F.min("page_id").alias("_first"))
    return log.join(first, "digest").select(
        "page_id", "fetched_at", "readable", "objects", "total",
        F.when(F.col("_first") < F.col("page_id"), F.col("_first")).alias("duplicateOf"),
    )


__all__ = ["late_arrivals_stream", "page_audit", "page_audit_stream", "quarantine_stream", "read_late_arrivals",
           "read_page_audit"]
