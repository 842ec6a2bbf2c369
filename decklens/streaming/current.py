"""Keeping the current deck versions, and reports over them, up to date as records land.

The state store holds one current row per deck id (a streaming ``max_by``
aggregation). Each micro-batch emits the ids whose current version changed;
they are appended to a change log partitioned by batch id, and the current
table is, per id, the row of its latest batch. A version that lands after a
newer one does not change the aggregate, so it emits nothing.

Every ``snapshot_every`` micro-batches the current table is also written as a
snapshot, so finding the current versions reads the latest committed snapshot
and only the log partitions after it, not the whole log.

A report kept up to date is recomputed, after each micro-batch, for the
seasons the batch touched: the seasons of the new versions and of the
versions they replaced. Each micro-batch keeps its recomputed rows in a folder of
its own with the list of those seasons, and a season's report is that of the last
micro-batch that touched it. A season that has lost its last deck thus has no
rows, and a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from decklens.operators.normalize import normalize_records
from decklens.operators.versions import latest_versions
from decklens.schema import CANONICAL_COLUMNS, RAW_DECK_FIELDS
from decklens.streaming.common import (
    BATCH,
    committed,
    latest_per_key,
    list_dirs,
    run_available,
    stream_table,
    write_batch_partition,
)

# Micro-batches between two snapshots of the current table.
SNAPSHOT_EVERY = 50

RECORD_SCHEMA = StructType([*RAW_DECK_FIELDS.fields, StructField("fetchedAt", TimestampType())])


def record_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed deck records as a stream, normalised (records without a player id dropped)."""
    raw = stream_table(spark, tables_dir, "deck_records", RECORD_SCHEMA, max_files_per_trigger)
    return normalize_records(raw, keep=["fetchedAt"])


def _snapshots(spark: SparkSession, out_dir: str) -> list[int]:
    """Batch ids of the committed snapshots of the current table, ascending."""
    prefix = f"{BATCH}="
    ids = [int(n[len(prefix):]) for n in list_dirs(spark, f"{out_dir}/snapshots") if n.startswith(prefix)]
    return sorted(i for i in ids if committed(spark, f"{out_dir}/snapshots/{prefix}{i}"))


def _current(spark: SparkSession, out_dir: str, columns: list[str], up_to_batch: int | None,
             below_snapshot: int | None = None) -> DataFrame:
    log = spark.read.parquet(f"{out_dir}/changes")
    bound = up_to_batch if below_snapshot is None else below_snapshot - 1
    usable = [i for i in _snapshots(spark, out_dir) if bound is None or i <= bound]
    if usable:
        base = usable[-1]
        snapshot = spark.read.parquet(f"{out_dir}/snapshots/{BATCH}={base}").withColumn(BATCH, F.lit(base).cast("bigint"))
        log = snapshot.unionByName(log.where(F.col(BATCH) > base).select(*snapshot.columns))
    if up_to_batch is not None:
        log = log.where(F.col(BATCH) <= up_to_batch)
    return latest_per_key(log, "id", ["id", *[c for c in columns if c != "id"]])


def read_current(spark: SparkSession, out_dir: str, columns: list[str] | None = None,
                 up_to_batch: int | None = None) -> DataFrame:
    """The current canonical decks kept under ``out_dir`` (optionally as of batch ``up_to_batch``)."""
    return _current(spark, out_dir, columns or CANONICAL_COLUMNS, up_to_batch)


def maintain_current(
    spark: SparkSession,
    records: DataFrame,
    out_dir: str,
    checkpoint: str,
    reports: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> None:
    """Run the stream of normalised ``records`` until every landed file is processed.

    ``reports`` maps a report name to ``(function of current decks, columns it
    reads)``; each is kept under ``out_dir/<name>``, by micro-batch.
    A replayed micro-batch rewrites its log partition and snapshot with the
    same rows; a snapshot is built from strictly older ones only.
    """
    current = latest_versions(records)

    def on_batch(emitted: DataFrame, batch_id: int) -> None:
        log_dir = f"{out_dir}/changes"
        write_batch_partition(emitted.select(*CANONICAL_COLUMNS), log_dir, batch_id)
        if snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
            (
                _current(spark, out_dir, CANONICAL_COLUMNS, batch_id, below_snapshot=batch_id)
                .write.mode("overwrite")
                .parquet(f"{out_dir}/snapshots/{BATCH}={batch_id}")
            )
        if not reports:
            return
        # Everything after the write reads the written partition, so the
        # micro-batch is computed once.
        changed = spark.read.parquet(log_dir).where(F.col(BATCH) == batch_id)
        before = read_current(spark, out_dir, ["id", "seasonId"], batch_id - 1) if batch_id > 0 else None
        touched = changed.select("seasonId")
        if before is not None:
            touched = touched.unionByName(before.join(changed.select("id"), "id", "left_semi").select("seasonId"))
        touched.distinct().write.mode("overwrite").parquet(f"{out_dir}/seasons/{BATCH}={batch_id}")
        seasons = spark.read.parquet(f"{out_dir}/seasons/{BATCH}={batch_id}")
        for name, (report, columns) in reports.items():
            decks = read_current(spark, out_dir, columns, batch_id)
            decks = decks.join(seasons.withColumnRenamed("seasonId", "_season"), F.col("seasonId").eqNullSafe(F.col("_season")), "left_semi")
            report(decks).write.mode("overwrite").parquet(f"{out_dir}/{name}/{BATCH}={batch_id}")

    run_available(
        lambda: current.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_report(spark: SparkSession, out_dir: str, name: str, columns: list[str]) -> DataFrame:
    """A report kept by :func:`maintain_current`, in its own column order."""
    last = spark.read.parquet(f"{out_dir}/seasons").groupBy(F.col("seasonId").alias("_season")).agg(F.max(BATCH).alias("_last"))
    rows = spark.read.parquet(f"{out_dir}/{name}")
    valid = F.col("seasonId").eqNullSafe(F.col("_season")) & (F.col(BATCH) == F.col("_last"))
    return rows.join(last, valid, "left_semi").select(*columns)


__all__ = ["RECORD_SCHEMA", "maintain_current", "read_current", "read_report", "record_stream"]
