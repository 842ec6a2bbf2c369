"""The daily ingest as a stream: each micro-batch of landed pages is loaded into the tables the previous one left.

Every micro-batch publishes the five tables in its own folder ``batch=<id>``
(decks last) and reads the folder of the batch before it, or the initial
tables for the first one. A replayed micro-batch rewrites its own folder from
the same input and changes nothing; a restart reads no page already loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from decklens.plans.pages import ingest_pages
from decklens.sources.tables import read_table
from decklens.streaming.common import list_dirs, run_available, stream_table

PAGE_SCHEMA = StructType([
    StructField("page_id", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("season_id", LongType()),
    StructField("page", IntegerType()),
    StructField("body", StringType()),
])


def _batch_dir(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/batch={batch_id}"


def latest_tables_dir(spark: SparkSession, out_dir: str, initial_dir: str) -> str:
    """The folder holding the tables after the last completed micro-batch (``initial_dir`` before any)."""
    done = sorted(int(d.split("=", 1)[1]) for d in list_dirs(spark, out_dir) if d.startswith("batch="))
    return _batch_dir(out_dir, done[-1]) if done else initial_dir


def ingest_page_stream(spark: SparkSession, tables_dir: str, initial_dir: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> str:
    """Load landed pages of ``tables_dir`` as they arrive; returns the folder of the final tables."""
    pages = stream_table(spark, tables_dir, "deck_pages", PAGE_SCHEMA, max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        stored = initial_dir if batch_id == 0 else _batch_dir(out_dir, batch_id - 1)
        ingest_pages(spark, batch, stored, _batch_dir(out_dir, batch_id), mode="overwrite", page_by_page=True)

    run_available(
        lambda: pages.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return latest_tables_dir(spark, out_dir, initial_dir)


def read_decks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "decks")
