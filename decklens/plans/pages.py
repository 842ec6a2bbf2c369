"""Jobs over the landed API pages: scan, audit and the daily ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decklens.operators import quality as Q
from decklens.operators.normalize import normalize_records
from decklens.operators.versions import landing_version_order, latest_versions
from decklens.plans.loads import run_load
from decklens.schema import CANONICAL_COLUMNS
from decklens.session import work_dir
from decklens.sources import pages as P
from decklens.sources.sinks import materialize, sink_parquet
from decklens.sources.tables import read_table


def scan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed raw deck record per object of every readable landed page."""
    return P.scan_pages(read_table(spark, tables_dir, "deck_pages"))


def page_fetch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed page: readability, records held, declared total and earlier identical page."""
    return P.page_audit(read_table(spark, tables_dir, "deck_pages"))


def page_batch(pages: DataFrame, page_by_page: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(batch, invalid records, unreadable pages)`` of landed pages.

    The batch is one current canonical row per deck id, the landing time of
    its page serving as the fetch time. With ``page_by_page`` it holds the versions that loading one
    page at a time would leave, so a stream ends at the same tables for any size of its micro-batches.

    Reading the bodies is most of the work, so what they hold is written to the work folder once, for all three.
    """
    parsed = materialize(pages.sparkSession, P.parsed_pages(pages), "parsed-pages")
    records = parsed.where("_place is not null").withColumnRenamed("fetched_at", "fetchedAt")
    order = landing_version_order(CANONICAL_COLUMNS) if page_by_page else None
    batch = latest_versions(normalize_records(records, keep=["fetchedAt", "page_id"]), order=order)
    return batch, Q.validate_records(records), parsed.where("_unread is not null").select("page_id", "fetched_at", "_unread.*")


def ingest_pages(spark: SparkSession, pages: DataFrame, stored_dir: str, out_dir: str,
                 mode: str = "errorifexists", page_by_page: bool = False) -> dict[str, int]:
    """The daily job: load the decks of ``pages`` into the tables of ``stored_dir``, publishing to ``out_dir``.

    Unreadable pages and invalid records are written to quarantine tables
    next to the output and do not stop the load. Returns rows written per table. ``page_by_page``: see :func:`page_batch`.
    """
    batch, invalid, unreadable = page_batch(pages, page_by_page)
    sink_parquet(unreadable, f"{out_dir}/quarantine_pages.parquet", mode=mode)
    return run_load(spark, stored_dir, batch, out_dir, invalid, mode)


def ingest_landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the landed pages, load new or changed decks into the stored tables; returns decks as written."""
    out = work_dir(spark, "ingest")
    ingest_pages(spark, read_table(spark, tables_dir, "deck_pages"), tables_dir, out)
    return read_table(spark, out, "decks")


__all__ = ["ingest_landed_pages", "ingest_pages", "page_batch", "page_fetch_audit", "scan_pages"]
