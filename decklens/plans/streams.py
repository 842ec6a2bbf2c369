"""Streaming jobs of ``(spark, tables_dir)``: each runs its stream over every landed file and returns its result.

``files_per_batch`` bounds the files one micro-batch takes (default: all that
have landed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decklens.operators import analytics as A
from decklens.operators import reports as R
from decklens.plans.reports import DAY_COLUMNS, MAINDECK_STATS_COLUMNS, WIN_RATE_COLUMNS
from decklens.session import work_dir
from decklens.streaming import current as C
from decklens.streaming import quality as Q
from decklens.streaming.common import stream_table
from decklens.streaming.ingest import PAGE_SCHEMA, ingest_page_stream
from decklens.sources.tables import read_table

# The batch job whose result each stream reaches once every landed file is
# processed (for the page ingest: when the pages arrive in one micro-batch).
BATCH_EQUIVALENT = {
    "stream_current_decks": "latest_deck_versions",
    "stream_archetype_win_rate": "archetype_win_rate",
    "stream_archetype_day": "archetype_day",
    "stream_card_popularity": "card_popularity_by_season",
    "stream_average_archetype_maindeck": "average_archetype_maindeck",
    "stream_quarantine_invalid": "validate_raw_records",
    "stream_late_arrivals": "late_arrivals_by_day",
    "stream_page_audit": "page_fetch_audit",
    "stream_ingest_pages": "ingest_landed_pages",
}

WIN_RATE_OUTPUT = ["seasonId", "sourceName", "archetypeId", "archetypeName", "players", "decks", "wins", "matches",
                   "winRate", "smoothedWinRate"]
DAY_OUTPUT = ["seasonId", "sourceName", "date", "archetypeId", "archetypeName", "players"]
POPULARITY_OUTPUT = ["seasonId", "card", "decks", "copies", "share"]
CARD_STATS_OUTPUT = ["seasonId", "sourceName", "archetypeId", "archetypeName", "card", "decks", "wins", "matches",
                     "includeRate", "includeAverageNumber", "winRate"]


def _maintained(spark: SparkSession, tables_dir: str, name: str, report, columns: list[str],
                files_per_batch: int | None) -> str:
    out = work_dir(spark, f"stream-{name}")
    C.maintain_current(spark, C.record_stream(spark, tables_dir, files_per_batch), out, f"{out}/_checkpoint",
                       {name: (report, columns)} if report else None)
    return out


def stream_current_decks(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The current version of every deck, kept up to date as records land."""
    out = _maintained(spark, tables_dir, "current", None, [], files_per_batch)
    return C.read_current(spark, out)


def stream_archetype_win_rate(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The archetype win-rate report kept current as records land."""
    out = _maintained(spark, tables_dir, "archetype_win_rate", R.archetype_win_rate, WIN_RATE_COLUMNS, files_per_batch)
    return C.read_report(spark, out, "archetype_win_rate", WIN_RATE_OUTPUT)


def stream_archetype_day(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The daily active players report kept current as records land."""
    out = _maintained(spark, tables_dir, "archetype_day", R.archetype_day, DAY_COLUMNS, files_per_batch)
    return C.read_report(spark, out, "archetype_day", DAY_OUTPUT)


def stream_card_popularity(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per-season maindeck card popularity kept current as records land."""
    out = _maintained(spark, tables_dir, "card_popularity", A.card_popularity_by_season,
                      ["id", "seasonId", "maindeck"], files_per_batch)
    return C.read_report(spark, out, "card_popularity", POPULARITY_OUTPUT)


def stream_average_archetype_maindeck(spark: SparkSession, tables_dir: str,
                                      files_per_batch: int | None = None) -> DataFrame:
    """Maindeck card inclusion statistics per season, source and archetype, kept current as records land.

    Each micro-batch recomputes the statistics of the seasons it touched, so a
    deck whose new version changed its cards, archetype or record moves out of
    its old group's counts and into its new one.
    """
    out = _maintained(spark, tables_dir, "card_stats", lambda d: R.card_stats(d, "maindeck"),
                      MAINDECK_STATS_COLUMNS, files_per_batch)
    return C.read_report(spark, out, "card_stats", CARD_STATS_OUTPUT)


def stream_quarantine_invalid(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Invalid raw records diverted to a quarantine as they land."""
    out = work_dir(spark, "stream-quarantine")
    Q.quarantine_stream(stream_table(spark, tables_dir, "deck_records", C.RECORD_SCHEMA, files_per_batch), f"{out}/quarantine",
                        f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/quarantine")


def stream_late_arrivals(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Late and stale records per fetch day, counted as records land."""
    out = work_dir(spark, "stream-late")
    Q.late_arrivals_stream(stream_table(spark, tables_dir, "deck_records", C.RECORD_SCHEMA, files_per_batch), f"{out}/counts",
                           f"{out}/_checkpoint")
    return Q.read_late_arrivals(spark, f"{out}/counts")


def stream_page_audit(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The page audit kept as pages land."""
    out = work_dir(spark, "stream-pages")
    Q.page_audit_stream(stream_table(spark, tables_dir, "deck_pages", PAGE_SCHEMA, files_per_batch), f"{out}/audit",
                        f"{out}/_checkpoint")
    return Q.read_page_audit(spark, f"{out}/audit")


def stream_ingest_pages(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The daily ingest as a stream of landed pages; returns the decks table after all pages."""
    out = work_dir(spark, "stream-ingest")
    final = ingest_page_stream(spark, tables_dir, tables_dir, f"{out}/tables", f"{out}/_checkpoint", files_per_batch)
    return read_table(spark, final, "decks")
