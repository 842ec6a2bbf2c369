"""The canonical deck table C, built from the landed raw records.

Every report over fetched data starts here: the raw records are normalised
(narrow), then reduced to the current version of each deck (one shuffle on
``id``). Only the columns a report uses survive Catalyst's column pruning, so a
report that never touches the boards never reads them from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decklens.operators.normalize import normalize_records
from decklens.operators.versions import latest_versions
from decklens.schema import RAW_DECK_COLUMNS
from decklens.sources.tables import read_table


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw deck records (the fields the jobs use, plus ``fetchedAt``)."""
    return read_table(spark, tables_dir, "deck_records", [*RAW_DECK_COLUMNS, "fetchedAt"])


def normalized_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loadable raw record in canonical form, with its ``fetchedAt``."""
    return normalize_records(raw_records(spark, tables_dir), keep=["fetchedAt"])


def canonical_decks(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """C: one current canonical row per deck id, with ``columns`` (default: all 27).

    Asking only for the columns a job uses keeps the other columns (above all
    the two boards) out of the scan and the shuffle.
    """
    return latest_versions(normalized_records(spark, tables_dir), columns)
