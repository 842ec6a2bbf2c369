"""Check, profile and fetch-preparation jobs over the raw records and the stored tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.functions import ntz_literal, to_epoch_seconds
from decklens.operators import maintain as M
from decklens.operators import quality as Q
from decklens.operators.versions import latest_versions
from decklens.plans.canonical import canonical_decks, normalized_records, raw_records
from decklens.schema import BOARDS
from decklens.sources.sinks import materialize
from decklens.sources.tables import read_table

# High-water mark of a season that has no stored deck yet.
DEFAULT_SINCE = _dt.datetime(2016, 1, 1)


def validate_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record failing a check of the canonical schema, with the check and the value.

    The rows are written to a quarantine folder in the shared work folder, beside
    what the load jobs write there, and read back from it.
    """
    return materialize(spark, Q.validate_records(raw_records(spark, tables_dir)), "quarantine")


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls and empty values per column of the raw records."""
    return Q.column_null_profile(read_table(spark, tables_dir, "deck_records"))


def out_of_domain_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw source values that normalisation turns into null."""
    return Q.out_of_domain_sources(read_table(spark, tables_dir, "deck_records", ["id", "sourceName"]))


def deck_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deck: versions and re-fetches, fetch span, late stale versions, reclassification."""
    return Q.deck_version_history(
        read_table(spark, tables_dir, "deck_records", ["id", "fetchedAt", "updatedDate", "archetypeId"])
    )


def deck_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deck and version: the maindeck cards added and removed since its previous version."""
    return Q.deck_version_changes(read_table(spark, tables_dir, "deck_records", ["id", "updatedDate", "fetchedAt", "maindeck"]))


def late_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch day: rows, late rows and stale re-fetches."""
    return Q.late_arrivals_by_day(
        read_table(spark, tables_dir, "deck_records", ["id", "fetchedAt", "createdDate", "updatedDate"])
    )


def person_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player: how the handle varies across records and against the stored name."""
    return Q.person_name_variants(
        read_table(spark, tables_dir, "deck_records", ["personId", "person", "fetchedAt"]),
        read_table(spark, tables_dir, "people"),
    )


def decks_missing_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored decks without any board line (left by an interrupted load)."""
    return Q.decks_missing_boards(
        read_table(spark, tables_dir, "decks"),
        read_table(spark, tables_dir, "maindecks"),
        read_table(spark, tables_dir, "sideboards"),
        canonical_decks(spark, tables_dir, ["id", "maindeck", "sideboard"]),
    )


def duplicate_deck_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values occurring more than once in the stored tables or in the canonical decks."""
    sources = {t: read_table(spark, tables_dir, t, ["id"]) for t in ("decks", "people", "archetypes", "maindecks", "sideboards")}
    sources["canonical"] = canonical_decks(spark, tables_dir, ["id"])
    parts = [M.duplicate_keys(df, "id").select(F.lit(t).alias("tableName"), "keyValue", "rows") for t, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose referenced deck, player or archetype does not exist."""
    decks = read_table(spark, tables_dir, "decks")
    checks = [
        ("maindecks", "deckId", read_table(spark, tables_dir, "maindecks"), decks),
        ("sideboards", "deckId", read_table(spark, tables_dir, "sideboards"), decks),
        ("decks", "personId", decks, read_table(spark, tables_dir, "people")),
        ("decks", "archetypeId", decks, read_table(spark, tables_dir, "archetypes")),
    ]
    parts = [
        M.orphan_keys(child, fk, parent).select(F.lit(t).alias("tableName"), F.lit(fk).alias("columnName"), "value", "rows")
        for t, fk, child, parent in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def prepare_fetch_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season: the stored high-water mark, the ``since`` parameter and the default season."""
    seasons = read_table(spark, tables_dir, "season_codes", ["season_id"])
    default_season = seasons.count()
    marks = read_table(spark, tables_dir, "decks", ["seasonId", "updatedDatetime"]).groupBy("seasonId").agg(
        F.max("updatedDatetime").alias("_mark")
    )
    last = F.coalesce(F.col("_mark"), ntz_literal(DEFAULT_SINCE))
    return (
        seasons.select(F.col("season_id").alias("seasonId"))
        .join(marks, "seasonId", "left")
        .select(
            "seasonId",
            last.alias("lastUpdated"),
            to_epoch_seconds(last).cast("bigint").alias("since"),
            (F.col("seasonId") == F.lit(default_season)).alias("isDefault"),
        )
    )


def test_mode_sample(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    """Smoke-run mode: the current versions of the ``size`` smallest deck ids.

    The ids are found first, so only their records go through the version selection.
    """
    records = normalized_records(spark, tables_dir)
    first = records.select("id").distinct().orderBy("id").limit(size)
    return latest_versions(records.join(F.broadcast(first), "id", "left_semi"))


def stored_content_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns in which stored decks differ from fetched ones of the same update time, which no load corrects."""
    lines = {board: read_table(spark, tables_dir, table) for board, (table, _) in BOARDS.items()}
    return M.content_drift(read_table(spark, tables_dir, "decks"), lines, canonical_decks(spark, tables_dir))
