"""Approximate report jobs: sketch-based variants of the reports for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decklens.operators import approximate as X
from decklens.plans.canonical import canonical_decks
from decklens.plans.reports import DAY_COLUMNS, WIN_RATE_COLUMNS


def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archetype win-rate report with sketch-estimated distinct players."""
    return X.approx_distinct_players(canonical_decks(spark, tables_dir, WIN_RATE_COLUMNS))


def approx_daily_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active players per group with sketch-estimated distinct counts."""
    return X.approx_daily_active_players(canonical_decks(spark, tables_dir, DAY_COLUMNS))


def approx_card_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 most-played maindeck cards of each season."""
    return X.card_heavy_hitters(canonical_decks(spark, tables_dir, ["id", "seasonId", "maindeck"]))


def approx_win_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of per-deck win rate per archetype."""
    return X.approx_win_rate_quantiles(canonical_decks(spark, tables_dir, ["id", "archetypeId", "wins", "matches"]))
