"""Report jobs over the canonical deck table.

Each function takes ``(spark, tables_dir)``, reads what it needs and returns
the report as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.operators import reports as R
from decklens.operators.maintain import rebuild_canonical
from decklens.plans.canonical import canonical_decks, normalized_records
from decklens.schema import BOARDS, GROUP
from decklens.sources.tables import read_table

# Canonical columns each family of reports reads.
WIN_RATE_COLUMNS = [*GROUP, "personId", "wins", "matches"]
DAY_COLUMNS = [*GROUP, "personId", "matches", "createdDatetime", "updatedDatetime"]
MAINDECK_STATS_COLUMNS = ["id", *GROUP, "wins", "matches", "maindeck"]
CONSENSUS_COLUMNS = ["id", *GROUP, "wins", "losses", "matches", "maindeck", "sideboard"]


def normalize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records in canonical form (27 columns plus ``fetchedAt``); repeats stay."""
    return normalized_records(spark, tables_dir)


def latest_deck_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current canonical version of every deck."""
    return canonical_decks(spark, tables_dir)


def archetype_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which archetypes win most, per season, source and archetype."""
    return R.archetype_win_rate(canonical_decks(spark, tables_dir, WIN_RATE_COLUMNS))


def archetype_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active players per season, source and archetype."""
    return R.archetype_day(canonical_decks(spark, tables_dir, DAY_COLUMNS))


def average_archetype_maindeck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maindeck card inclusion statistics per season, source and archetype."""
    return R.card_stats(canonical_decks(spark, tables_dir, MAINDECK_STATS_COLUMNS), "maindeck")


def average_archetype_sideboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sideboard card inclusion statistics per season, source and archetype."""
    return R.card_stats(canonical_decks(spark, tables_dir, ["id", *GROUP, "wins", "matches", "sideboard"]), "sideboard")


def average_archetype_deck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consensus 60 + 15 list per group, decks weighted by matches played."""
    return R.average_archetype_deck(canonical_decks(spark, tables_dir, CONSENSUS_COLUMNS))


def average_net_wins_archetype_deck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consensus 60 + 15 list per group, decks weighted by net wins."""
    return R.average_net_wins_archetype_deck(canonical_decks(spark, tables_dir, CONSENSUS_COLUMNS))


def consensus_deck_uniform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consensus 60 + 15 list per group, every deck weighted equally."""
    return R.consensus_deck_uniform(canonical_decks(spark, tables_dir, CONSENSUS_COLUMNS))


def archetype_deck_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decks per season, source and archetype."""
    return R.deck_counts(canonical_decks(spark, tables_dir, GROUP))


def source_rollup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decks per season under each source and under ``Both``."""
    return R.source_rollup_counts(canonical_decks(spark, tables_dir, ["seasonId", "sourceName"]))


# ------------------------------------------------------- over the stored tables


def _stored_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical decks rebuilt from the stored tables, decks of unknown archetype ids left out."""
    t = {n: read_table(spark, tables_dir, n) for n in ("decks", "people", "archetypes", "maindecks", "sideboards")}
    return rebuild_canonical(t["decks"], t["people"], t["archetypes"], t["maindecks"], t["sideboards"]).where(
        F.col("archetypeName").isNotNull()
    )


def archetype_card_stats_maindeck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maindeck card statistics per archetype over the stored tables."""
    return R.archetype_card_stats(
        read_table(spark, tables_dir, "decks"), read_table(spark, tables_dir, "maindecks"),
        read_table(spark, tables_dir, "archetypes"),
    )


def archetype_card_stats_sideboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sideboard card statistics per archetype over the stored tables."""
    return R.archetype_card_stats(
        read_table(spark, tables_dir, "decks"), read_table(spark, tables_dir, "sideboards"),
        read_table(spark, tables_dir, "archetypes"),
    )


def stored_archetype_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archetype win-rate report over everything already stored."""
    return R.archetype_win_rate(_stored_canonical(spark, tables_dir))


def stored_average_archetype_deck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matches-weighted consensus list over the stored tables, whose board lines are read as they are."""
    names = read_table(spark, tables_dir, "archetypes").where("archetype is not null")
    names = names.select(F.col("id").alias("archetypeId"), F.col("archetype").alias("archetypeName"))
    lines = {f"{board}_lines": read_table(spark, tables_dir, table).select(F.col("deckId").alias("id"), F.col("n").cast("int").alias("n"), "name")
             for board, (table, _) in BOARDS.items()}
    return R.average_archetype_deck(read_table(spark, tables_dir, "decks").join(names, "archetypeId"), **lines)
