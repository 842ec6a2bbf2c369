"""Analytics jobs over the canonical decks (and the archetype hierarchy)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.operators import analytics as A
from decklens.operators import archetypes as T
from decklens.operators import hierarchy as H
from decklens.plans.canonical import canonical_decks
from decklens.schema import COLORS
from decklens.sources.sinks import materialize
from decklens.sources.tables import read_table


def card_popularity_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decks, copies and share of the season's decks for each maindeck card."""
    return A.card_popularity_by_season(canonical_decks(spark, tables_dir, ["id", "seasonId", "maindeck"]))


def card_inclusion_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season-over-season change of each maindeck card's share of decks."""
    decks = canonical_decks(spark, tables_dir, ["id", "seasonId", "maindeck"])
    return A.card_inclusion_change(A.card_popularity_by_season(decks), decks)


def card_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each card first and last appeared, and how many decks played it."""
    return A.card_first_seen(canonical_decks(spark, tables_dir, ["id", "seasonId", "createdDatetime", "maindeck", "sideboard"]))


def card_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maindeck card pairs frequently played together, with support and Jaccard similarity."""
    return A.card_pair_cooccurrence(canonical_decks(spark, tables_dir, ["id", "maindeck"]))


def archetype_metagame_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the field and rank of each archetype per season and source."""
    return A.archetype_metagame_share(canonical_decks(spark, tables_dir, ["seasonId", "sourceName", "archetypeId"]))


def archetype_trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly share of decks per archetype and its change from the previous week."""
    return A.archetype_trend_weekly(canonical_decks(spark, tables_dir, ["createdDatetime", "archetypeId"]))


def archetype_win_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly win rate of each archetype."""
    return A.archetype_win_rate_by_month(canonical_decks(spark, tables_dir, ["createdDatetime", "archetypeId", "wins", "matches"]))


def archetype_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archetypes seen under more than one name, with when each name was used."""
    return A.archetype_renames(
        read_table(spark, tables_dir, "deck_records", ["archetypeId", "archetypeName", "createdDate"])
    )


def omw_strength_by_archetype(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean opponents' match-win percentage faced per season and archetype."""
    return A.omw_strength_by_archetype(canonical_decks(spark, tables_dir, ["seasonId", "archetypeId", "omwPercent"]))


def deck_retirement_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of league decks retired early per season and archetype."""
    return A.deck_retirement_rate(canonical_decks(spark, tables_dir, ["seasonId", "archetypeId", "sourceName", "retired"]))


def identical_deck_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maindeck lists registered by more than one deck."""
    return A.identical_deck_lists(canonical_decks(spark, tables_dir, ["id", "personId", "archetypeId", "maindeck"]))


def archetype_card_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards common in an archetype and much rarer in the field."""
    return A.archetype_card_signature(canonical_decks(spark, tables_dir, ["id", "archetypeId", "maindeck"]))


def player_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career record of every player."""
    return A.player_records(canonical_decks(spark, tables_dir, ["personId", "seasonId", "archetypeId", "createdDatetime", "wins", "losses", "draws", "matches"]))


def player_season_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 players of each season by win rate."""
    return A.player_season_leaderboard(canonical_decks(spark, tables_dir, ["seasonId", "personId", "wins", "matches"]))


def daily_active_players_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active players per day across all archetypes and sources."""
    return A.daily_active_players_total(canonical_decks(spark, tables_dir, ["personId", "matches", "createdDatetime", "updatedDatetime"]))


def rolling_7day_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players and decks registered in the trailing seven days, for every day."""
    return A.rolling_7day_active_players(canonical_decks(spark, tables_dir, ["personId", "createdDatetime"]))


def new_vs_returning_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and returning players per season."""
    return A.new_vs_returning_players(canonical_decks(spark, tables_dir, ["personId", "seasonId"]))


def player_activity_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive days on which each player registered a deck."""
    return A.player_activity_streaks(canonical_decks(spark, tables_dir, ["personId", "createdDatetime"]))


def player_archetype_loyalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How loyal each player is to one archetype."""
    return A.player_archetype_loyalty(canonical_decks(spark, tables_dir, ["personId", "archetypeId"]))


def season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decks, players, competitions, matches and unclassified share per season and source."""
    return A.season_summary(canonical_decks(spark, tables_dir, ["seasonId", "sourceName", "personId", "competitionId", "matches", "archetypeId"]))


def competition_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, players, matches and winning deck of every competition."""
    return A.competition_standings(canonical_decks(spark, tables_dir, ["id", "competitionId", "seasonId", "personId", "matches", "finish", "wins", "losses"]))


def color_combination_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity and win rate of each colour combination per season."""
    return A.color_combination_stats(canonical_decks(spark, tables_dir, ["seasonId", "matches", "wins", "colorHasW", "colorHasU", "colorHasB", "colorHasR", "colorHasG", "colorHasC"]))


def archetype_ancestry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ancestors of every archetype, with their depth."""
    return H.ancestry(spark, read_table(spark, tables_dir, "archetype_tree"))


def archetype_family_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archetype results rolled up to their root families per season."""
    return H.archetype_family_rollup(
        spark, canonical_decks(spark, tables_dir, ["seasonId", "archetypeName", "personId", "wins", "matches"]),
        read_table(spark, tables_dir, "archetype_tree")
    )


def archetype_label_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each deck fits its archetype and the best other one, to find decks filed under the wrong one."""
    return T.label_fit(canonical_decks(spark, tables_dir, ["id", "archetypeId", "maindeck"]))


def classify_unknown_archetypes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An archetype for every unclassified deck, learned from classified ones.

    Every tenth classified deck (its id is divisible by 10) is held out and classified too, to measure how often that is right.
    """
    columns = ["id", "archetypeId", "maindeck", "sideboard", *(f"colorHas{c}" for c in COLORS)]
    decks = materialize(spark, canonical_decks(spark, tables_dir, columns), "decks-to-classify")
    known = F.col("archetypeId") != -1
    held_out = known & (F.col("id") % 10 == 0)
    asked = decks.where(~known | held_out)
    found = T.classify(decks.where(known & ~held_out), asked)
    return asked.select("id", held_out.alias("heldOut")).join(found, "id")
