"""Metagame, card and player analytics over canonical decks.

Design rules used throughout:

* Card questions are answered from board *lines* reduced first to one row per
  ``(deck, card)``, so later groupings count decks without a distinct count.
* Per-player and per-group windows run on pre-aggregated rows whose number per
  key is bounded (seasons, days, archetypes), never on raw decks, so a player
  or archetype holding a large share of the decks does not make one huge task.
* Global denominators (all decks of a season, week, or of the whole table) are
  small grouped tables joined back on their key.
"""

from __future__ import annotations

import datetime as _dt
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklens.functions import color_string, ratio
from decklens.operators.reports import DEFAULT_AS_OF, active_days, filter_min_matches
from decklens.operators.rollup import with_both
from decklens.sources.sinks import materialize


def deck_cards(decks: DataFrame, boards: tuple[str, ...] = ("maindeck",), extra: list[str] | None = None) -> DataFrame:
    """One row per deck and card it lists (an entry with ``n > 0``), with the summed copies."""
    extra = extra or []
    parts = [decks.select("id", *extra, F.inline(b)) for b in boards]
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    return (
        lines.where(F.col("n") > 0)
        .groupBy("id", *extra, F.col("name").alias("card"))
        .agg(F.sum("n").cast("bigint").alias("copies"))
    )


def card_popularity_by_season(decks: DataFrame) -> DataFrame:
    """Per season and maindeck card: decks listing it, total copies and share of the season's decks."""
    per_deck = deck_cards(decks, extra=["seasonId"])
    season = decks.groupBy("seasonId").agg(F.count(F.lit(1)).alias("_seasonDecks"))
    return (
        per_deck.groupBy("seasonId", "card")
        .agg(F.count(F.lit(1)).alias("decks"), F.sum("copies").cast("bigint").alias("copies"))
        .join(season, "seasonId")
        .select("seasonId", "card", "decks", "copies", ratio("decks", "_seasonDecks").alias("share"))
    )


def card_inclusion_change(popularity: DataFrame, decks: DataFrame) -> DataFrame:
    """Season-over-season change of each card's share (0 before when absent, null when no decks before)."""
    seasons = decks.select(F.col("seasonId").alias("_prev")).distinct().withColumn("_prevHasDecks", F.lit(True))
    prev = popularity.select(
        (F.col("seasonId") + 1).alias("seasonId"), "card", F.col("share").alias("_prevShare")
    )
    out = (
        popularity.join(prev, ["seasonId", "card"], "left")
        .join(seasons, F.col("_prev") == F.col("seasonId") - 1, "left")
    )
    previous = F.when(F.col("_prevHasDecks"), F.coalesce("_prevShare", F.lit(0.0)))
    return out.select("seasonId", "card", "share", previous.alias("previousShare"),
                      (F.col("share") - previous).alias("change"))


def card_first_seen(decks: DataFrame) -> DataFrame:
    """Per card on either board: first creation time, first and last season, and decks listing it."""
    per_deck = deck_cards(decks, ("maindeck", "sideboard"), ["createdDatetime", "seasonId"])
    return per_deck.groupBy("card").agg(
        F.min("createdDatetime").alias("firstSeen"),
        F.min("seasonId").alias("firstSeason"),
        F.max("seasonId").alias("lastSeason"),
        F.count_distinct("id").alias("decks"),
    )


def card_sets(decks: DataFrame, board: str = "maindeck") -> DataFrame:
    """``(id, cards)``: each deck's distinct names of entries with ``n > 0``, computed inside its row."""
    names = F.transform(F.filter(board, lambda e: e["n"] > 0), lambda e: e["name"])
    return decks.select("id", F.array_distinct(names).alias("cards"))


def card_pair_cooccurrence(decks: DataFrame, min_share: float = 0.002, min_decks: int = 2) -> DataFrame:
    """Pairs of maindeck cards played together in at least ``max(ceil(share x decks), min_decks)`` decks.

    Each deck's card set is computed once (the current-version selection over
    the raw records runs a single time) and written to the shared work folder.
    A pair can only be that frequent if both its cards are, so the frequent
    cards are found first (one aggregate per card) and written too, so that
    their measured size decides how they are joined. Each deck's set is then reduced
    to frequent cards (a shuffle of the compact frequent ``(deck, card)`` rows
    only), its pairs are formed inside the row, and pair counts are summed
    with a partial aggregate. No deck is paired with another.
    """
    spark = decks.sparkSession
    # Computed once: the count, the frequent cards and the pairs all read these sets.
    sets = materialize(spark, card_sets(decks), "card-sets")
    total = sets.count()
    threshold = max(math.ceil(Fraction(str(min_share)) * total), min_decks)
    per_deck = sets.select("id", F.explode("cards").alias("card")).where(F.col("card").isNotNull())
    card_decks = per_deck.groupBy("card").agg(F.count(F.lit(1)).alias("decks"))
    frequent = materialize(spark, card_decks.where(F.col("decks") >= threshold), "frequent-cards")
    kept = per_deck.join(frequent.select("card"), "card", "left_semi")
    frequent_sets = kept.groupBy("id").agg(F.array_sort(F.collect_list("card")).alias("cards"))
    pairs_of = F.flatten(
        F.transform(
            "cards",
            lambda a, i: F.transform(
                F.slice("cards", i + 2, F.greatest(F.size("cards") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("cardA"), b.alias("cardB")),
            ),
        )
    )
    pairs = (
        frequent_sets.select(F.inline(pairs_of))
        .groupBy("cardA", "cardB")
        .agg(F.count(F.lit(1)).alias("together"))
        .where(F.col("together") >= threshold)
    )
    da = frequent.select(F.col("card").alias("cardA"), F.col("decks").alias("decksA"))
    db = frequent.select(F.col("card").alias("cardB"), F.col("decks").alias("decksB"))
    return pairs.join(da, "cardA").join(db, "cardB").select(
        "cardA", "cardB", "together", "decksA", "decksB",
        ratio("together", F.col("decksA") + F.col("decksB") - F.col("together")).alias("jaccard"),
    )


def archetype_metagame_share(decks: DataFrame) -> DataFrame:
    """Share of the field per season, source (and ``Both``) and archetype, with its rank."""
    counts = with_both(decks.select("seasonId", "sourceName", "archetypeId")).groupBy(
        "seasonId", "sourceName", "archetypeId"
    ).agg(F.count(F.lit(1)).alias("decks"))
    field = counts.groupBy("seasonId", "sourceName").agg(F.sum("decks").alias("_field"))
    w = Window.partitionBy("seasonId", "sourceName").orderBy(F.col("decks").desc(), F.col("archetypeId").asc())
    return counts.join(field, ["seasonId", "sourceName"]).select(
        "seasonId", "sourceName", "archetypeId", "decks", ratio("decks", "_field").alias("share"),
        F.row_number().over(w).alias("rank"),
    )


def _period_share_change(counts: DataFrame, period: str, step: Column) -> DataFrame:
    """Add ``share``, ``previousShare`` and ``change`` to per-period archetype deck counts."""
    totals = counts.groupBy(period).agg(F.sum("decks").alias("_total"))
    shares = counts.join(totals, period).withColumn("share", ratio("decks", "_total")).drop("_total")
    prev = shares.select(F.col(period).alias("_p"), "archetypeId", F.col("share").alias("_prevShare"))
    had = totals.select(F.col(period).alias("_q"), F.lit(True).alias("_had"))
    out = (
        shares.withColumn("_p", step)
        .join(prev, ["_p", "archetypeId"], "left")
        .join(had, F.col("_q") == F.col("_p"), "left")
    )
    previous = F.when(F.col("_had"), F.coalesce("_prevShare", F.lit(0.0)))
    return out.select(period, "archetypeId", "decks", "share", previous.alias("previousShare"),
                      (F.col("share") - previous).alias("change"))


def archetype_trend_weekly(decks: DataFrame) -> DataFrame:
    """Weekly (ISO weeks from Monday) share of decks per archetype and its change from the week before."""
    week = F.to_date(F.date_trunc("week", "createdDatetime")).alias("week")
    counts = decks.where(F.col("createdDatetime").isNotNull()).groupBy(week, "archetypeId").agg(
        F.count(F.lit(1)).alias("decks")
    )
    return _period_share_change(counts, "week", F.date_sub("week", 7))


def archetype_win_rate_by_month(decks: DataFrame, min_matches: int = 2) -> DataFrame:
    """Monthly win rate per archetype, all sources together."""
    month = F.to_date(F.date_trunc("month", "createdDatetime")).alias("month")
    return (
        filter_min_matches(decks, min_matches)
        .where(F.col("createdDatetime").isNotNull())
        .groupBy(month, "archetypeId")
        .agg(F.count(F.lit(1)).alias("decks"), F.sum("wins").cast("bigint").alias("wins"),
             F.sum("matches").cast("bigint").alias("matches"))
        .withColumn("winRate", ratio("wins", "matches"))
    )


def archetype_renames(raw: DataFrame) -> DataFrame:
    """Archetype ids seen under more than one name, with rows and time span per name."""
    named = raw.where(F.col("archetypeId").isNotNull() & F.col("archetypeName").isNotNull() & (F.col("archetypeName") != ""))
    per_name = named.groupBy("archetypeId", "archetypeName").agg(
        F.count(F.lit(1)).alias("rows"), F.min("createdDate").alias("_first"), F.max("createdDate").alias("_last")
    )
    multi = per_name.groupBy("archetypeId").agg(F.count(F.lit(1)).alias("_names")).where(F.col("_names") > 1)
    return per_name.join(multi.select("archetypeId"), "archetypeId").select(
        "archetypeId", "archetypeName", "rows",
        F.timestamp_seconds("_first").alias("firstSeen"), F.timestamp_seconds("_last").alias("lastSeen"),
    )


def omw_strength_by_archetype(decks: DataFrame) -> DataFrame:
    """Per season and archetype: decks, decks with an opponents' match-win %, and its mean."""
    return decks.groupBy("seasonId", "archetypeId").agg(
        F.count(F.lit(1)).alias("decks"), F.count("omwPercent").alias("omwDecks"),
        F.avg("omwPercent").alias("avgOmw"),
    )


def deck_retirement_rate(decks: DataFrame, source: str = "League") -> DataFrame:
    """Share of ``source`` decks retired early per season and archetype."""
    return (
        decks.where(F.col("sourceName") == source)
        .groupBy("seasonId", "archetypeId")
        .agg(F.count(F.lit(1)).alias("leagueDecks"),
             F.count(F.when(F.col("retired"), 1)).alias("retired"))
        .withColumn("retiredShare", ratio("retired", "leagueDecks"))
    )


def deck_list(decks: DataFrame) -> DataFrame:
    """Per deck: its maindeck list, one ``{name, n}`` per card with the summed copies, sorted by name."""
    per_card = decks.select("id", F.inline("maindeck")).groupBy("id", "name").agg(F.sum("n").cast("bigint").alias("n"))
    return (
        per_card.where(F.col("n") != 0)
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("name", "n"))).alias("maindeck"))
    )


def identical_deck_lists(decks: DataFrame, min_decks: int = 2) -> DataFrame:
    """Maindeck lists registered by at least ``min_decks`` decks, with decks, players and archetypes."""
    lists = deck_list(decks).join(decks.select("id", "personId", "archetypeId"), "id")
    return (
        lists.groupBy("maindeck")
        .agg(F.count(F.lit(1)).alias("decks"), F.count_distinct("personId").alias("players"),
             F.count_distinct("archetypeId").alias("archetypes"))
        .where(F.col("decks") >= min_decks)
    )


def archetype_card_signature(decks: DataFrame, min_in_arch: float = 0.5, min_lift: float = 3.0) -> DataFrame:
    """Cards common in an archetype (share >= ``min_in_arch``) and ``min_lift`` times rarer overall."""
    total = decks.count()
    per_deck = deck_cards(decks, extra=["archetypeId"])
    overall = per_deck.groupBy("card").agg((F.count(F.lit(1)) / F.lit(float(total))).alias("overall"))
    arch_decks = decks.groupBy("archetypeId").agg(F.count(F.lit(1)).alias("_archDecks"))
    in_arch = (
        per_deck.where(F.col("archetypeId") != -1)
        .groupBy("archetypeId", "card")
        .agg(F.count(F.lit(1)).alias("decks"))
        .join(arch_decks, "archetypeId")
        .withColumn("inArch", ratio("decks", "_archDecks"))
    )
    return (
        in_arch.join(overall, "card")
        .withColumn("lift", F.col("inArch") / F.col("overall"))
        .where((F.col("inArch") >= min_in_arch) & (F.col("lift") >= min_lift))
        .select("archetypeId", "card", "decks", "inArch", "overall", "lift")
    )


def player_records(decks: DataFrame) -> DataFrame:
    """Career record of every player."""
    return (
        decks.groupBy("personId")
        .agg(
            F.count(F.lit(1)).alias("decks"),
            *[F.sum(c).cast("bigint").alias(c) for c in ("wins", "losses", "draws", "matches")],
            F.count_distinct("seasonId").alias("seasons"),
            F.count_distinct(F.when(F.col("archetypeId") != -1, F.col("archetypeId"))).alias("archetypes"),
            F.min("createdDatetime").alias("firstCreated"),
            F.max("createdDatetime").alias("lastCreated"),
        )
        .select("personId", "decks", "wins", "losses", "draws", "matches", ratio("wins", "matches").alias("winRate"),
                "seasons", "archetypes", "firstCreated", "lastCreated")
    )


def player_season_leaderboard(decks: DataFrame, top: int = 20, min_matches: int = 20) -> DataFrame:
    """Top ``top`` players per season by win rate, among players with at least ``min_matches`` matches."""
    per_player = (
        filter_min_matches(decks, 2)
        .groupBy("seasonId", "personId")
        .agg(F.sum("wins").cast("bigint").alias("wins"), F.sum("matches").cast("bigint").alias("matches"))
        .where(F.col("matches") >= min_matches)
        .withColumn("winRate", ratio("wins", "matches"))
    )
    w = Window.partitionBy("seasonId").orderBy(F.col("winRate").desc(), F.col("wins").desc(), F.col("personId").asc())
    return (
        per_player.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(top))
        .select("seasonId", "rank", "personId", "wins", "matches", "winRate")
    )


def daily_active_players_total(decks: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct active players per day over all archetypes and sources."""
    rows = filter_min_matches(decks, 0).select("personId", "createdDatetime", "updatedDatetime")
    return active_days(rows, as_of).groupBy("date").agg(F.count_distinct("personId").alias("players"))


def rolling_7day_active_players(decks: DataFrame, days: int = 7) -> DataFrame:
    """Players and decks registered in the trailing ``days`` calendar days, for every date of the data.

    Each deck is counted on the ``days`` dates whose window holds its creation
    date; the calendar is generated from the first to the last creation date
    and days without decks get zeros.
    """
    created = decks.where(F.col("createdDatetime").isNotNull()).select(
        "personId", F.to_date("createdDatetime").alias("_d")
    )
    spread = created.withColumn("date", F.explode(F.sequence(F.col("_d"), F.date_add("_d", days - 1))))
    counts = spread.groupBy("date").agg(
        F.count_distinct("personId").alias("players"), F.count(F.lit(1)).alias("decks")
    )
    calendar = created.agg(F.min("_d").alias("_lo"), F.max("_d").alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi")).alias("date")
    )
    return calendar.join(counts, "date", "left").select(
        "date", F.coalesce("players", F.lit(0)).cast("bigint").alias("players"),
        F.coalesce("decks", F.lit(0)).cast("bigint").alias("decks"),
    )


def new_vs_returning_players(decks: DataFrame) -> DataFrame:
    """Per season: players, players in their first season, and returning players."""
    seasons = decks.select("personId", "seasonId").distinct()
    first = seasons.groupBy("personId").agg(F.min("seasonId").alias("_first"))
    return (
        seasons.join(first, "personId")
        .groupBy("seasonId")
        .agg(F.count(F.lit(1)).alias("players"),
             F.count(F.when(F.col("seasonId") == F.col("_first"), 1)).alias("newPlayers"))
        .withColumn("returning", F.col("players") - F.col("newPlayers"))
    )


def player_activity_streaks(decks: DataFrame) -> DataFrame:
    """Per player: active dates, the longest run of consecutive active dates and where it starts."""
    dates = decks.where(F.col("createdDatetime").isNotNull()).select(
        "personId", F.to_date("createdDatetime").alias("d")
    ).distinct()
    w = Window.partitionBy("personId").orderBy("d")
    islands = dates.withColumn("_island", F.date_sub("d", F.row_number().over(w).cast("int")))
    runs = islands.groupBy("personId", "_island").agg(F.count(F.lit(1)).alias("_len"), F.min("d").alias("_start"))
    return runs.groupBy("personId").agg(
        F.sum("_len").cast("bigint").alias("activeDates"),
        F.max("_len").cast("int").alias("longestStreak"),
        F.min_by("_start", F.struct((-F.col("_len")).alias("l"), F.col("_start").alias("s"))).alias("streakStart"),
    )


def player_archetype_loyalty(decks: DataFrame) -> DataFrame:
    """Per player: decks, archetypes played, the favourite archetype and its share."""
    per_arch = decks.where(F.col("archetypeId") != -1).groupBy("personId", "archetypeId").agg(
        F.count(F.lit(1)).alias("_n")
    )
    favourite = F.struct((-F.col("_n")).alias("n"), F.col("archetypeId").alias("a"))
    return (
        per_arch.groupBy("personId")
        .agg(F.sum("_n").cast("bigint").alias("decks"), F.count(F.lit(1)).alias("archetypes"),
             F.min_by("archetypeId", favourite).alias("topArchetypeId"), F.max("_n").alias("_top"))
        .select("personId", "decks", "archetypes", "topArchetypeId", ratio("_top", "decks").alias("topShare"))
    )


def season_summary(decks: DataFrame) -> DataFrame:
    """Per season and source (and ``Both``): decks, players, competitions, matches, unclassified share."""
    rows = with_both(decks.select("seasonId", "sourceName", "personId", "competitionId", "matches", "archetypeId"))
    return (
        rows.groupBy("seasonId", "sourceName")
        .agg(F.count(F.lit(1)).alias("decks"), F.count_distinct("personId").alias("players"),
             F.count_distinct("competitionId").alias("competitions"),
             F.sum("matches").cast("bigint").alias("matches"),
             F.count(F.when(F.col("archetypeId") == -1, 1)).alias("_unknown"))
        .select("seasonId", "sourceName", "decks", "players", "competitions", "matches",
                ratio("_unknown", "decks").alias("unknownShare"))
    )


def competition_standings(decks: DataFrame) -> DataFrame:
    """Per competition: season, size, players, matches and the winning deck.

    The winner is the deck that finished first (smallest id if several);
    without one, the deck with most wins, then fewest losses, then smallest id.
    """
    first = F.coalesce(F.col("finish") == 1, F.lit(False))
    key = F.struct(
        F.when(first, 0).otherwise(1).alias("f"),
        F.when(first, 0).otherwise(-F.col("wins")).alias("w"),
        F.when(first, 0).otherwise(F.col("losses")).alias("l"),
        F.col("id").alias("i"),
    )
    return decks.groupBy("competitionId").agg(
        F.min("seasonId").alias("seasonId"), F.count(F.lit(1)).alias("decks"),
        F.count_distinct("personId").alias("players"), F.sum("matches").cast("bigint").alias("matches"),
        F.min_by("id", key).alias("topDeckId"),
    )


def color_combination_stats(decks: DataFrame, min_matches: int = 2) -> DataFrame:
    """Popularity and win rate of each colour combination per season."""
    return (
        filter_min_matches(decks, min_matches)
        .groupBy("seasonId", color_string().alias("colors"))
        .agg(F.count(F.lit(1)).alias("decks"), F.sum("wins").cast("bigint").alias("wins"),
             F.sum("matches").cast("bigint").alias("matches"))
        .withColumn("winRate", ratio("wins", "matches"))
    )

