"""Approximate variants of the reports, for inputs too large for exact distinct counts.

Distinct player counts use mergeable HLL sketches (``hll_sketch_agg``). A
sketch is built per source group; the ``Both`` total merges the per-source
sketches (``hll_union_agg``) instead of duplicating rows, so the second level
works on aggregated rows only. With ``lgConfigK = 14`` a sketch keeps exact
coupons up to several hundred distinct values (small groups come out exact)
and has a relative standard error of about 0.8% beyond that.

Quantiles use ``percentile_approx`` (a mergeable quantile summary with a rank
error of at most ``n / accuracy``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklens.functions import ratio
from decklens.operators.reports import DEFAULT_AS_OF, active_days, filter_min_matches
from decklens.schema import BOTH, GROUP

# Sketch size: 2^14 registers, exact up to several hundred distinct values.
HLL_LG_K = 14
# Rank accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def _rollup_with_sketch(df: DataFrame, keys: list[str], distinct_of: str, additive: dict[str, Column],
                        estimate: str, source: str = "sourceName") -> DataFrame:
    """Per ``keys`` (including ``source``): an HLL estimate of distinct ``distinct_of`` plus ``additive`` measures.

    The ``Both`` rows merge the per-source sketches and sum the additive
    measures of the per-source rows; per-source rows with a null source count
    only towards ``Both``.
    """
    per_source = df.groupBy(*keys).agg(
        F.hll_sketch_agg(distinct_of, HLL_LG_K).alias("_sketch"), *[m.alias(n) for n, m in additive.items()]
    )
    other = [k for k in keys if k != source]
    both = (
        per_source.groupBy(*other)
        .agg(F.hll_union_agg("_sketch").alias("_sketch"), *[F.sum(n).alias(n) for n in additive])
        .withColumn(source, F.lit(BOTH))
    )
    rows = per_source.where(F.col(source).isNotNull()).unionByName(both.select(*keys, "_sketch", *additive))
    return rows.withColumn(estimate, F.hll_sketch_estimate("_sketch").cast("double")).drop("_sketch")


def approx_distinct_players(decks: DataFrame, min_matches: int = 2) -> DataFrame:
    """The archetype win-rate report with an approximate distinct player count per group.

    Decks, wins and matches stay exact; ``playersEstimate`` comes from a
    player sketch per group.
    """
    rows = filter_min_matches(decks, min_matches).select(*GROUP, "personId", "wins", "matches")
    out = _rollup_with_sketch(
        rows, GROUP, "personId",
        {"decks": F.count(F.lit(1)), "wins": F.sum("wins").cast("bigint"), "matches": F.sum("matches").cast("bigint")},
        "playersEstimate",
    )
    return out.select(*GROUP, "playersEstimate", "decks", "wins", "matches")


def approx_daily_active_players(decks: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily active players per season, source, day and archetype, counted with player sketches.

    The rows are those of the exact daily report (decks with matches > 0 over
    their activity days); only the distinct count is approximate.
    """
    rows = filter_min_matches(decks, 0).select(*GROUP, "personId", "createdDatetime", "updatedDatetime")
    days = active_days(rows, as_of).select(*GROUP, "date", "personId")
    keys = ["seasonId", "sourceName", "date", "archetypeId", "archetypeName"]
    return _rollup_with_sketch(days, keys, "personId", {}, "playersEstimate").select(*keys, "playersEstimate")


def card_heavy_hitters(decks: DataFrame, top: int = 25) -> DataFrame:
    """The ``top`` most-played maindeck cards of each season, by decks listing them.

    A deck counts once per card name it lists with ``n > 0`` (repeated entries
    of one name inside a deck collapse inside the deck row, so no shuffle on
    the deck id is needed). The count per ``(season, card)`` is a partial
    aggregate: every map task reduces its rows to at most one row per season
    and card, a key space bounded by the card pool rather than by the data, so
    the counts are exact at the cost of one scan and a small shuffle. Ties at
    the cut are broken by card name.
    """
    names = F.array_distinct(F.transform(F.filter("maindeck", lambda e: e["n"] > 0), lambda e: e["name"]))
    counts = (
        decks.select("seasonId", F.explode(names).alias("card"))
        .groupBy("seasonId", "card")
        .agg(F.count(F.lit(1)).alias("_decks"))
    )
    rank = F.row_number().over(Window.partitionBy("seasonId").orderBy(F.col("_decks").desc(), F.col("card")))
    return (
        counts.withColumn("_rank", rank)
        .where(F.col("_rank") <= top)
        .select("seasonId", "card", F.col("_decks").cast("double").alias("decksEstimate"))
    )


def approx_win_rate_quantiles(decks: DataFrame, min_matches: int = 2,
                              quantiles: tuple[float, ...] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Approximate quantiles of per-deck win rate for each archetype (all seasons and sources).

    Columns ``p10``, ``p50``, ``p90`` for the default quantiles; ``decks`` is exact.
    """
    rate = ratio("wins", "matches")
    q = F.percentile_approx(rate, list(quantiles), QUANTILE_ACCURACY)
    names = [f"p{round(x * 100)}" for x in quantiles]
    return (
        filter_min_matches(decks, min_matches)
        .groupBy("archetypeId")
        .agg(F.count(F.lit(1)).alias("decks"), q.alias("_q"))
        .select("archetypeId", "decks", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )
