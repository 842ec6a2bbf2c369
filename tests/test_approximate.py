"""The approximate reports against their exact counterparts (which are checked against reference SQL)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from decklens.operators import approximate as X
from decklens.operators import reports as R
from decklens.plans import approximate, reports
from decklens.plans.canonical import canonical_decks


def _estimates_within(exact, approx, key_cols, exact_col, est_col, rel=0.05, exact_up_to=100):
    e = {tuple(r[k] for k in key_cols): r[exact_col] for r in exact.collect()}
    a = {tuple(r[k] for k in key_cols): r[est_col] for r in approx.collect()}
    assert set(e) == set(a), "the approximate report must have exactly the rows of the exact one"
    for k, v in e.items():
        if v <= exact_up_to:
            assert a[k] == v, (k, v, a[k])
        else:
            assert abs(a[k] - v) <= rel * v, (k, v, a[k])


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_approx_distinct_players(spark, medium_dir, odd_dir, which):
    d = medium_dir if which == "medium" else odd_dir
    exact = reports.archetype_win_rate(spark, d)
    approx = approximate.approx_distinct_players(spark, d)
    keys = ["seasonId", "sourceName", "archetypeId", "archetypeName"]
    _estimates_within(exact, approx, keys, "players", "playersEstimate")
    measures = ["decks", "wins", "matches"]
    assert exact.select(*keys, *measures).exceptAll(approx.select(*keys, *measures)).count() == 0


def test_approx_distinct_players_large_groups(spark):
    """Groups far beyond the exact range stay within 5% (made-up decks)."""
    n = 20000
    decks = spark.range(n).select(
        F.lit(1).cast("bigint").alias("seasonId"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.lit("League")).alias("sourceName"),
        (F.col("id") % 2).alias("archetypeId"),
        F.lit("x").alias("archetypeName"),
        (F.col("id") % 9000).alias("personId"),
        F.lit(3).alias("wins"),
        F.lit(5).alias("matches"),
    )
    _estimates_within(R.archetype_win_rate(decks), X.approx_distinct_players(decks),
                      ["seasonId", "sourceName", "archetypeId", "archetypeName"], "players", "playersEstimate")


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_approx_daily_active_players(spark, medium_dir, odd_dir, which):
    d = medium_dir if which == "medium" else odd_dir
    exact = reports.archetype_day(spark, d)
    approx = approximate.approx_daily_active_players(spark, d)
    _estimates_within(exact, approx, ["seasonId", "sourceName", "date", "archetypeId", "archetypeName"],
                      "players", "playersEstimate")


def _exact_card_counts(spark, d):
    decks = canonical_decks(spark, d, ["id", "seasonId", "maindeck"])
    return (
        decks.select("id", "seasonId", F.inline("maindeck"))
        .where("n > 0")
        .groupBy("seasonId", F.col("name").alias("card"))
        .agg(F.count_distinct("id").alias("decks"))
    )


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_card_heavy_hitters(spark, medium_dir, odd_dir, which):
    d = medium_dir if which == "medium" else odd_dir
    exact = {}
    for r in _exact_card_counts(spark, d).collect():
        exact.setdefault(r["seasonId"], {})[r["card"]] = r["decks"]
    got = {}
    for r in approximate.approx_card_heavy_hitters(spark, d).collect():
        got.setdefault(r["seasonId"], {})[r["card"]] = r["decksEstimate"]
    assert set(got) == set(exact)
    for season, counts in exact.items():
        top = got[season]
        assert len(top) == min(25, len(counts))
        ranked = sorted(counts.values(), reverse=True)
        cut = ranked[len(top) - 1]
        for card, est in top.items():
            assert abs(est - counts[card]) <= 0.02 * counts[card]
            assert counts[card] >= cut * 0.98
        # Every card clearly above the cut is reported.
        for card, c in counts.items():
            if c > cut * 1.02:
                assert card in top, (season, card, c, cut)


def _rank_ok(sorted_rates, q, value):
    n = len(sorted_rates)
    target = math.ceil(q * n)
    ok = [i + 1 for i, r in enumerate(sorted_rates) if abs(r - value) < 1e-12]
    if any(abs(p - target) <= 0.01 * n for p in ok):
        return True
    lo = [r for i, r in enumerate(sorted_rates) if abs(i + 1 - target) <= 0.01 * n]
    return bool(lo) and min(lo) <= value <= max(lo)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_approx_win_rate_quantiles(spark, medium_dir, odd_dir, which):
    d = medium_dir if which == "medium" else odd_dir
    decks = canonical_decks(spark, d, ["archetypeId", "wins", "matches"]).where("matches > 2")
    rates = {}
    for r in decks.select("archetypeId", (F.col("wins") / F.col("matches")).alias("r")).collect():
        rates.setdefault(r["archetypeId"], []).append(r["r"])
    got = approximate.approx_win_rate_quantiles(spark, d).collect()
    assert {r["archetypeId"] for r in got} == set(rates)
    for r in got:
        s = sorted(rates[r["archetypeId"]])
        assert r["decks"] == len(s)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(s, q, r[col]), (r["archetypeId"], q, r[col])
