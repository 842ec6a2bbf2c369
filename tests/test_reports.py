"""Reports over the canonical deck table, compared with independent reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from decklens.operators import reports as R
from decklens.plans import reports as jobs

SQL_CHECKED = [
    "normalize_records",
    "latest_deck_versions",
    "archetype_win_rate",
    "archetype_day",
    "average_archetype_maindeck",
    "average_archetype_sideboard",
    "average_archetype_deck",
    "average_net_wins_archetype_deck",
    "consensus_deck_uniform",
    "archetype_deck_counts",
    "source_rollup_counts",
]


def test_latest_version_law_on_ties(spark, odd_dir):
    """Every current row is one of the input versions, ids are unique and the
    newest time wins, also where differing versions tie."""
    from pyspark.sql import functions as F

    from decklens.plans.canonical import normalized_records

    current = jobs.latest_deck_versions(spark, odd_dir)
    assert current.count() == current.select("id").distinct().count()
    inputs = normalized_records(spark, odd_dir).drop("fetchedAt")
    assert current.subtract(inputs).count() == 0
    newest = inputs.groupBy("id").agg(F.max("updatedDatetime").alias("t"))
    mismatched = current.join(newest, "id").where(~F.col("t").eqNullSafe(F.col("updatedDatetime")))
    assert mismatched.count() == 0


def _brute_force_consensus(rows, k):
    """Expand every line into its copies, weigh each slot and keep the k first."""
    slots = {}
    for _id, group, weight, board in rows:
        for n, name in board:
            for copy in range(n):
                key = (group, name, copy)
                slots.setdefault(key, None)
                if weight is not None:
                    slots[key] = (slots[key] or 0) + weight
    out = {}
    for group in {r[1] for r in rows}:
        ranked = sorted(
            ((w, name, copy) for (g, name, copy), w in slots.items() if g == group),
            key=lambda s: (s[0] is None, -(s[0] or 0), s[1], s[2]),
        )
        counts = {}
        for _w, name, _copy in ranked[:k]:
            counts[name] = counts.get(name, 0) + 1
        out[group] = sorted(counts.items(), key=lambda c: (-c[1], c[0]))
    return out


def test_consensus_board_matches_brute_force(spark):
    from pyspark.sql import functions as F

    from decklens.operators.reports import consensus_board

    # Small made-up decks: negative and zero weights, a card on two lines, a
    # count far above the list size, ties between cards, and an empty board.
    rows = [
        (1, "a", 5, [(4, "Bolt"), (2, "Island"), (1, "Bolt")]),
        (2, "a", 3, [(3, "Bolt"), (70, "Swamp")]),
        (3, "a", -4, [(1, "Swamp"), (2, "Island")]),
        (4, "a", 0, [(5, "Opt")]),
        (5, "b", 1, [(2, "Opt"), (2, "Bolt")]),
        (6, "b", 1, [(2, "Bolt"), (0, "Opt")]),
        (7, "c", 2, []),
        (8, "d", -1, [(3, "Opt"), (1, "Bolt")]),
        (9, "d", 2, [(90, "Swamp")]),
    ]
    df = spark.createDataFrame(
        rows, "id bigint, g string, weight bigint, maindeck array<struct<n:int,name:string>>"
    ).withColumn("sourceName", F.lit("League"))
    for k in (1, 3, 7, 60):
        got = consensus_board(df, "maindeck", k, ["g", "sourceName"]).where("sourceName = 'League'").collect()
        result = {r["g"]: [(c["name"], c["n"]) for c in r["cards"]] for r in got}
        expected = {g: v for g, v in _brute_force_consensus([r for r in rows if r[0] != 7], k).items() if v}
        assert result == expected, k


def test_consensus_board_with_one_group_holding_most_decks(spark):
    import random

    from pyspark.sql import functions as F

    from decklens.operators.reports import consensus_board

    # Made-up decks: 20,000 in one group and 50 in another, random lists over
    # a pool of 120 cards with one to four copies and weights from 0 to 10.
    rnd = random.Random(11)
    pool = [f"card {i:03d}" for i in range(120)]
    rows = []
    for i in range(20_050):
        group = "hot" if i < 20_000 else "cold"
        board = [(rnd.randint(1, 4), rnd.choice(pool)) for _ in range(rnd.randint(0, 10))]
        rows.append((i, group, rnd.randint(0, 10), board))
    df = spark.createDataFrame(
        rows, "id bigint, g string, weight bigint, maindeck array<struct<n:int,name:string>>"
    ).withColumn("sourceName", F.lit("League"))
    for k in (15, 60):
        got = consensus_board(df, "maindeck", k, ["g", "sourceName"]).where("sourceName = 'League'").collect()
        result = {r["g"]: [(c["name"], c["n"]) for c in r["cards"]] for r in got}
        assert result == _brute_force_consensus(rows, k), k


def test_active_players_are_counted_without_shuffling_their_days(spark):
    """Made-up decks of two players: overlapping, nested, touching, reversed and shorter than a day."""
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    spans = [(1, at(1), at(5)), (1, at(2), at(3)), (1, at(4), at(8)), (1, at(9), at(9, 5)), (1, at(20), at(12)), (2, at(3, 12), at(5, 11)), (2, at(8), at(8))]
    decks = spark.createDataFrame([(1, "League", 7, "a", 1, *s) for s in spans],
                                  "seasonId long, sourceName string, archetypeId long, archetypeName string, matches int, personId long, createdDatetime timestamp_ntz, updatedDatetime timestamp_ntz")
    report = R.archetype_day(decks)
    days = {d: 1 for d in range(1, 10)} | {3: 2, 4: 2, 8: 2}
    assert sorted((r.sourceName, r.date - 20240100, r.players) for r in report.collect()) == sorted((s, d, n) for s in ("Both", "League") for d, n in days.items())
    shuffles = [x for x in report._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in x]
    assert shuffles and not any("personId" in x and "date" in x for x in shuffles)
