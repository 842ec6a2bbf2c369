"""Analytics jobs compared with independent reference SQL."""

from __future__ import annotations

import pytest

NAMES = [
    "card_popularity_by_season", "card_inclusion_change", "card_first_seen", "card_pair_cooccurrence",
    "archetype_metagame_share", "archetype_trend_weekly", "archetype_win_rate_by_month", "archetype_renames",
    "omw_strength_by_archetype", "deck_retirement_rate", "identical_deck_lists", "archetype_card_signature",
    "player_records", "player_season_leaderboard", "daily_active_players_total", "rolling_7day_active_players",
    "new_vs_returning_players", "player_activity_streaks", "player_archetype_loyalty", "season_summary",
    "competition_standings", "color_combination_stats", "archetype_ancestry", "archetype_family_rollup",
]


def test_card_pair_cooccurrence_matches_brute_force(spark):
    import itertools
    import math

    from decklens.operators.analytics import card_pair_cooccurrence

    # Small made-up decks: a card on two lines, zero counts, a null name, an
    # empty board and a deck holding a single card.
    boards = [
        [(4, "Bolt"), (2, "Island"), (1, "Bolt"), (3, "Opt")],
        [(2, "Bolt"), (1, "Island"), (0, "Opt")],
        [(1, None), (2, "Bolt"), (2, "Opt")],
        [(1, "Island"), (1, "Opt"), (1, "Bolt"), (1, "Swamp")],
        [],
        [(1, "Swamp")],
        [(3, "Island"), (3, "Swamp")],
    ]
    df = spark.createDataFrame(
        [(i, b) for i, b in enumerate(boards)], "id bigint, maindeck array<struct<n:int,name:string>>"
    )
    sets = [{name for n, name in b if n > 0 and name is not None} for b in boards]
    for share in (0.002, 0.4):
        threshold = max(math.ceil(share * len(boards)), 2)
        expected = {}
        for a, b in itertools.combinations(sorted(set().union(*sets)), 2):
            together = sum(1 for s in sets if a in s and b in s)
            if together >= threshold:
                da, db = sum(a in s for s in sets), sum(b in s for s in sets)
                expected[(a, b)] = (together, da, db, together / (da + db - together))
        got = {
            (r.cardA, r.cardB): (r.together, r.decksA, r.decksB, r.jaccard)
            for r in card_pair_cooccurrence(df, min_share=share).collect()
        }
        assert got == expected, share


def test_card_pair_cooccurrence_with_a_card_in_every_deck(spark):
    import itertools
    import math
    import random
    from collections import Counter

    from decklens.operators.analytics import card_pair_cooccurrence

    # Made-up decks: 20,000 random lists over 300 cards, each also holding the
    # same basic land, so one card and its pairs sit in every deck.
    rnd = random.Random(5)
    pool = [f"card {i:03d}" for i in range(300)]
    boards = [[(4, "Island")] + [(rnd.randint(1, 4), rnd.choice(pool)) for _ in range(rnd.randint(0, 12))]
              for _ in range(20_000)]
    df = spark.createDataFrame(
        [(i, b) for i, b in enumerate(boards)], "id bigint, maindeck array<struct<n:int,name:string>>"
    )
    sets = [sorted({name for _, name in b}) for b in boards]
    threshold = max(math.ceil(0.002 * len(boards)), 2)
    singles = Counter(c for s in sets for c in s)
    together = Counter(p for s in sets for p in itertools.combinations(s, 2))
    expected = {
        (a, b): (t, singles[a], singles[b], t / (singles[a] + singles[b] - t))
        for (a, b), t in together.items() if t >= threshold
    }
    got = {
        (r.cardA, r.cardB): (r.together, r.decksA, r.decksB, r.jaccard)
        for r in card_pair_cooccurrence(df).collect()
    }
    assert got == expected
