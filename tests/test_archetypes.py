"""Card lists against archetypes: fit to the given label, and labels for unclassified decks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from decklens.operators import archetypes as T
from decklens.plans import analytics
from decklens.plans.canonical import canonical_decks
from tests.compare import assert_matches_sql

DECK = "id bigint, archetypeId bigint, maindeck array<struct<n:int,name:string>>"


@pytest.mark.parametrize("where", ["medium_dir", "odd_untied_dir"])
def test_label_fit_matches_reference_sql(spark, request, where):
    tables_dir = request.getfixturevalue(where)
    assert_matches_sql(analytics.archetype_label_fit(spark, tables_dir), tables_dir, "archetype_label_fit")


def test_label_fit_leaves_the_deck_itself_out(spark):
    """Made-up decks: one alone in its archetype, one without cards, one with entries that don't count."""
    decks = spark.createDataFrame([
        (1, 7, [(4, "a"), (1, "b")]), (2, 7, [(1, "a"), (2, "a"), (0, "c"), (3, None)]), (3, 7, []),
        (4, 8, [(1, "b"), (1, "c")]), (5, 9, [(1, "z")]), (6, -1, [(1, "z")])], DECK)
    fits = {r.id: tuple(r)[2:] for r in T.label_fit(decks).collect()}
    assert fits == {1: (0.25, 8, 0.5), 2: (0.5, None, 0.0), 4: (None, 7, pytest.approx(1 / 6)), 5: (None, None, 0.0)}
    assert T.label_fit(decks.limit(0)).isEmpty()


def test_held_out_decks_get_their_archetype(spark, medium_dir):
    found = analytics.classify_unknown_archetypes(spark, medium_dir)
    given = found.join(canonical_decks(spark, medium_dir, ["id", "archetypeId"]), "id").collect()
    asked = canonical_decks(spark, medium_dir, ["id", "archetypeId"]).where("archetypeId = -1 or id % 10 = 0").count()
    assert len(given) == asked == len({r.id for r in given})
    held_out = [r for r in given if r.heldOut]
    assert all(r.archetypeId == -1 for r in given if not r.heldOut)
    assert sum(r.archetypeId == r.predictedArchetypeId for r in held_out) > 0.95 * len(held_out)


def test_decks_without_cards_get_the_commonest_archetype(spark):
    """Made-up decks; cards of the two boards are told apart."""
    rows = [(1, 7, [(1, "a")], []), (2, 7, [(1, "a")], []), (3, 8, [], [(1, "a")]), (4, 0, [], None), (5, 0, [(2, "a")], []), (6, 0, [], [(1, "a")])]
    decks = spark.createDataFrame(rows, DECK + ", sideboard array<struct<n:int,name:string>>")
    decks = decks.withColumns({f"colorHas{c}": F.lit(False) for c in "WUBRGC"})
    found = T.classify(decks.where("archetypeId > 0"), decks.where("archetypeId = 0"))
    assert {r.id: r.predictedArchetypeId for r in found.collect()} == {4: 7, 5: 7, 6: 8}


def test_results_do_not_depend_on_the_size_of_tables(spark, monkeypatch):
    """Made-up decks of 30 archetypes, scored against all at once and against two at a time."""
    rows = [(i, i % 30, [(1, f"card {i * k % 37}") for k in range(1, 9)], [(1, f"card {i % 30}")]) for i in range(600)]
    decks = spark.createDataFrame(rows, DECK + ", sideboard array<struct<n:int,name:string>>")
    decks = decks.withColumns({f"colorHas{c}": F.lit(False) for c in "WUBRGC"})
    asked = decks.where("id % 10 = 0")
    once = sorted(T.label_fit(decks).collect()), sorted(T.classify(decks, asked).collect())
    assert len(once[0]) == 600 and len(once[1]) == 60
    monkeypatch.setattr(T, "TABLE_CELLS", 100)
    assert (sorted(T.label_fit(decks).collect()), sorted(T.classify(decks, asked).collect())) == once
