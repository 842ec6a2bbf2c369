"""Archetypes seen through their card lists: how well decks fit them, and which one an unclassified deck belongs to.

Both jobs score every deck against all archetypes by adding up one number per card of the deck. Those numbers stand in tables
of cards and archetypes, which grow with the card pool and not with the decks. Tasks get one table at a time and add up its rows
deck by deck, so the scores of a deck against single archetypes are never rows of a DataFrame: only the best one leaves the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.schema import COLORS
from decklens.sources.sinks import materialize

#: Added to every count of decks when archetypes are learned, so that a card that an archetype never held doesn't rule it out.
SMOOTHING = 0.05
#: Scores are added up as whole numbers of this fraction, so that sums don't depend on the order of rows.
UNIT = 1e-6
#: Numbers that a table holds at most; more archetypes make more tables, each of which takes a pass over the decks.
TABLE_CELLS = 1 << 22
#: Decks that a task scores at once.
DECKS_AT_ONCE = 128


def card_names(board: str) -> Column:
    """The distinct names of a board's entries with ``n > 0``; entries without a name don't count."""
    named = F.filter(board, lambda e: (e["n"] > 0) & e["name"].isNotNull())
    return F.coalesce(F.array_distinct(F.transform(named, lambda e: e["name"])), F.array().cast("array<string>"))


def _counts(sets: DataFrame, item: str) -> DataFrame:
    """``archetypeId, size, item, decks``: how many of an archetype's ``size`` decks hold each item."""
    sizes = sets.groupBy("archetypeId").agg(F.count("*").alias("size"))
    held = sets.select("archetypeId", F.explode("items").alias(item)).groupBy("archetypeId", item).agg(F.count("*").alias("decks"))
    return held.join(sizes, "archetypeId")


@dataclass(frozen=True)
class ItemTable:
    """A number for each item (rows) and archetype (columns, by falling id); a last row of zeros is for all other items."""

    items: pa.Array
    archetypes: dict[str, np.ndarray]
    numbers: np.ndarray

    def sums(self, lists: pa.ListArray) -> np.ndarray:
        """For each list, the sum of its items' rows."""
        rows = pc.fill_null(pc.index_in(lists.flatten(), value_set=self.items), len(self.items)).to_numpy()
        ends = np.cumsum(pc.list_value_length(lists).to_numpy())
        # Each list gets the row of zeros too, so that none is empty.
        rows = np.insert(rows, ends, len(self.items))
        return np.add.reduceat(self.numbers[rows], np.concatenate([[0], ends[:-1] + np.arange(1, len(ends))]), axis=0)


def _tables(numbers: DataFrame, archetypes: DataFrame) -> Iterator[ItemTable]:
    """Tables of ``numbers`` (``archetypeId, item, number``) for some ``archetypes`` each, with the other columns of these."""
    items = numbers.select("item").distinct().toArrow()["item"].combine_chunks()
    archetypes = archetypes.orderBy(F.desc("archetypeId")).toArrow()
    width = max(1, TABLE_CELLS // (len(items) + 1))
    for start in range(0, len(archetypes), width):
        some = {name: column.to_numpy() for name, column in zip(archetypes.column_names, archetypes.slice(start, width).columns)}
        ids = some["archetypeId"]
        cells = numbers.where(F.col("archetypeId").between(int(ids[-1]), int(ids[0]))).toArrow()
        table = np.zeros((len(items) + 1, len(ids)), np.int64)
        place = lambda name, values: pc.index_in(cells[name], value_set=values).to_numpy()
        table[place("item", items), place("archetypeId", pa.array(ids))] = cells["number"].to_numpy()
        yield ItemTable(items, some, table)


def _scored(decks: DataFrame, tables: Iterator[ItemTable], score: Callable[[ItemTable, pa.RecordBatch], list], schema: str) -> DataFrame:
    """The columns that ``score`` gives for a few ``decks`` at a time, for every deck and table."""
    spark = decks.sparkSession

    def against(table: ItemTable) -> DataFrame:
        shared = spark.sparkContext.broadcast(table)  # at most TABLE_CELLS numbers

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), DECKS_AT_ONCE):
                    yield pa.RecordBatch.from_arrays(score(shared.value, batch.slice(start, DECKS_AT_ONCE)), names)

        return decks.mapInArrow(run, schema)

    names = [column.split()[0] for column in schema.split(", ")]
    return reduce(DataFrame.union, map(against, tables), spark.createDataFrame([], schema))


def _fits(table: ItemTable, decks: pa.RecordBatch) -> list:
    """``id, archetypeId``, the fit to that archetype if the table has it, and the best other archetype with its fit."""
    ids, sizes, hits = table.archetypes["archetypeId"], table.archetypes["size"], table.sums(decks["items"])
    cards = pc.list_value_length(decks["items"]).to_numpy().astype(np.int64)
    fits = hits / (sizes * cards[:, None])
    own = pc.fill_null(pc.index_in(decks["archetypeId"], value_set=pa.array(ids)), -1).to_numpy()
    here = np.flatnonzero(own >= 0)
    fits[here, own[here]] = 0
    # Without the deck itself, every card of it has one holder less.
    others = np.where(own >= 0, sizes[own] - 1, 0)
    own_fit = (hits[np.arange(len(own)), own] - cards) / np.maximum(others * cards, 1)
    best = fits.argmax(axis=1)
    other_fit = fits[np.arange(len(best)), best]
    return [decks["id"], decks["archetypeId"], pa.array(own_fit, mask=others == 0), pa.array(ids[best], mask=other_fit == 0), pa.array(other_fit)]


def label_fit(decks: DataFrame) -> DataFrame:
    """How well each classified deck fits its own archetype and the best other one, by maindeck cards.

    The fit to an archetype is the mean, over the deck's cards, of the share of the archetype's decks that hold the card; the
    deck itself doesn't count. ``ownFit`` is null for the only deck of an archetype. ``otherFit`` is 0, and
    ``otherArchetypeId`` null, if no other archetype holds any of its cards; of equal ones, the greatest id is named. Decks
    without cards get no row, but count as decks of their archetype.
    """
    spark = decks.sparkSession
    classified = decks.where(F.col("archetypeId") != -1)
    sets = materialize(spark, classified.select("id", "archetypeId", card_names("maindeck").alias("items")), "card-sets")
    holders = materialize(spark, _counts(sets, "item"), "card-holders")
    tables = _tables(holders.select("archetypeId", "item", F.col("decks").alias("number")), holders.select("archetypeId", "size").distinct())
    fits = _scored(sets.where(F.size("items") > 0), tables, _fits, "id long, archetypeId long, ownFit double, otherArchetypeId long, otherFit double")
    best = fits.groupBy("id", "archetypeId").agg(F.max("ownFit").alias("ownFit"), F.max(F.struct("otherFit", "otherArchetypeId")).alias("other"))
    return best.select("id", "archetypeId", "ownFit", "other.otherArchetypeId", "other.otherFit")


def _features(decks: DataFrame) -> Column:
    """What a deck is classified by: the cards of both boards and its colours, each kind with a mark of its own."""
    marked = lambda mark, names: F.transform(names, lambda name: F.concat(F.lit(mark), name))
    colors = F.array_compact(F.array(*(F.when(F.col(f"colorHas{c}"), F.lit(f"color {c}")) for c in COLORS)))
    return F.concat(marked("main ", card_names("maindeck")), marked("side ", card_names("sideboard")), colors)


def _likeliest(table: ItemTable, decks: pa.RecordBatch) -> list:
    """``id``, the likeliest archetype of the table and its score."""
    of = table.archetypes
    n = pc.list_value_length(decks["items"]).to_numpy().astype(np.int64)
    scores = table.sums(decks["items"]) + of["start"] + n[:, None] * of["each"]
    best = scores.argmax(axis=1)
    return [decks["id"], pa.array(of["archetypeId"][best]), pa.array(scores[np.arange(len(best)), best])]


def classify(labelled: DataFrame, decks: DataFrame) -> DataFrame:
    """``id, predictedArchetypeId`` for every row of ``decks``, learned from the ``labelled`` ones (naive Bayes).

    A deck goes to the archetype under which its cards and colours are likeliest, more common archetypes being likelier
    from the start. A deck without cards or colours goes to the most common archetype. Without labelled decks, no deck gets a row.
    """
    spark = decks.sparkSession
    sets = materialize(spark, labelled.select("archetypeId", _features(labelled).alias("items")), "labelled-sets")
    whole = lambda score: F.round(score / UNIT).cast("bigint")
    gains = _counts(sets, "item").select("archetypeId", "item", whole(F.log((F.col("decks") + SMOOTHING) / SMOOTHING)).alias("number"))
    sizes = sets.groupBy("archetypeId").agg(F.count("*").alias("size"))
    start = sizes.select("archetypeId", whole(F.log("size")).alias("start"),
                         whole(F.log(SMOOTHING / (F.col("size") + 2 * SMOOTHING))).alias("each"))
    tables = _tables(materialize(spark, gains, "item-gains"), start)
    scores = _scored(decks.select("id", _features(decks).alias("items")), tables, _likeliest, "id long, archetypeId long, score long")
    return scores.groupBy("id").agg(F.max(F.struct("score", "archetypeId"))["archetypeId"].alias("predictedArchetypeId"))
