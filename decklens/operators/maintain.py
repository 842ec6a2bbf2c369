"""Maintaining the five stored tables: change detection, upserts and the star split.

Stored tables are plain Parquet, which has no row-level update, so every
operator here is a pure function ``(stored, batch) -> new table``; a sink then
writes the result to a new location (never over the table being read).

All joins are equi-joins on keys. The batch of a daily load is small next to
the stored tables; Spark's runtime filters and adaptive execution turn the
joins against it into broadcast joins when its measured size allows, and into
shuffle joins (with skew splitting) when it does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decklens.schema import CANONICAL_COLUMNS, FLAT_DECK_COLUMNS
from decklens.sources.sinks import materialize


def changed_rows(batch: DataFrame, stored: DataFrame, key: str = "id", ts: str = "updatedDatetime") -> DataFrame:
    """Batch rows a load writes: new keys, or keys whose stored time is null or strictly older.

    A batch row with a null time wins only over an absent or null stored time;
    equal times keep the stored row. Adds ``storedUpdatedDatetime`` and ``isNew``.
    """
    old = stored.select(F.col(key), F.col(ts).alias("storedUpdatedDatetime"), F.lit(True).alias("_stored"))
    joined = batch.join(old, key, "left")
    keep = (
        F.col("_stored").isNull()
        | F.col("storedUpdatedDatetime").isNull()
        | (F.col("storedUpdatedDatetime") < F.col(ts))
    )
    return joined.where(keep).withColumn("isNew", F.col("_stored").isNull()).drop("_stored")


def changed_decks(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The change filter: ``id, updatedDatetime, storedUpdatedDatetime, isNew`` per changed deck."""
    return changed_rows(batch, stored).select("id", "updatedDatetime", "storedUpdatedDatetime", "isNew")


def count_replaced(changed: DataFrame) -> DataFrame:
    """One row: how many changed decks replace a stored deck and how many are inserted."""
    return changed.agg(
        F.coalesce(F.sum(F.when(~F.col("isNew"), 1)), F.lit(0)).cast("bigint").alias("replaced"),
        F.coalesce(F.sum(F.when(F.col("isNew"), 1)), F.lit(0)).cast("bigint").alias("inserted"),
    )


def upsert(stored: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Insert new keys and overwrite every column of existing ones (nulls included)."""
    return stored.join(batch.select(key), key, "left_anti").unionByName(batch.select(*stored.columns))


def insert_ignore(stored: DataFrame, candidates: DataFrame, key: str = "id") -> DataFrame:
    """Add only keys not yet stored; a stored row is never changed."""
    return stored.unionByName(candidates.join(stored.select(key), key, "left_anti").select(*stored.columns))


def append_strict(stored: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Append ``batch``; a key that is already stored or repeats in the batch is an error, raised before anything is written."""
    stored_already = batch.select(key).join(stored.select(key), key, "left_semi")
    if not stored_already.isEmpty() or not duplicate_keys(batch, key).isEmpty():
        raise ValueError(f"append would duplicate values of {key!r}")
    return stored.unionByName(batch.select(*stored.columns))


def first_name_per_key(rows: DataFrame, key: str, name: str, order: str = "id", out_key: str = "id",
                       out_name: str = "name") -> DataFrame:
    """One ``(key, name)`` per key: the non-null name on the row with the lowest ``order`` value."""
    return (
        rows.where(F.col(name).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.col(name), F.col(order)).alias(out_name))
        .withColumnRenamed(key, out_key)
    )


def people_dimension(decks: DataFrame) -> DataFrame:
    """``people`` rows from canonical decks: each player's handle on their lowest deck id."""
    return first_name_per_key(decks, "personId", "person")


def archetype_dimension(decks: DataFrame) -> DataFrame:
    """``archetypes`` rows from canonical decks: each archetype's name on its lowest deck id."""
    return first_name_per_key(decks, "archetypeId", "archetypeName", out_name="archetype")


def flat_decks(decks: DataFrame) -> DataFrame:
    """The 23 flat columns of the stored ``decks`` table."""
    return decks.select(*FLAT_DECK_COLUMNS)


def deck_lines(decks: DataFrame, board: str) -> DataFrame:
    """Stored board rows ``(deckId, n, name)`` of canonical decks, with the line position ``pos``."""
    return decks.select(F.col("id").alias("deckId"), F.posexplode(board).alias("pos", "line")).select(
        "deckId", "pos", F.col("line.n").alias("n"), F.col("line.name").alias("name")
    )


def replace_children(lines: DataFrame, new_lines: DataFrame, parents: DataFrame, fk: str = "deckId") -> DataFrame:
    """Drop every line of the changed ``parents`` (ids) and add their new lines.

    Deletion is keyed on the parent batch, so a board that became empty is cleared.
    """
    kept = lines.join(parents.select(F.col("id").alias(fk)), fk, "left_anti")
    return kept.select("deckId", "n", "name").unionByName(new_lines.select("deckId", "n", "name"))


def rebuild_canonical(
    decks: DataFrame, people: DataFrame, archetypes: DataFrame, maindecks: DataFrame, sideboards: DataFrame
) -> DataFrame:
    """The canonical nested decks from the five stored tables (the inverse of the star split).

    A deck without lines gets an empty board; orphan lines are ignored. Lines
    are gathered per deck (a group bounded by the size of one deck list) in
    the order they were stored, by surrogate id.
    """
    empty = F.array().cast("array<struct<n:int,name:string>>")

    def gathered(lines: DataFrame, board: str) -> DataFrame:
        ordered = F.sort_array(F.collect_list(F.struct("id", F.col("n").cast("int").alias("n"), "name")))
        return lines.groupBy(F.col("deckId").alias("_deck")).agg(
            F.transform(ordered, lambda s: F.struct(s["n"].alias("n"), s["name"].alias("name"))).alias(board)
        ).withColumnRenamed("_deck", "id")

    out = (
        decks.join(people.select(F.col("id").alias("personId"), F.col("name").alias("person")), "personId", "left")
        .join(archetypes.select(F.col("id").alias("archetypeId"), F.col("archetype").alias("archetypeName")),
              "archetypeId", "left")
        .join(gathered(maindecks, "maindeck"), "id", "left")
        .join(gathered(sideboards, "sideboard"), "id", "left")
    )
    boards = {"maindeck": F.coalesce("maindeck", empty), "sideboard": F.coalesce("sideboard", empty)}
    return out.select(*[boards[c].alias(c) if c in boards else F.col(c) for c in CANONICAL_COLUMNS])


def content_drift(stored: DataFrame, lines: dict[str, DataFrame], fetched: DataFrame) -> DataFrame:
    """``id, columnName`` for every column in which a stored deck differs from a fetched one with the same update time.

    ``stored`` is the flat decks table, ``lines`` its board lines by board, ``fetched`` canonical decks. Nulls equal each other. Boards
    are compared as multisets of lines: stored lines count 1 and fetched ones -1, and a board differs where a line's sum isn't 0.
    So no board is gathered in one place, and each task adds up its own lines first. A missing board equals an empty one.
    """
    times = stored.select("id", "updatedDatetime").distinct()
    same = materialize(fetched.sparkSession, fetched.join(times, ["id", "updatedDatetime"]), "same-time-decks")
    values = [c for c in FLAT_DECK_COLUMNS if c not in ("id", "updatedDatetime")]
    old = stored.select("id", "updatedDatetime", F.struct(*values).alias("old"))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in values)))
    drift = same.join(old, ["id", "updatedDatetime"]).select("id", F.explode(differing).alias("columnName"))
    for board, kept in lines.items():
        kept = kept.join(same.select(F.col("id").alias("deckId")), "deckId", "left_semi")
        both = kept.select("deckId", "n", "name", F.lit(1).alias("side")).union(
            deck_lines(same, board).select("deckId", "n", "name", F.lit(-1)))
        unequal = both.groupBy("deckId", "n", "name").agg(F.sum("side").alias("left")).where("left != 0")
        drift = drift.union(unequal.select("deckId", F.lit(board)))
    return drift.distinct()


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values that occur more than once, with their number of rows.

    Nearly all keys are unique, so they are sorted, which can spill, and only rows that repeat the key before them are counted.
    """
    place = F.row_number().over(Window.partitionBy("keyValue").orderBy("keyValue"))
    repeats = df.select(F.col(key).alias("keyValue")).withColumn("place", place).where("place > 1")
    return repeats.groupBy("keyValue").agg((F.count("*") + 1).alias("rows"))


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str = "id") -> DataFrame:
    """Child rows whose reference has no parent, counted per referenced value."""
    missing = child.select(F.col(fk).alias("value")).join(
        parent.select(F.col(pk).alias("value")), "value", "left_anti"
    )
    return missing.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))


def row_count_check(sent: dict[str, int], landed: dict[str, int]) -> list[tuple[str, int, int, bool]]:
    """``(table, sent, landed, ok)`` per table; equal counts are ok."""
    return [(t, sent[t], landed.get(t, 0), sent[t] == landed.get(t, 0)) for t in sent]
