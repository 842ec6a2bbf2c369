"""Incremental loads into the five stored tables, and the jobs built on them.

A load takes a batch of canonical decks (one current row per id) and the
stored tables, keeps only the batch decks that are new or newer than the
stored copy, and produces the five tables after the load:

* ``people`` / ``archetypes``: stored rows unchanged, plus ids first seen;
* ``decks``: stored rows of unchanged ids, plus the changed decks;
* ``maindecks`` / ``sideboards``: stored lines of unchanged decks, plus every
  line of the changed decks with new surrogate ids (a board that became empty
  is cleared).

The tables are written to a new folder in the order people, archetypes,
maindecks, sideboards and decks last: if a load fails midway, the published
``decks`` still holds the old times, so a rerun finds the same changes and
repairs the rest. Loading the same batch again changes nothing, since no
batch deck is then strictly newer than its stored copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.operators import maintain as M
from decklens.operators import quality as Q
from decklens.operators.versions import latest_versions, replay_version_order
from decklens.plans.canonical import canonical_decks, normalized_records, raw_records
from decklens.schema import CANONICAL_COLUMNS, FLAT_DECK_COLUMNS, STORED_TABLES
from decklens.session import work_dir
from decklens.sources.sinks import materialize, sink_parquet, sink_parquet_counted, with_surrogate_ids
from decklens.sources.tables import StoredTables, read_table


@dataclass
class LoadPlan:
    """The five tables after a load, as lazy DataFrames, plus the changed decks."""

    changed: DataFrame
    tables: dict[str, DataFrame]


def _stored(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    s = StoredTables(spark, tables_dir)
    return {t: getattr(s, t) for t in STORED_TABLES}


def plan_load(spark: SparkSession, stored: dict[str, DataFrame], batch: DataFrame, number_lines: bool = True) -> LoadPlan:
    """The tables after loading ``batch`` (canonical decks, one row per id) into ``stored``.

    The changed decks are materialized once: every output table reads them.
    With ``number_lines`` the new board lines get surrogate ids following the
    stored ones.
    """
    changed = materialize(spark, M.changed_rows(batch, stored["decks"]), "changed-decks")
    tables = {
        "people": M.insert_ignore(stored["people"], M.people_dimension(changed)),
        "archetypes": M.insert_ignore(stored["archetypes"], M.archetype_dimension(changed)),
        "decks": M.upsert(stored["decks"], M.flat_decks(changed)),
    }
    for board, table in (("maindeck", "maindecks"), ("sideboard", "sideboards")):
        lines = stored[table]
        kept = lines.join(changed.select(F.col("id").alias("deckId")), "deckId", "left_anti")
        new = M.deck_lines(changed, board).drop("pos")
        if number_lines:
            start = (lines.agg(F.max("id")).first()[0] or 0) + 1
            new = with_surrogate_ids(new, start)
            tables[table] = kept.select(*lines.columns).unionByName(new.select(*lines.columns))
        else:
            tables[table] = kept.select("deckId", "n", "name").unionByName(new)
    return LoadPlan(changed, tables)


def write_load(plan: LoadPlan, out_dir: str, mode: str = "errorifexists") -> dict[str, int]:
    """Write the five tables (``decks`` last) and return the rows written per table."""
    return {t: sink_parquet_counted(plan.tables[t], f"{out_dir}/{t}.parquet", mode) for t in STORED_TABLES}


def run_load(spark: SparkSession, stored_dir: str, batch: DataFrame, out_dir: str,
             quarantine: DataFrame | None = None, mode: str = "errorifexists") -> dict[str, int]:
    """Load ``batch`` into the tables of ``stored_dir`` and publish the result in ``out_dir``.

    ``quarantine`` rows (records that cannot be loaded) are written next to
    the tables first. Returns the rows written per table. ``mode`` is the
    write mode of every table (``overwrite`` lets a replay rewrite its folder).
    """
    if quarantine is not None:
        sink_parquet(quarantine, f"{out_dir}/quarantine.parquet", mode=mode)
    return write_load(plan_load(spark, _stored(spark, stored_dir), batch), out_dir, mode)


def reconcile(spark: SparkSession, out_dir: str, sent: dict[str, int]) -> DataFrame:
    """``tableName, sent, landed, ok`` per written table; raises when any count differs."""
    landed = {t: read_table(spark, out_dir, t).count() for t in sent}
    rows = M.row_count_check(sent, landed)
    bad = [r for r in rows if not r[3]]
    if bad:
        raise RuntimeError(f"rows landed differ from rows sent: {bad}")
    return spark.createDataFrame(rows, "tableName string, sent bigint, landed bigint, ok boolean")


# ---------------------------------------------------------------- jobs


def changed_decks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch decks that are new, or newer than their stored copy."""
    return M.changed_decks(canonical_decks(spark, tables_dir, ["id", "updatedDatetime"]), read_table(spark, tables_dir, "decks"))


def count_replaced_decks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stored decks the batch replaces and how many it inserts."""
    return M.count_replaced(changed_decks(spark, tables_dir))


def upsert_decks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat decks table with every batch deck inserted or overwritten (no change filter)."""
    return M.upsert(read_table(spark, tables_dir, "decks"), M.flat_decks(canonical_decks(spark, tables_dir)))


def _changed_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.changed_rows(canonical_decks(spark, tables_dir), read_table(spark, tables_dir, "decks"))


def insert_new_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The people table after the load: stored names kept, players first seen added."""
    return M.insert_ignore(read_table(spark, tables_dir, "people"), M.people_dimension(_changed_canonical(spark, tables_dir)))


def insert_new_archetypes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archetypes table after the load: stored names kept, archetypes first seen added."""
    return M.insert_ignore(
        read_table(spark, tables_dir, "archetypes"), M.archetype_dimension(_changed_canonical(spark, tables_dir))
    )


def replace_board_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both board tables after the load, as ``board, deckId, n, name``.

    The changed decks are materialized once, as both boards read them twice.
    """
    changed = materialize(spark, _changed_canonical(spark, tables_dir), "changed-decks")
    parts = []
    for board, table, tag in (("maindeck", "maindecks", "main"), ("sideboard", "sideboards", "side")):
        lines = M.replace_children(read_table(spark, tables_dir, table), M.deck_lines(changed, board), changed)
        parts.append(lines.select(F.lit(tag).alias("board"), "deckId", "n", "name"))
    return parts[0].unionByName(parts[1])


def _batch_and_quarantine(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = raw_records(spark, tables_dir)
    return canonical_decks(spark, tables_dir), Q.validate_records(raw)


def load_record_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the fetched records into the five stored tables; returns the decks table as written."""
    out = work_dir(spark, "load")
    batch, quarantine = _batch_and_quarantine(spark, tables_dir)
    run_load(spark, tables_dir, batch, out, quarantine)
    return read_table(spark, out, "decks")


def load_daily_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decks table after loading each UTC fetch day's records as its own load, in day order.

    A day's load replaces a stored deck only with a strictly newer time (or
    over a null time), so the day-by-day sequence ends where one load ends
    whose batch holds, per deck, the version the sequence leaves current
    (:func:`replay_version_order`): the greatest time from the earliest day
    that reached it, or the latest day's version when every time is null.
    That batch is one aggregate over all records, so the replay costs one
    load instead of one per fetch day. The five tables are written as by
    :func:`load_record_batch`; the decks table is returned.
    """
    out = work_dir(spark, "replay")
    columns = list(CANONICAL_COLUMNS)
    batch = latest_versions(normalized_records(spark, tables_dir), columns, order=replay_version_order(columns))
    run_load(spark, tables_dir, batch, out, Q.validate_records(raw_records(spark, tables_dir)))
    return read_table(spark, out, "decks")


def reconcile_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the records, then check each written table holds exactly the rows the load defined."""
    out = work_dir(spark, "load")
    batch, quarantine = _batch_and_quarantine(spark, tables_dir)
    sent = run_load(spark, tables_dir, batch, out, quarantine)
    return reconcile(spark, out, sent)


def rebuild_canonical_decks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical nested decks rebuilt from the five stored tables."""
    s = _stored(spark, tables_dir)
    return M.rebuild_canonical(s["decks"], s["people"], s["archetypes"], s["maindecks"], s["sideboards"])


def split_star(spark: SparkSession, decks: DataFrame) -> dict[str, DataFrame]:
    """The five relational tables of canonical ``decks`` (ids must be unique)."""
    tables = {
        "people": M.people_dimension(decks),
        "archetypes": M.archetype_dimension(decks),
        "decks": M.flat_decks(decks),
    }
    for board, table in (("maindeck", "maindecks"), ("sideboard", "sideboards")):
        lines = M.deck_lines(decks, board).drop("pos")
        tables[table] = with_surrogate_ids(lines, 1).select("id", "deckId", "n", "name")
    return tables


def backfill(spark: SparkSession, decks: DataFrame, out_dir: str) -> dict[str, int]:
    """Check deck ids are unique, then write the five tables; returns rows written per table.

    The decks are written to the work folder first, as the check and each table read them.
    """
    decks = materialize(spark, decks, "decks-to-split")
    if M.duplicate_keys(decks, "id").limit(1).count() > 0:
        raise ValueError("deck ids repeat; nothing was written")
    tables = split_star(spark, decks)
    return {t: sink_parquet_counted(tables[t], f"{out_dir}/{t}.parquet") for t in STORED_TABLES}


def backfill_star_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the five relational tables from the canonical decks; rows per table as read back."""
    out = work_dir(spark, "backfill")
    written = backfill(spark, canonical_decks(spark, tables_dir), out)
    landed = [(t, read_table(spark, out, t).count()) for t in written]
    return spark.createDataFrame(landed, "tableName string, rows bigint")


__all__ = [
    "FLAT_DECK_COLUMNS",
    "LoadPlan",
    "backfill",
    "backfill_star_tables",
    "changed_decks",
    "count_replaced_decks",
    "insert_new_archetypes",
    "insert_new_people",
    "load_record_batch",
    "plan_load",
    "rebuild_canonical_decks",
    "reconcile",
    "reconcile_load_counts",
    "replace_board_lines",
    "run_load",
    "split_star",
    "upsert_decks",
    "write_load",
]
