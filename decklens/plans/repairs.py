"""Repairs of what interrupted loads and late records leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.operators import maintain as M
from decklens.operators.reports import restated_win_rates
from decklens.operators.versions import latest_versions, versions_between
from decklens.plans.canonical import normalized_records
from decklens.session import work_dir
from decklens.sources.sinks import materialize, sink_parquet, with_surrogate_ids
from decklens.sources.tables import read_table

BOARDS = {"maindecks": ("maindeck", "main"), "sideboards": ("sideboard", "side")}


def missing_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, maindeck, sideboard`` as fetched, for stored decks that have no line although their time is current.

    A load that stopped after writing decks leaves such decks, and later loads pass over them, as no fetched version is
    newer. A deck whose fetched version has another time, or no line either, is none of them.
    """
    decks = read_table(spark, tables_dir, "decks", ["id", "updatedDatetime"]).where("updatedDatetime is not null")
    for table in BOARDS:
        decks = decks.join(read_table(spark, tables_dir, table, ["deckId"]), F.col("id") == F.col("deckId"), "left_anti")
    decks = materialize(spark, decks, "decks-without-lines")
    fetched = normalized_records(spark, tables_dir).join(decks.select("id"), "id", "left_semi")
    current = latest_versions(fetched, ["id", "updatedDatetime", "maindeck", "sideboard"])
    current = current.where((F.size("maindeck") > 0) | (F.size("sideboard") > 0))
    return current.join(decks, ["id", "updatedDatetime"], "left_semi").drop("updatedDatetime")


def repair_boards(spark: SparkSession, tables_dir: str, out_dir: str, first_ids: dict[str, int] | None = None) -> None:
    """Append the lines of ``missing_boards`` to both board tables, in ``out_dir``.

    New lines are numbered after the stored ones, or from ``first_ids`` on, by table. Both tables are checked before the
    first is written: if a number is taken, it is an error and nothing is written.
    """
    decks = materialize(spark, missing_boards(spark, tables_dir), "decks-to-repair")
    repaired = {}
    for table, (board, _) in BOARDS.items():
        stored = read_table(spark, tables_dir, table)
        first = (first_ids or {}).get(table) or (stored.agg(F.max("id")).first()[0] or 0) + 1
        lines = materialize(spark, with_surrogate_ids(M.deck_lines(decks, board).drop("pos"), first), f"new-{table}")
        repaired[table] = M.append_strict(stored, lines)
    for table, lines in repaired.items():
        sink_parquet(lines, f"{out_dir}/{table}.parquet")


def repair_missing_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both board tables after the repair, as ``board, deckId, n, name``."""
    out = work_dir(spark, "board-repair")
    repair_boards(spark, tables_dir, out)
    parts = [read_table(spark, out, t).select(F.lit(tag).alias("board"), "deckId", "n", "name") for t, (_, tag) in BOARDS.items()]
    return parts[0].union(parts[1])


def season_report_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each season's archetype win rates have moved since the season closed, through late and corrected records."""
    seasons = read_table(spark, tables_dir, "season_codes", ["season_id", "ends_at"])
    ends = sorted({r.ends_at for r in seasons.where("ends_at is not null").collect()})  # one moment per season
    columns = ["seasonId", "archetypeId", "wins", "matches"]
    return restated_win_rates(versions_between(normalized_records(spark, tables_dir), ends, columns), seasons)


__all__ = ["missing_boards", "repair_boards", "repair_missing_boards", "season_report_restatements"]
