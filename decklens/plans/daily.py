"""The published deck dataset, and the whole daily run around it.

The dataset holds every stored deck with its boards, as Parquet folders by season and archetype. A
sync compares it with the stored tables deck by deck and rewrites only folders with a difference, so
readers and caches of all other folders keep their files.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.operators.reports import archetype_win_rate
from decklens.plans.canonical import canonical_decks
from decklens.plans.exports import DECK_PARTITIONS, fill_partition_keys, write_decks
from decklens.plans.loads import rebuild_canonical_decks, run_load
from decklens.plans.pages import ingest_pages
from decklens.plans.registry import default_registry
from decklens.plans.reports import _stored_canonical
from decklens.schema import CANONICAL
from decklens.session import work_dir
from decklens.sources.sinks import materialize, sink_parquet
from decklens.sources.tables import read_table
from decklens.streaming.common import committed

#: Folders that are cleared at the same time; each takes a small Spark job.
CLEARED_AT_ONCE = 16


def read_deck_dataset(spark: SparkSession, path: str) -> DataFrame:
    """The published decks, with their 27 canonical columns."""
    return spark.read.schema(CANONICAL).parquet(path).select(*CANONICAL.fieldNames())


def _content(decks: DataFrame) -> Column:
    """Digest of a deck outside its folder's columns; the order of lines in a board doesn't count."""
    values = [F.sort_array(c) if c in ("maindeck", "sideboard") else F.col(c) for c in decks.columns if c not in DECK_PARTITIONS]
    return F.md5(F.to_json(F.struct(*(v.alias(f"c{i}") for i, v in enumerate(values))), {"ignoreNullFields": "false"}))


def changed_folders(published: DataFrame, decks: DataFrame) -> DataFrame:
    """Seasons and archetypes whose decks differ, with ``left``: how many ``decks`` they hold now."""
    told = lambda rows, old, new: rows.select(*DECK_PARTITIONS, _content(rows).alias("content"), F.lit(old).alias("old"), F.lit(new).alias("new"))
    both = told(published, 1, 0).union(told(decks, 0, 1))
    by_content = both.groupBy(*DECK_PARTITIONS, "content").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    folders = by_content.groupBy(*DECK_PARTITIONS).agg(F.sum("new").alias("left"), F.count_if(F.col("old") != F.col("new")).alias("differ"))
    return folders.where("differ > 0").drop("differ")


def sync_decks(spark: SparkSession, decks: DataFrame, path: str) -> None:
    """Bring the dataset at ``path`` to canonical ``decks``: one row per deck, none left in a folder that it moved from.

    Only folders whose decks differ are written. A folder that lost its last deck keeps one file without rows. New places
    are written before old ones are cleared, and a sync that stopped between is finished by the next one.
    """
    decks = materialize(spark, fill_partition_keys(decks, DECK_PARTITIONS), "current-decks")
    published = read_deck_dataset(spark, path)
    changed = materialize(spark, changed_folders(published, decks), "changed-folders")
    # The path of a file is URL-encoded, where a plus stands for itself.
    folder = F.url_decode(F.replace(F.regexp_replace("_metadata.file_path", "/[^/]*$", ""), F.lit("+"), F.lit("%2B")))
    left = published.select(*DECK_PARTITIONS, folder.alias("folder")).join(F.broadcast(changed.where("left = 0")), DECK_PARTITIONS)
    cleared = left.select("folder").distinct().collect()  # at most one per archetype and season
    rows = decks.join(changed.where("left > 0").select(*DECK_PARTITIONS), DECK_PARTITIONS, "left_semi")
    sink_parquet(rows.select(*decks.columns), path, DECK_PARTITIONS, mode="overwrite")
    empty = spark.createDataFrame([], CANONICAL).drop(*DECK_PARTITIONS)
    with ThreadPoolExecutor(CLEARED_AT_ONCE) as pool:
        list(pool.map(lambda row: empty.write.mode("overwrite").parquet(row.folder), cleared))


def sync_deck_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the stored decks, load the fetched records, and bring the dataset up to date; returns it as read back."""
    path, loaded = work_dir(spark, "deck-dataset"), work_dir(spark, "load")
    write_decks(spark, rebuild_canonical_decks(spark, tables_dir), path)
    run_load(spark, tables_dir, canonical_decks(spark, tables_dir), loaded)
    sync_decks(spark, rebuild_canonical_decks(spark, loaded), path)
    return read_deck_dataset(spark, path)


def run_once(spark: SparkSession, run_dir: str, step: str, work: Callable[[], object]) -> None:
    """Do ``work`` unless an earlier attempt of this run finished it; the record is written after the work."""
    record = f"{run_dir}/finished/{step}"
    if not committed(spark, record):
        work()
        spark.range(1).write.mode("overwrite").parquet(record)


def run_day(spark: SparkSession, pages: DataFrame, stored_dir: str, run_dir: str) -> str:
    """Load ``pages`` into the tables of ``stored_dir``, then publish decks and reports over everything stored.

    Writes ``tables``, ``canonical`` (the decks with their boards, from which the rest is made), ``decks`` and ``reports`` to ``run_dir`` and returns the tables' folder, from which the next day's
    run starts. A step that fails ends the run; called again with the same folder, the run goes on with that step.
    """
    tables, canonical, reports = f"{run_dir}/tables", f"{run_dir}/canonical", f"{run_dir}/reports"
    run_once(spark, run_dir, "load", lambda: ingest_pages(spark, pages, stored_dir, tables, mode="overwrite"))
    run_once(spark, run_dir, "canonical", lambda: sink_parquet(rebuild_canonical_decks(spark, tables), canonical, mode="overwrite"))
    decks = spark.read.parquet(canonical)
    run_once(spark, run_dir, "decks", lambda: write_decks(spark, decks, f"{run_dir}/decks"))
    run_once(spark, run_dir, "reports", lambda: default_registry().write(decks.where("archetypeName is not null"), reports))
    return tables


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run over the landed pages; returns the archetype win rates that it wrote."""
    run_dir = work_dir(spark, "day")
    tables = run_day(spark, read_table(spark, tables_dir, "deck_pages"), tables_dir, run_dir)
    schema = archetype_win_rate(_stored_canonical(spark, tables)).schema
    return spark.read.schema(schema).parquet(f"{run_dir}/reports/archetype_win_rate").select(*schema.names)


__all__ = ["changed_folders", "daily_run", "read_deck_dataset", "run_day", "run_once", "sync_deck_dataset", "sync_decks"]
