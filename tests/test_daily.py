"""The daily run, the published deck dataset, board repair and restated reports."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from decklens.operators.versions import versions_between
from decklens.plans import daily, exports, loads, pages, repairs
from decklens.session import work_dir
from decklens.sources.tables import read_table
from tests.compare import assert_matches_sql, rows_of_spark


@pytest.mark.parametrize("where", ["medium_dir", "odd_untied_dir"])
@pytest.mark.parametrize("job", [repairs.repair_missing_boards, repairs.season_report_restatements])
def test_matches_reference_sql(spark, request, job, where):
    tables_dir = request.getfixturevalue(where)
    assert_matches_sql(job(spark, tables_dir), tables_dir, job.__name__)


def link_tables(source: str, target: str, *names: str) -> None:
    for name in names:
        os.symlink(f"{source.removeprefix('file:')}/{name}.parquet", f"{target}/{name}.parquet")


def test_board_repair_is_complete_and_all_or_nothing(spark, medium_dir, tmp_path):
    out = work_dir(spark, "repaired")
    taken = read_table(spark, medium_dir, "sideboards").agg(F.max("id")).first()[0]
    with pytest.raises(ValueError, match="duplicate"):
        repairs.repair_boards(spark, medium_dir, out, {"sideboards": taken})
    assert not os.path.exists(out.removeprefix("file:"))
    repairs.repair_boards(spark, medium_dir, out)
    assert read_table(spark, out, "maindecks").groupBy("id").count().where("count > 1").isEmpty()
    link_tables(medium_dir, str(tmp_path), "decks", "deck_records")
    link_tables(out, str(tmp_path), "maindecks", "sideboards")
    assert repairs.missing_boards(spark, str(tmp_path)).isEmpty()


def files(path: str) -> dict[str, set[str]]:
    """Data files by folder."""
    return {os.path.basename(d): {f for f in names if f.endswith(".parquet")} for d, _, names in os.walk(path.removeprefix("file:")) if "=" in d}


def test_sync_moves_decks_and_keeps_other_files(spark, small_dir):
    """Decks that the test moves: the only one of a folder, one of several, and one whose folder's name has special characters."""
    path = work_dir(spark, "published")
    decks = loads.rebuild_canonical_decks(spark, small_dir).orderBy("id").limit(60)
    decks = decks.withColumn("archetypeName", F.when(F.col("id") % 3 == 0, "50% + more/less: ä").otherwise("plain")).withColumn("archetypeId", F.col("id") % 3)
    alone = decks.agg(F.min("id")).first()[0]
    decks = decks.withColumn("seasonId", F.when(F.col("id") == alone, 99).otherwise(1).cast("bigint"))
    decks = spark.createDataFrame(decks.collect(), decks.schema)
    exports.export_decks(spark, decks, path)
    before = files(path)
    daily.sync_decks(spark, decks.withColumn("maindeck", F.reverse("maindeck")), path)
    assert files(path) == before
    moved = decks.withColumn("seasonId", F.when(F.col("seasonId") == 99, 1).otherwise(F.col("seasonId")))
    daily.sync_decks(spark, moved, path)
    got = rows_of_spark(daily.read_deck_dataset(spark, path), sort_lists=True)
    assert got == rows_of_spark(moved.select(*daily.CANONICAL.fieldNames()), sort_lists=True)
    after = files(path)
    assert sum(before[name] != after[name] for name in before) <= 4 and any(before[name] and before[name] == after[name] for name in before)
    daily.sync_decks(spark, moved, path)
    assert files(path) == after


def test_synced_dataset_equals_the_loaded_tables(spark, small_dir):
    loaded = work_dir(spark, "loaded")
    loads.run_load(spark, small_dir, loads.canonical_decks(spark, small_dir), loaded)
    expected = exports.fill_partition_keys(loads.rebuild_canonical_decks(spark, loaded), exports.DECK_PARTITIONS)
    assert rows_of_spark(daily.sync_deck_dataset(spark, small_dir), True) == rows_of_spark(expected, True)


def test_a_repeated_field_name_keeps_the_page(spark):
    """A made-up body that is valid JSON although ``name`` and an ignored field repeat."""
    body = '{"page": 0, "total": 1, "x": 1, "x": 2, "objects": [{"id": 5, "name": "a", "name": "b"}]}'
    landed = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 3, 0, body)], "page_id long, fetched_at timestamp, season_id long, page int, body string")
    assert [(r.id, r.name) for r in pages.P.scan_pages(landed).collect()] == [(5, "b")]


def test_versions_between_moments_equal_a_plain_selection(spark):
    """Made-up versions of a few decks, with ties broken by the latest fetch."""
    rng = random.Random(4)
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    times = iter(rng.sample(range(1000), 200))
    rows = [(rng.randrange(8), rng.choice([None, *map(day, range(5))]), dt.datetime(2024, 1, 1) + dt.timedelta(minutes=10 * next(times)), i) for i in range(200)]
    moments = [day(n) for n in (0, 1, 3, 4)]
    decks = spark.createDataFrame(rows, "id long, updatedDatetime timestamp_ntz, fetchedAt timestamp, value int")
    got = versions_between(decks, moments, ["value"]).collect()
    order = lambda r: (r[1] is not None, r[1] or day(0), r[2])
    for moment in [*moments, None]:
        current = {r.id: r.value for r in got if (r.until is None if moment is None else r.since and r.since <= moment and (r.until is None or moment < r.until))}
        plain = {}
        for r in sorted(rows, key=order):
            if moment is None or r[2] < moment:
                plain[r[0]] = r[3]
        assert current == plain


def test_page_bodies_are_read_once(spark, small_dir):
    """Reading them is most of a load's work; the batch and both quarantines come from what was read."""
    for part in pages.page_batch(read_table(spark, small_dir, "deck_pages")):
        assert "parse_json" not in part._jdf.queryExecution().executedPlan().toString()


def test_sync_computes_the_decks_once(spark, small_dir):
    path, seen = work_dir(spark, "published"), spark.sparkContext.accumulator(0)
    decks = loads.rebuild_canonical_decks(spark, small_dir).orderBy("id").limit(20)
    decks = spark.createDataFrame(decks.collect(), decks.schema)
    exports.export_decks(spark, decks, path)

    def counted(name: str) -> str:
        seen.add(1)
        return f"{name} again"

    daily.sync_decks(spark, decks.withColumn("name", F.udf(counted)("name").alias("name")), path)
    assert seen.value == 20
