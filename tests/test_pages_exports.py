"""Landed pages, the daily ingest and the exports, compared with reference SQL; partition overwrite."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from decklens.plans import exports, pages
from decklens.plans.canonical import canonical_decks
from decklens.plans.registry import ReportRegistry
from decklens.session import work_dir
from tests.compare import assert_matches_sql

JOBS = {
    "scan_pages": pages.scan_pages,
    "page_fetch_audit": pages.page_fetch_audit,
    "ingest_landed_pages": pages.ingest_landed_pages,
    "export_decks_csv": exports.export_decks_csv,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("where", ["medium_dir", "odd_untied_dir"])
def test_matches_reference_sql(spark, request, name, where):
    tables_dir = request.getfixturevalue(where)
    assert_matches_sql(JOBS[name](spark, tables_dir), tables_dir, name)


def test_pages_are_parsed_field_by_field(spark):
    from decklens.sources import pages as P

    # Made-up bodies: mistyped fields, odd elements, and text that is no single JSON object.
    bodies = [
        '{"page": 3, "total": 9, "objects": [{"id": 5, "wins": "3", "losses": 3.0, "draws": "x", "name": " Æ ",'
        ' "maindeck": [{"n": "a", "name": "b"}, {"n": 2, "name": "c"}]}, {"id": 6}]}',
        '{"objects": []} trailing', '{"objects": [{"id": 1}]}, {"objects": []}', '{"objects": 3}', '{"objects": [{"id": 1}', "", None,
        '{"total": "many", "objects": [7, null]}',
    ]
    rows = spark.createDataFrame(list(enumerate(bodies)), "page_id long, body string").selectExpr(
        "page_id", "timestamp'2024-01-01' as fetched_at", "1L as season_id", "0 as page", "body")
    scanned = P.scan_pages(rows).orderBy("page_id", F.col("id").asc_nulls_last()).collect()
    assert [(r.page_id, r.id) for r in scanned] == [(0, 5), (0, 6), (7, None), (7, None)]
    first = scanned[0]
    assert (first.page, first.total, first.wins, first.losses, first.draws, first.name) == (3, 9, 3, 3, None, " Æ ")
    assert [tuple(line) for line in first.maindeck] == [(None, "b"), (2, "c")]
    audit = {r.page_id: (r.readable, r.objects, r.total) for r in P.page_audit(rows).collect()}
    assert audit == {0: (True, 2, 9), 7: (True, 2, None)} | {i: (False, None, None) for i in range(1, 7)}
    assert sorted(r.page_id for r in P.unreadable_pages(rows).collect()) == [1, 2, 3, 4, 5, 6]


def test_a_large_partition_is_written_by_several_tasks(spark):
    import os

    from decklens.sources.sinks import sink_parquet

    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        path = work_dir(spark, "split-test")
        sink_parquet(spark.range(400_000).selectExpr("1 as k", "uuid() as v"), path, ["k"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert sum(f.endswith(".parquet") for f in os.listdir(os.path.join(path.removeprefix("file:"), "k=1"))) > 1


def test_parquet_export_round_trip(spark, small_dir):
    assert_matches_sql(exports.export_decks_parquet(spark, small_dir), small_dir, "export_decks_parquet")


def test_partition_overwrite_keeps_other_partitions(spark, small_dir):
    decks = canonical_decks(spark, small_dir)
    path = work_dir(spark, "overwrite-test")
    first = exports.export_decks(spark, decks, path)
    before = first.count()
    season_one = decks.where(F.col("seasonId") == 1)
    changed = season_one.withColumn("wins", F.lit(99))
    after = exports.export_decks(spark, changed, path)
    assert after.count() == before
    assert after.where((F.col("seasonId") == 1) & (F.col("wins") != 99)).count() == 0
    assert after.where(F.col("seasonId") != 1).exceptAll(first.where(F.col("seasonId") != 1)).count() == 0


def test_csv_keeps_quotes_newlines_and_empty_text(spark):
    from decklens.sources.sinks import read_csv, sink_csv

    # Made-up names that stress the CSV quoting rules.
    rows = [(1, 'a "quoted", name'), (2, "line\nbreak"), (3, ""), (4, None), (5, "Æther ünïcode")]
    df = spark.createDataFrame(rows, "id bigint, name string")
    path = work_dir(spark, "csv-test")
    sink_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_reports_hold_every_value(spark, small_dir):
    """Made-up names with commas, quotes and line breaks survive; a rerun replaces only the seasons that it writes."""
    import json

    from decklens.plans.registry import default_registry
    from decklens.sources.sinks import read_csv

    decks = canonical_decks(spark, small_dir).where("seasonId <= 3")
    odd = F.when(F.col("archetypeId") % 2 == 0, F.lit('a "b", c\nd; Æ')).otherwise(F.col("archetypeName"))
    cards = F.transform("maindeck", lambda e: F.struct(e["n"].alias("n"), F.concat(e["name"], F.lit(' "x",\ny')).alias("name")))
    decks = decks.withColumns({"archetypeName": odd, "maindeck": cards})
    path = work_dir(spark, "csv-reports")
    counted = exports.export_reports(spark, default_registry(), decks, path)
    by_report = {r.report: r.n for r in counted.groupBy("report").agg(F.sum("rows").alias("n")).collect()}
    assert set(by_report) == set(default_registry().names())
    for name, (report, _) in default_registry().reports.items():
        expected = report(decks)
        cells = exports.text_cells(expected)
        back = read_csv(spark, f"{path}/{name}", cells.schema).select(*cells.columns)
        assert by_report[name] == expected.count()
        assert sorted(map(repr, back.collect())) == sorted(map(repr, cells.collect())), name
    board = exports.text_cells(default_registry().reports["average_archetype_deck"][0](decks)).first().maindeck
    assert all(set(card) == {"name", "n"} for card in json.loads(board))
    before = {(r.report, r.seasonId): r["rows"] for r in counted.collect()}
    after = exports.export_reports(spark, default_registry(), decks.where("seasonId = 2 and archetypeId % 2 = 0"), path)
    after = {(r.report, r.seasonId): r["rows"] for r in after.collect()}
    assert all((after[key] == n) == (key[1] != 2) for key, n in before.items())


def test_export_reports_csv_counts_each_season(spark, small_dir):
    from decklens.plans import reports

    counted = {(r.report, r.seasonId): r["rows"] for r in exports.export_reports_csv(spark, small_dir).collect()}
    for report in (reports.archetype_win_rate, reports.average_archetype_deck):
        for season in report(spark, small_dir).groupBy("seasonId").count().collect():
            assert counted[(report.__name__, season.seasonId)] == season["count"]


def test_batches_of_any_size_leave_the_version_landed_first(spark):
    """Made-up pages whose decks share their greatest update time, or have none, loaded one by one and all at once."""
    import json

    from decklens.operators.maintain import changed_rows, upsert

    deck = lambda id, updated, name: {"id": id, "personId": 1, "seasonId": 1, "createdDate": 5, "updatedDate": updated, "name": name}
    bodies = [[deck(1, 9, "first"), deck(2, None, "old"), deck(3, 5, "older")], [deck(1, 9, "second"), deck(2, None, "new")],
              [deck(1, 8, "third"), deck(3, 7, "newer")], [deck(3, 7, "late")]]
    rows = spark.createDataFrame([(i, json.dumps({"objects": b})) for i, b in enumerate(bodies)], "page_id long, body string").selectExpr(
        "page_id", "timestamp'2024-01-01' + make_interval(0, 0, 0, 0, 0, page_id div 2) as fetched_at", "1L as season_id", "0 as page", "body")
    named = lambda decks: {r.id: r.name for r in decks.collect()}
    kept = pages.page_batch(rows.where("page_id = 0"), page_by_page=True)[0]
    for page in (1, 2, 3):
        batch = pages.page_batch(rows.where(F.col("page_id") == page), page_by_page=True)[0]
        kept = upsert(kept, changed_rows(batch, kept))
    assert named(kept) == named(pages.page_batch(rows, page_by_page=True)[0]) == {1: "first", 2: "new", 3: "newer"}


def test_registry_rejects_duplicate_names():
    registry = ReportRegistry()
    registry.register("a")(lambda d: d)
    with pytest.raises(ValueError):
        registry.register("a")(lambda d: d)


def test_run_all_reports_counts_match_reports(spark, small_dir):
    from decklens.plans import reports

    written = {r["report"]: r["rows"] for r in exports.run_all_reports(spark, small_dir).collect()}
    assert written["archetype_win_rate"] == reports.archetype_win_rate(spark, small_dir).count()
    assert written["average_archetype_deck"] == reports.average_archetype_deck(spark, small_dir).count()
    assert len(written) == 6
