"""Streaming jobs: over several micro-batches they end where the batch jobs are; restarts reread nothing."""

from __future__ import annotations

import os
import shutil

import duckdb
import pytest

from decklens.plans import streams
from decklens.session import work_dir
from decklens.streaming import current as C
from tests.compare import assert_matches_sql

PARTS = 4


def _land(src_dir: str, out_dir: str) -> None:
    """Copy the tables, landing records and pages as several files in arrival order."""
    os.makedirs(out_dir)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(src_dir):
        if name.endswith(".parquet") and name not in ("deck_records.parquet", "deck_pages.parquet"):
            shutil.copy(os.path.join(src_dir, name), os.path.join(out_dir, name))
    for table, order in (("deck_records", "fetchedAt"), ("deck_pages", "fetched_at, page_id")):
        folder = os.path.join(out_dir, f"{table}.parquet")
        os.makedirs(folder)
        src = os.path.join(src_dir, f"{table}.parquet")
        n = con.execute(f"SELECT count(*) FROM '{src}'").fetchone()[0]
        step = -(-n // PARTS)
        for i in range(PARTS):
            path = os.path.join(folder, f"part-{i:03d}.parquet")
            con.execute(
                f"COPY (SELECT * FROM '{src}' ORDER BY {order} LIMIT {step} OFFSET {i * step}) TO '{path}' (FORMAT parquet)"
            )
            # Files are taken in order of landing time.
            os.utime(path, (1_000_000 + i * 100, 1_000_000 + i * 100))


@pytest.fixture(scope="module")
def landed_dir(odd_untied_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("landed") / "tables")
    _land(odd_untied_dir, out)
    return out


CASES = {k: v for k, v in streams.BATCH_EQUIVALENT.items() if k != "stream_ingest_pages"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_ends_at_batch_result(spark, landed_dir, odd_untied_dir, name):
    result = getattr(streams, name)(spark, landed_dir, files_per_batch=1)
    assert_matches_sql(result, odd_untied_dir, CASES[name])


def test_stream_ingest_in_one_batch_equals_daily_ingest(spark, odd_untied_dir):
    assert_matches_sql(streams.stream_ingest_pages(spark, odd_untied_dir), odd_untied_dir, "ingest_landed_pages")


def test_stream_ingest_over_batches_keeps_one_row_per_deck(spark, landed_dir):
    decks = streams.stream_ingest_pages(spark, landed_dir, files_per_batch=1)
    assert decks.count() == decks.select("id").distinct().count()


def test_restart_continues_without_rereading(spark, landed_dir, tmp_path):
    """Stop after part of the files, land the rest, restart on the same checkpoint."""
    partial = str(tmp_path / "partial")
    os.makedirs(partial)
    for name in os.listdir(landed_dir):
        if name != "deck_records.parquet":
            os.symlink(os.path.join(landed_dir, name), os.path.join(partial, name))
    records = os.path.join(partial, "deck_records.parquet")
    os.makedirs(records)
    files = sorted(os.listdir(os.path.join(landed_dir, "deck_records.parquet")))
    for f in files[:2]:
        shutil.copy2(os.path.join(landed_dir, "deck_records.parquet", f), os.path.join(records, f))
    out = work_dir(spark, "restart")
    checkpoint = f"{out}/_checkpoint"
    C.maintain_current(spark, C.record_stream(spark, partial, 1), out, checkpoint)
    first_batches = {r[0] for r in spark.read.parquet(f"{out}/changes").select("batch").distinct().collect()}
    for f in files[2:]:
        shutil.copy2(os.path.join(landed_dir, "deck_records.parquet", f), os.path.join(records, f))
    C.maintain_current(spark, C.record_stream(spark, partial, 1), out, checkpoint)
    all_batches = {r[0] for r in spark.read.parquet(f"{out}/changes").select("batch").distinct().collect()}
    assert first_batches < all_batches
    # A third run finds nothing new and writes no batch.
    C.maintain_current(spark, C.record_stream(spark, partial, 1), out, checkpoint)
    again = {r[0] for r in spark.read.parquet(f"{out}/changes").select("batch").distinct().collect()}
    assert again == all_batches
    full = C.read_current(spark, out)
    expected = streams.stream_current_decks(spark, landed_dir)
    assert full.exceptAll(expected).count() == 0 and expected.exceptAll(full).count() == 0


def test_snapshots_of_the_current_table_keep_results(spark, landed_dir, odd_untied_dir, tmp_path):
    from decklens.operators import reports as R
    from decklens.plans.reports import WIN_RATE_COLUMNS
    from decklens.streaming.common import committed

    out = str(tmp_path / "current")
    records = C.record_stream(spark, landed_dir, max_files_per_trigger=1)
    C.maintain_current(spark, records, out, str(tmp_path / "checkpoint"),
                       {"win_rate": (R.archetype_win_rate, WIN_RATE_COLUMNS)}, snapshot_every=2)
    assert committed(spark, f"{out}/snapshots/batch=2")
    assert_matches_sql(C.read_current(spark, out), odd_untied_dir, "latest_deck_versions")
    report = C.read_report(spark, out, "win_rate", streams.WIN_RATE_OUTPUT)
    assert_matches_sql(report, odd_untied_dir, "archetype_win_rate")


def test_a_season_that_loses_its_last_deck_leaves_the_report(spark, tmp_path):
    """One deck moves from season 1 to 2, and the only one of season 3 drops to two matches."""
    from decklens.operators import reports as R
    from decklens.plans.reports import WIN_RATE_COLUMNS

    # Made-up records.
    def record(deck, season, wins, updated):
        return {"id": deck, "personId": deck, "seasonId": season, "sourceName": "League", "archetypeId": 7, "archetypeName": "x",
                "createdDate": 1, "updatedDate": updated, "wins": wins, "losses": 1, "draws": 0}

    folder = str(tmp_path / "tables" / "deck_records.parquet")
    versions = [[record(1, 1, 4, 10), record(2, 2, 4, 10), record(3, 3, 4, 10)], [record(1, 2, 4, 20), record(3, 3, 1, 20)]]
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for rows in versions:
        spark.createDataFrame(rows, C.RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        records = C.record_stream(spark, str(tmp_path / "tables"))
        C.maintain_current(spark, records, out, checkpoint, {"win_rate": (R.archetype_win_rate, WIN_RATE_COLUMNS)})
    report = C.read_report(spark, out, "win_rate", streams.WIN_RATE_OUTPUT)
    expected = R.archetype_win_rate(C.read_current(spark, out, WIN_RATE_COLUMNS)).select(*streams.WIN_RATE_OUTPUT)
    assert sorted(report.collect()) == sorted(expected.collect())
    assert {r.seasonId for r in report.collect()} == {2} and dict(report.dtypes)["seasonId"] == "bigint"


def test_late_arrivals_judge_rows_against_earlier_micro_batches(spark, tmp_path, monkeypatch):
    """Made-up fetches of many decks in five files; a fetch time is split between two of them."""
    from decklens.operators.quality import late_arrivals_by_day
    from decklens.streaming import quality as Q

    monkeypatch.setattr(Q, "SNAPSHOT_EVERY", 2)
    folder, at = str(tmp_path / "tables" / "deck_records.parquet"), [0, 1, 1, 90_000, 180_000]
    for i, seconds in enumerate(at):
        rows = spark.range(20_000).selectExpr("id", f"timestamp_seconds({seconds}) fetchedAt", "0L createdDate",
                                              f"nullif((id * 7 + {i} * 5) % 11, 3) updatedDate")
        rows.coalesce(1).write.mode("append").parquet(folder)
    got = streams.stream_late_arrivals(spark, str(tmp_path / "tables"), files_per_batch=1)
    expected = late_arrivals_by_day(spark.read.parquet(folder))
    assert sorted(got.collect()) == sorted(expected.collect())
    assert got.agg({"staleRows": "sum"}).first()[0] > 20_000
