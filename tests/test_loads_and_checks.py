"""Loads, checks and reports over the stored tables, compared with reference SQL."""

from __future__ import annotations

import pytest

from decklens.plans import checks, loads, reports

JOBS = {
    "changed_decks": loads.changed_decks,
    "count_replaced_decks": loads.count_replaced_decks,
    "upsert_decks": loads.upsert_decks,
    "insert_new_people": loads.insert_new_people,
    "insert_new_archetypes": loads.insert_new_archetypes,
    "replace_board_lines": loads.replace_board_lines,
    "load_record_batch": loads.load_record_batch,
    "load_daily_backlog": loads.load_daily_backlog,
    "reconcile_load_counts": loads.reconcile_load_counts,
    "rebuild_canonical_decks": loads.rebuild_canonical_decks,
    "backfill_star_tables": loads.backfill_star_tables,
    "validate_raw_records": checks.validate_raw_records,
    "out_of_domain_sources": checks.out_of_domain_sources,
    "deck_version_history": checks.deck_version_history,
    "late_arrivals_by_day": checks.late_arrivals_by_day,
    "person_name_variants": checks.person_name_variants,
    "decks_missing_boards": checks.decks_missing_boards,
    "duplicate_deck_keys": checks.duplicate_deck_keys,
    "orphan_keys": checks.orphan_keys,
    "prepare_fetch_window": checks.prepare_fetch_window,
    "test_mode_sample": checks.test_mode_sample,
    "stored_content_drift": checks.stored_content_drift,
    "archetype_card_stats_maindeck": reports.archetype_card_stats_maindeck,
    "archetype_card_stats_sideboard": reports.archetype_card_stats_sideboard,
    "stored_archetype_win_rate": reports.stored_archetype_win_rate,
    "stored_average_archetype_deck": reports.stored_average_archetype_deck,
}


def test_second_load_changes_nothing(spark, medium_dir):
    """Loading the same batch into the tables a load wrote leaves every table as it was."""
    from decklens.plans.canonical import canonical_decks
    from decklens.session import work_dir
    from decklens.sources.tables import read_table

    first = work_dir(spark, "first-load")
    loads.run_load(spark, medium_dir, canonical_decks(spark, medium_dir), first)
    second = work_dir(spark, "second-load")
    loads.run_load(spark, first, canonical_decks(spark, medium_dir), second)
    for table in ("decks", "people", "archetypes", "maindecks", "sideboards"):
        a, b = read_table(spark, first, table), read_table(spark, second, table)
        if table in ("maindecks", "sideboards"):
            # Decks with a null stored time are rewritten by every load, so their
            # lines get new surrogate ids; the lines themselves must not change.
            a, b = a.drop("id"), b.drop("id")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_checks_are_exact_to_the_character_and_microsecond(spark):
    from decklens.operators import quality as Q

    # Made-up records: a percentage with a line end, a handle with a tab, and fetches 7 days after the update, one of them half a second later.
    raw = spark.sql("""
        SELECT 1L AS id, 1L AS personId, *, 'League' AS sourceName, 0L AS createdDate, cast(NULL AS bigint) AS updatedDate
        FROM VALUES ('67%\\n', 'Ann', timestamp_micros(604800500000)), ('67%', 'ann\\t', timestamp_micros(604800000000)) AS t(omw, person, fetchedAt)""")
    assert [r.value for r in Q.validate_records(raw).collect()] == ["67%\n"]
    assert Q.late_arrivals_by_day(raw).first().lateRows == 1
    names = Q.person_name_variants(raw, spark.createDataFrame([(1, "Ann")], "id bigint, name string")).first()
    assert (names.handles, names.foldedHandles) == (2, 1)


def test_every_kind_of_drift_is_found(spark, small_dir):
    """Tables that were just loaded show no drift; then the test changes one value or line of some decks."""
    from pyspark.sql import functions as F

    from decklens.operators.maintain import content_drift, flat_decks
    from decklens.plans.canonical import canonical_decks

    fetched = canonical_decks(spark, small_dir).where("updatedDatetime is not null and size(maindeck) > 1").orderBy("id").limit(6)
    fetched = spark.createDataFrame(fetched.collect(), fetched.schema)
    stored = loads.split_star(spark, fetched)
    lines = {"maindeck": stored["maindecks"], "sideboard": stored["sideboards"]}
    assert content_drift(stored["decks"], lines, fetched).isEmpty()

    ids = [r.id for r in fetched.orderBy("id").collect()]
    change = lambda i, column, value: F.when(F.col("id") == ids[i], value).otherwise(F.col(column))
    main = F.col("maindeck")
    doubled = F.concat(F.array(main[0], main[0]), F.slice("maindeck", 2, 99))
    changed = fetched.withColumns({
        "name": change(0, "name", F.concat("name", F.lit(" "))), "finish": change(1, "finish", F.coalesce(F.col("finish") + 1, F.lit(1))),
        "maindeck": F.when(F.col("id") == ids[2], F.reverse(main)).when(F.col("id") == ids[3], doubled).otherwise(main),
        "sideboard": change(4, "sideboard", F.array(F.struct(F.lit(9).alias("n"), F.lit("made-up card").alias("name")))),
        "updatedDatetime": change(5, "updatedDatetime", F.lit(None)), "wins": change(5, "wins", F.lit(99)),
    })
    found = {(r.id, r.columnName) for r in content_drift(stored["decks"], lines, changed).collect()}
    assert found == {(ids[0], "name"), (ids[1], "finish"), (ids[3], "maindeck"), (ids[4], "sideboard")}


def test_backfill_fails_on_repeated_ids(spark, medium_dir):
    from decklens.plans.canonical import normalized_records
    from decklens.session import work_dir

    with pytest.raises(ValueError):
        loads.backfill(spark, normalized_records(spark, medium_dir).drop("fetchedAt"), work_dir(spark, "bad"))


def test_replay_order_equals_day_by_day_loads(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from decklens.operators import maintain as M
    from decklens.operators.versions import latest_versions, replay_version_order

    def ts(day, hour=12):
        return dt.datetime(2024, 3, day, hour)

    def t(v):
        return None if v is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=v)

    # Made-up versions (id, updated time, fetch time, value): ties on the
    # greatest time across days and within a day, null times before and
    # after real ones, and stored rows that are newer, equal, null or alone.
    records = [
        (1, t(5), ts(1), "a"), (1, t(5), ts(2), "b"), (1, t(3), ts(3), "c"),
        (2, None, ts(1), "a"), (2, None, ts(2), "b"),
        (3, t(7), ts(1), "x"),
        (4, None, ts(1), "x"), (4, None, ts(2), "y"),
        (5, None, ts(1), "n"), (5, t(6), ts(2), "z"),
        (6, t(8), ts(1, 10), "p"), (6, t(8), ts(1, 13), "q"), (6, t(8), ts(2), "r"),
        (7, None, ts(1), "a"), (7, t(2), ts(2), "b"), (7, None, ts(3), "c"),
        (9, t(2), ts(1), "a"), (9, t(9), ts(2), "b"), (9, t(9), ts(3), "c"),
        (10, t(4), ts(1, 23), "late"), (10, t(4), ts(2, 1), "next"),
    ]
    stored_rows = [(3, t(7), "S"), (4, None, "S"), (5, t(4), "S"), (8, t(9), "S")]
    schema = "id bigint, updatedDatetime timestamp_ntz, fetchedAt timestamp, value string"
    raw = spark.createDataFrame(records, schema)
    stored = spark.createDataFrame(stored_rows, "id bigint, updatedDatetime timestamp_ntz, value string")
    columns = ["id", "updatedDatetime", "value"]

    def load(state, batch):
        return M.upsert(state, M.changed_rows(batch, state).select(*state.columns))

    state = stored
    for day in sorted({r[2].date() for r in records}):
        rows = raw.where(F.to_date("fetchedAt") == F.lit(day))
        state = spark.createDataFrame(load(state, latest_versions(rows, columns)).collect(), stored.schema)
    replay = load(stored, latest_versions(raw, columns, order=replay_version_order(columns)))
    assert sorted(replay.collect()) == sorted(state.collect())
    assert dict(sorted((r.id, r.value) for r in state.collect())) == {
        1: "a", 2: "b", 3: "S", 4: "y", 5: "z", 6: "q", 7: "b", 8: "S", 9: "b", 10: "late",
    }


def test_staleness_matches_brute_force(spark):
    import datetime as dt

    from decklens.operators.quality import deck_version_history, late_arrivals_by_day

    def at(day, hour):
        return dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)

    # Made-up fetches (id, updatedDate, fetchedAt): one deck fetched many
    # times, a newer version fetched at the same instant as an older one,
    # null versions, and old versions re-fetched after newer ones.
    rows = [(1, 100, at(1, h)) for h in range(24)] + [
        (1, 200, at(2, 5)), (1, 100, at(2, 6)), (1, 150, at(2, 7)), (1, None, at(3, 1)),
        (2, 300, at(1, 1)), (2, 200, at(1, 1)), (2, 200, at(1, 2)),
        (3, None, at(1, 1)), (3, 10, at(1, 2)), (3, None, at(1, 3)),
        (4, 5, at(1, 4)), (4, 5, at(1, 4)),
    ]
    raw = spark.createDataFrame(
        [(i, u, f, 0, "X") for i, u, f in rows],
        "id bigint, updatedDate bigint, fetchedAt timestamp, createdDate bigint, archetypeId string",
    )

    def stale(i, u, f):
        return u is not None and any(j == i and w is not None and g < f and w > u for j, w, g in rows)

    got_history = {r.id: r.outOfOrder for r in deck_version_history(raw).collect()}
    assert got_history == {i: any(stale(*r) for r in rows if r[0] == i) for i in {r[0] for r in rows}}
    expected_days = {}
    for r in rows:
        day = r[2].date()
        expected_days[day] = expected_days.get(day, 0) + stale(*r)
    got_days = {r.fetchDate: r.staleRows for r in late_arrivals_by_day(raw).collect()}
    assert got_days == expected_days


def test_staleness_on_a_deck_fetched_very_often(spark):
    import datetime as dt
    import random

    import duckdb
    import pandas as pd

    from decklens.operators.quality import deck_version_history, late_arrivals_by_day
    from decklens.plans.sql import reference_sql
    from tests.compare import rows_of_duck, rows_of_spark

    # Made-up fetches: deck 1 holds most rows (fetched 40,000 times at distinct
    # instants over two months, its versions going back and forth, some
    # without a time); a few other decks are fetched a handful of times.
    rnd = random.Random(7)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    versions = [1_700_000_000, 1_700_050_000, 1_700_090_000]
    steps = list(range(40_000))
    rnd.shuffle(steps)
    rows = [(1, start + dt.timedelta(seconds=150 * k), None if rnd.random() < 0.05 else rnd.choice(versions))
            for k in steps]
    rows += [(i, start + dt.timedelta(seconds=rnd.randrange(10**6)), rnd.choice(versions[::2]))
             for i in range(2, 12) for _ in range(4)]
    rows = [(i, f, u, 1_699_000_000, rnd.choice([3, 4])) for i, f, u in rows]
    columns = ["id", "fetchedAt", "updatedDate", "createdDate", "archetypeId"]
    raw = spark.createDataFrame(rows, "id bigint, fetchedAt timestamp, updatedDate bigint, createdDate bigint, archetypeId bigint")
    frame = pd.DataFrame(rows, columns=columns).astype({"updatedDate": "Int64"})
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("deck_records", frame)
    for name, job in (("late_arrivals_by_day", late_arrivals_by_day), ("deck_version_history", deck_version_history)):
        df = job(raw)
        assert rows_of_spark(df) == rows_of_duck(con, reference_sql(name), df.columns), name


def test_deck_version_changes_matches_brute_force(spark):
    import datetime as dt

    from decklens.operators.quality import deck_version_changes

    def at(hour):
        return dt.datetime(2024, 6, 1, hour, tzinfo=dt.timezone.utc)

    # Made-up fetches: a version fetched twice with different lists (the later
    # fetch stands for it), a card on two lines, a card removed, a card whose
    # count changes, a null version, a null name and a deck with one version.
    rows = [
        (1, 10, at(1), [(4, "Bolt"), (2, "Island")]),
        (1, 10, at(2), [(3, "Bolt"), (2, "Island"), (1, "Bolt")]),
        (1, 20, at(3), [(2, "Bolt"), (3, "Opt"), (1, None)]),
        (1, None, at(4), [(9, "Swamp")]),
        (1, 30, at(5), [(2, "Bolt"), (3, "Opt")]),
        (2, 5, at(1), [(1, "Opt")]),
    ]
    raw = spark.createDataFrame(
        rows, "id bigint, updatedDate bigint, fetchedAt timestamp, maindeck array<struct<n:int,name:string>>"
    )

    def counts(lines):
        out = {}
        for n, name in lines:
            if name is not None:
                out[name] = out.get(name, 0) + n
        return out

    current = {}
    for i, u, f, lines in rows:
        if u is not None and ((i, u) not in current or f > current[(i, u)][0]):
            current[(i, u)] = (f, counts(lines))
    expected = set()
    for i in {k[0] for k in current}:
        versions = sorted(u for j, u in current if j == i)
        for before, now in zip(versions, versions[1:]):
            a, b = current[(i, before)][1], current[(i, now)][1]
            delta = {c: b.get(c, 0) - a.get(c, 0) for c in sorted(set(a) | set(b))}
            expected.add((i, now, before, tuple((c, d) for c, d in delta.items() if d > 0),
                          tuple((c, -d) for c, d in delta.items() if d < 0)))
    got = {
        (r.id, r.updatedDate, r.previousUpdatedDate, tuple((e.name, e.n) for e in r.added),
         tuple((e.name, e.n) for e in r.removed))
        for r in deck_version_changes(raw).collect()
    }
    assert got == expected
    assert (1, 20, 10, (("Opt", 3),), (("Bolt", 2), ("Island", 2))) in got


def test_line_ids_stay_unique_over_two_loads(spark, small_dir):
    from pyspark.sql import functions as F

    from decklens.plans.canonical import canonical_decks
    from decklens.session import work_dir
    from decklens.sources.tables import read_table

    batch = canonical_decks(spark, small_dir)
    first, second = work_dir(spark, "ids-first"), work_dir(spark, "ids-second")
    loads.run_load(spark, small_dir, batch, first)
    changed = batch.withColumn("updatedDatetime", F.expr("updatedDatetime + interval 1 day")).where("id % 2 = 0")
    loads.run_load(spark, first, changed, second)
    for table in ("maindecks", "sideboards"):
        ids = read_table(spark, second, table).select("id")
        assert ids.count() == ids.distinct().count() > 0


def test_invalid_records_are_written_to_quarantine(spark, small_dir):
    found = checks.validate_raw_records(spark, small_dir)
    assert found.count() > 0
    assert all("/quarantine-" in path for path in found.inputFiles())


def test_key_check_sorts_keys_and_counts_repeats(spark):
    """Made-up keys; a hash table of nearly unique keys would hold all of them in memory."""
    from decklens.operators.maintain import duplicate_keys

    rows = duplicate_keys(spark.createDataFrame([(1,), (2,), (2,), (3,), (None,), (None,), (None,)], "id long"), "id")
    assert {tuple(r) for r in rows.collect()} == {(2, 2), (None, 3)}
    assert "Aggregate" not in rows._jdf.queryExecution().executedPlan().toString().split("Window")[-1]


def test_versions_are_sorted_after_the_shuffle_only(spark, small_dir):
    """Sorted before it, all that a task reads of a file would be in memory at once."""
    from decklens.plans.canonical import canonical_decks

    plan = canonical_decks(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" in plan and "Sort" not in plan.split("Exchange")[-1]


def test_board_lines_are_replaced_from_decks_selected_once(spark, small_dir):
    """Selecting current versions sorts whole decks; the result reads the selected decks and not the records again."""
    files = loads.replace_board_lines(spark, small_dir).inputFiles()
    assert files and not [f for f in files if "deck_records" in f]
