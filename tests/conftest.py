"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="decklens-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("decklens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")


@pytest.fixture(scope="session")
def odd_untied_dir(tmp_path_factory):
    """The odd tables without the deck ids whose current version is ambiguous.

    Such ids have several differing versions tied on update and fetch time, and
    any of them is a right answer; removing them lets results be compared
    exactly with the reference SQL.
    """
    import duckdb

    src = data_dir("odd")
    out = tmp_path_factory.mktemp("odd-untied")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(src):
        if not name.endswith(".parquet"):
            continue
        if name == "deck_records.parquet":
            con.execute(
                f"""
                COPY (
                  SELECT * FROM read_parquet('{src}/{name}') WHERE id NOT IN (
                    SELECT id FROM (
                      SELECT id, updatedDate, fetchedAt,
                        rank() OVER (PARTITION BY id ORDER BY updatedDate DESC NULLS LAST, fetchedAt DESC) AS r,
                        count(DISTINCT (name, person, personId, seasonId, competitionId, sourceName, archetypeId,
                          archetypeName, createdDate, wins, losses, draws, finish, retired, omw, url, colors,
                          maindeck, sideboard)) OVER (PARTITION BY id, updatedDate, fetchedAt) AS variants
                      FROM read_parquet('{src}/{name}') WHERE personId IS NOT NULL
                    ) WHERE r = 1 AND variants > 1
                  )
                ) TO '{out}/{name}' (FORMAT parquet)
                """
            )
        else:
            con.execute(f"COPY (SELECT * FROM read_parquet('{src}/{name}')) TO '{out}/{name}' (FORMAT parquet)")
    return str(out)
