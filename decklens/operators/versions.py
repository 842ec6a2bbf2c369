"""One current version per deck id.

A deck is fetched many times: once per version, plus re-fetches of old
versions that may land after newer ones. The current version is the one with
the greatest ``updatedDatetime`` (a null time ranks below every time), then the
latest ``fetchedAt``; remaining ties are broken by a hash of the columns the
caller asks for, so the choice is repeatable and every column a query reads
comes from the same version.

Plan: rows are dealt out by ``id`` and each partition keeps ``max_by(row, order)``
per id. Whole rows with both boards can only be aggregated sorted, and a deck has
few versions, so they are sorted once, after the shuffle: a task then holds one
shuffle partition and not all that it read of a file. Only the requested columns
are read: Catalyst prunes the rest from the Parquet scan, and because the aggregate
keeps one struct, every branch of a query that uses the result shares the same
exchange.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklens.functions import utc_date
from decklens.schema import CANONICAL_COLUMNS


def version_order(columns: list[str], fetched_col: str | None = "fetchedAt") -> Column:
    """Sort key whose maximum is a deck's current version."""
    parts = [
        F.col("updatedDatetime").isNotNull().alias("hasTime"),
        F.col("updatedDatetime").alias("time"),
    ]
    if fetched_col:
        parts.append(F.col(fetched_col).alias("fetched"))
    parts.append(F.xxhash64(*columns).alias("tie"))
    return F.struct(*parts)


def replay_version_order(columns: list[str], fetched_col: str = "fetchedAt") -> Column:
    """Sort key whose maximum is the version that loading one fetch day at a time leaves current.

    Each day's load takes that day's current version and replaces the stored
    deck only when the stored time is null or strictly older. So among the
    versions with the greatest time, the one of the earliest UTC fetch day
    stays; when every time is null, each day replaces the one before, so the
    latest day's stays. Within that day, the usual order applies (latest
    ``fetchedAt``, then the hash of ``columns``).
    """
    has_time = F.col("updatedDatetime").isNotNull()
    day = F.unix_date(utc_date(fetched_col))
    return F.struct(
        has_time.alias("hasTime"),
        F.col("updatedDatetime").alias("time"),
        F.when(has_time, -day).otherwise(day).alias("day"),
        F.col(fetched_col).alias("fetched"),
        F.xxhash64(*columns).alias("tie"),
    )


def landing_version_order(columns: list[str], landed_cols: tuple[str, ...] = ("fetchedAt", "page_id")) -> Column:
    """Sort key whose maximum is the version that loading one landed page at a time leaves current.

    Among the versions with the greatest time, the first one landed stays; when every time is null, each page replaces
    the one before, so the last one landed stays.
    """
    has_time = F.col("updatedDatetime").isNotNull()
    landed = [F.unix_micros(c) if c == "fetchedAt" else F.col(c) for c in landed_cols]
    places = [F.when(has_time, -at).otherwise(at).alias(f"landed{i}") for i, at in enumerate(landed)]
    return F.struct(has_time.alias("hasTime"), F.col("updatedDatetime").alias("time"), *places, F.xxhash64(*columns).alias("tie"))


def latest_versions(
    decks: DataFrame,
    columns: list[str] | None = None,
    key: str = "id",
    fetched_col: str | None = "fetchedAt",
    order: Column | None = None,
) -> DataFrame:
    """Keep the current version of every ``key``, with ``columns`` (default: the canonical columns).

    ``order`` replaces the default version order (:func:`version_order`).
    """
    columns = list(columns or CANONICAL_COLUMNS)
    if key not in columns:
        columns.insert(0, key)
    values = [c for c in columns if c != key]
    if not values:
        return decks.select(key).distinct()
    current = decks.repartition(key).groupBy(key).agg(
        F.max_by(F.struct(*values), order if order is not None else version_order(columns, fetched_col)).alias("_v")
    )
    return current.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in columns])


def versions_between(decks: DataFrame, moments: list[datetime], columns: list[str], fetched_col: str = "fetchedAt") -> DataFrame:
    """The versions of every deck that were current at some of the ``moments``, or are now, found in one pass.

    Adds ``since`` and ``until`` to ``id`` and ``columns``: the version was current at each moment from ``since`` on and
    before ``until``. ``until`` is null for the version that is current now, and so is ``since`` if it was fetched after
    the last moment. At a moment, only what was fetched before it counts.

    Fetches between two moments are reduced to one before they are shuffled, so a deck has at most one row per moment
    in the window that follows, however often it was fetched.
    """
    ends = F.array(*(F.lit(m).cast("timestamp") for m in moments)) if moments else F.array().cast("array<timestamp>")
    since = F.array_min(F.filter(ends, lambda end: end > F.col(fetched_col)))
    row = F.struct(version_order(columns, fetched_col).alias("order"), F.struct(*columns).alias("values"))
    last = decks.groupBy("id", since.alias("since")).agg(F.max(row).alias("row"))
    in_time = Window.partitionBy("id").orderBy(F.col("since").asc_nulls_last())
    last = last.select("id", "since", F.max("row").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("row"),
                       F.row_number().over(in_time).alias("place"), F.lead("since").over(in_time).alias("until"),
                       F.count("*").over(Window.partitionBy("id")).alias("states"))
    # A version that only a fetch after the last moment replaced was current at all moments up to the last one.
    after_all = F.when(F.col("place") < F.col("states"), F.coalesce("until", F.lit(datetime(9999, 1, 1)).cast("timestamp")))
    return last.select("id", "since", after_all.alias("until"), "row.values.*")
