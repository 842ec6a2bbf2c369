"""Data-quality checks and profiles of the raw records and the stored tables.

Per-deck histories (versions, staleness) are computed on rows pre-aggregated
per ``(id, updatedDate)`` before any window, so the window input of one deck is
its number of versions, not how many times it was fetched or landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklens.functions import utc_date
from decklens.schema import SOURCES

# Seven days in seconds: a record landing later than this after its last
# change counts as a late arrival.
LATE_AFTER_SECONDS = 7 * 24 * 3600


def _check(name: str, failed: Column, value: Column) -> Column:
    return F.when(failed, F.struct(F.lit(name).alias("checkName"), value.cast("string").alias("value")))


def validate_records(raw: DataFrame) -> DataFrame:
    """One row per raw record and failed check: ``id, fetchedAt, checkName, value``.

    Checks: ``personId`` is null (the record cannot be loaded); ``sourceName``
    is outside the closed domain (it loads with a null source); ``omw`` is
    neither empty nor digits followed by ``%``.
    """
    checks = F.array(
        _check("personId", F.col("personId").isNull(), F.col("personId")),
        _check("sourceName", F.col("sourceName").isNotNull() & ~F.col("sourceName").isin(list(SOURCES)),
               F.col("sourceName")),
        _check("omw", F.col("omw").isNotNull() & (F.col("omw") != "") & ~F.col("omw").rlike(r"^[0-9]+%\z"),
               F.col("omw")),
    )
    return (
        raw.select("id", "fetchedAt", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("c"))
        .select("id", "fetchedAt", "c.checkName", "c.value")
    )


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, and empties (empty text or empty list; 0 for other types). One scan."""
    aggs, names = [], []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        kind = f.dataType.typeName()
        empty = (c == "") if kind == "string" else (F.size(c) == 0) if kind == "array" else F.lit(False)
        aggs += [
            F.sum(F.when(c.isNull(), 1).otherwise(0)).alias(f"n{len(names)}"),
            F.sum(F.when(empty, 1).otherwise(0)).alias(f"e{len(names)}"),
        ]
        names.append(f.name)
    totals = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    entries = F.array(*[
        F.struct(F.lit(n).alias("columnName"), F.col(f"n{i}").cast("bigint").alias("nulls"),
                 F.coalesce(F.col(f"e{i}"), F.lit(0)).cast("bigint").alias("empties"))
        for i, n in enumerate(names)
    ])
    return totals.select("rows", F.inline(entries)).select(
        "columnName", "rows", F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"), "empties"
    )


def out_of_domain_sources(raw: DataFrame) -> DataFrame:
    """Source values outside the closed domain (null included), with rows and distinct decks."""
    outside = raw.where(~F.coalesce(F.col("sourceName").isin(list(SOURCES)), F.lit(False)))
    return outside.groupBy(F.col("sourceName").alias("value")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("decks")
    )


def _version_spans(raw: DataFrame) -> DataFrame:
    """Per id and ``updatedDate`` (null as one value): rows, first and last fetch, and ``_newerFirst``.

    A row is stale when a newer version was fetched strictly before it, that
    is, when its ``fetchedAt`` is after ``_newerFirst``, the earliest first
    fetch of any newer non-null version. Re-fetches of one version collapse in
    the partial aggregate, so the window runs over a deck's versions, not over
    its fetches; a deck fetched very often is still one short window.
    """
    spans = raw.groupBy("id", "updatedDate").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("fetchedAt").alias("_first"), F.max("fetchedAt").alias("_last")
    )
    newer = (
        Window.partitionBy("id")
        .orderBy(F.col("updatedDate").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn(
        "_newerFirst", F.when(F.col("updatedDate").isNotNull(), F.min("_first").over(newer))
    )


def deck_version_history(raw: DataFrame) -> DataFrame:
    """Per deck id: rows, distinct versions, fetch span, late stale versions and reclassification."""
    history = _version_spans(raw).groupBy("id").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("_first").alias("firstFetchedAt"),
        F.max("_last").alias("lastFetchedAt"),
        F.coalesce(F.max(F.col("_last") > F.col("_newerFirst")), F.lit(False)).alias("outOfOrder"),
    )
    reclassified = raw.where(F.col("archetypeId").isNotNull()).groupBy("id").agg(
        (F.count_distinct("archetypeId") > 1).alias("reclassified")
    )
    return history.join(reclassified, "id", "left").select(
        "id", "rows", "versions", "firstFetchedAt", "lastFetchedAt", "outOfOrder",
        F.coalesce("reclassified", F.lit(False)).alias("reclassified"),
    )


def late_arrivals_by_day(raw: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC fetch date: rows landed, rows landed late, and stale re-fetches of older versions."""
    reference = F.coalesce(F.greatest("createdDate", "updatedDate"), F.col("createdDate"))
    late = (F.unix_micros("fetchedAt") - reference * 1_000_000) > late_after * 1_000_000
    per_fetch = raw.groupBy("id", "updatedDate", "fetchedAt", late.alias("_late")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    newer = _version_spans(raw).where(F.col("_newerFirst").isNotNull()).select("id", "updatedDate", "_newerFirst")
    stale = F.coalesce(F.col("fetchedAt") > F.col("_newerFirst"), F.lit(False))
    return (
        per_fetch.join(newer, ["id", "updatedDate"], "left")
        .groupBy(utc_date("fetchedAt").alias("fetchDate"))
        .agg(
            F.sum("_rows").cast("bigint").alias("rows"),
            F.sum(F.when(F.col("_late"), F.col("_rows")).otherwise(0)).cast("bigint").alias("lateRows"),
            F.sum(F.when(stale, F.col("_rows")).otherwise(0)).cast("bigint").alias("staleRows"),
        )
    )


def _card_counts(lines: Column) -> Column:
    """A board as a map from card name to its summed copies (null names left out)."""
    named = F.filter(lines, lambda e: e["name"].isNotNull())
    names = F.array_sort(F.array_distinct(F.transform(named, lambda e: e["name"])))
    copies = F.transform(
        names,
        lambda nm: F.aggregate(F.filter(named, lambda e: e["name"] == nm), F.lit(0).cast("bigint"),
                               lambda acc, e: acc + F.coalesce(e["n"], F.lit(0)).cast("bigint")),
    )
    return F.map_from_arrays(names, copies)


def deck_version_changes(raw: DataFrame) -> DataFrame:
    """Per deck and version after its first: maindeck copies added and removed since the version before.

    A version is a distinct non-null ``updatedDate`` of a deck; when several
    fetched rows carry it, the latest fetched one (then the hash of its list)
    stands for it. ``added`` and ``removed`` list ``{name, n}`` by name: the
    copies a card gained or lost. Re-fetches collapse per ``(id, version)``
    first, so the per-deck window runs over versions, not fetches.
    """
    versions = raw.where(F.col("updatedDate").isNotNull()).groupBy("id", "updatedDate").agg(
        F.max_by("maindeck", F.struct("fetchedAt", F.xxhash64("maindeck"))).alias("_lines")
    )
    w = Window.partitionBy("id").orderBy("updatedDate")
    counted = versions.select("id", "updatedDate", _card_counts(F.col("_lines")).alias("_now"))
    paired = counted.select(
        "id", "updatedDate", "_now",
        F.lag("updatedDate").over(w).alias("previousUpdatedDate"),
        F.lag("_now").over(w).alias("_before"),
    ).where(F.col("previousUpdatedDate").isNotNull())
    names = F.array_sort(F.array_distinct(F.concat(F.map_keys("_now"), F.map_keys("_before"))))
    delta = F.transform(
        names,
        lambda nm: F.struct(
            nm.alias("name"),
            (F.coalesce(F.element_at("_now", nm), F.lit(0)) - F.coalesce(F.element_at("_before", nm), F.lit(0))).alias("n"),
        ),
    )
    changes = paired.select("id", "updatedDate", "previousUpdatedDate", delta.alias("_delta"))
    return changes.select(
        "id", "updatedDate", "previousUpdatedDate",
        F.filter("_delta", lambda d: d["n"] > 0).alias("added"),
        F.transform(F.filter("_delta", lambda d: d["n"] < 0),
                    lambda d: F.struct(d["name"].alias("name"), (-d["n"]).alias("n"))).alias("removed"),
    )


def person_name_variants(raw: DataFrame, people: DataFrame) -> DataFrame:
    """Per player: distinct handles, distinct folded handles, latest handle and the stored name."""
    rows = raw.where(F.col("personId").isNotNull())
    named = F.col("person").isNotNull()
    latest_key = F.struct((-F.unix_micros("fetchedAt")).alias("t"), F.col("person").alias("p"))
    variants = rows.groupBy("personId").agg(
        F.count_distinct("person").alias("handles"),
        F.count_distinct(F.lower(F.regexp_replace("person", r"^\s+|\s+$", ""))).alias("foldedHandles"),
        F.min_by(F.when(named, F.col("person")), F.when(named, latest_key)).alias("latestHandle"),
    )
    stored = people.select(F.col("id").alias("personId"), F.col("name").alias("storedName"))
    return variants.join(stored, "personId", "left")


def decks_missing_boards(decks: DataFrame, maindecks: DataFrame, sideboards: DataFrame,
                         canonical: DataFrame) -> DataFrame:
    """Stored decks without any board line, with the line count of their current canonical version."""
    missing = (
        decks.select("id", "seasonId", "updatedDatetime")
        .join(maindecks.select(F.col("deckId").alias("id")), "id", "left_anti")
        .join(sideboards.select(F.col("deckId").alias("id")), "id", "left_anti")
    )
    lines = canonical.select("id", (F.size("maindeck") + F.size("sideboard")).cast("bigint").alias("canonicalLines"))
    return missing.join(lines, "id", "left")
