"""Landed API pages: JSON envelopes ``{page, total, objects: [deck, ...]}``, one per row.

Whether a body is readable depends on its JSON alone: it must be one object that
holds an ``objects`` array. Fields are then converted one by one, so a value of the
wrong type becomes null and costs neither its record nor the page. An unreadable
body yields no records and is reported by the audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.schema import RAW_DECK_FIELDS


def with_parsed(pages: DataFrame, body: str = "body") -> DataFrame:
    """Add ``readable`` and, where it holds, ``_total``, ``_number`` and ``_objects`` of the page.

    The body is parsed once, as the only element of an array, so that text after
    its end makes it invalid. A field name that repeats in an object is valid JSON: the last one counts.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = pages.withColumn("_json", F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))))
    objects = F.when(F.try_variant_get("_json", "$[1]", "variant").isNull(), F.try_variant_get("_json", "$[0].objects", "array<variant>"))
    parsed = parsed.select(
        *pages.columns, objects.alias("_objects"), F.try_variant_get("_json", "$[0].page", "int").alias("_number"),
        F.try_variant_get("_json", "$[0].total", "bigint").alias("_total"))
    return parsed.withColumn("readable", F.col("_objects").isNotNull())


def scan_pages(pages: DataFrame) -> DataFrame:
    """One typed raw record per object of every readable page, with the page's id, landing time, number and total."""
    fields = [F.try_variant_get("o", f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in RAW_DECK_FIELDS.fields]
    records = with_parsed(pages).select(
        "page_id", "fetched_at", F.col("_number").alias("page"), F.col("_total").alias("total"), F.explode("_objects").alias("o"))
    return records.select("page_id", "fetched_at", "page", "total", *fields)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """What a load needs of the pages, from one reading of their bodies: a row per object, and one per page without any.

    ``_place`` is the object's place in its page, null where there is none. ``_unread`` holds the page as it landed where it is unreadable.
    """
    fields = [F.try_variant_get("o", f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in RAW_DECK_FIELDS.fields]
    unread = F.when(~F.col("readable"), F.struct("season_id", "page", "body")).alias("_unread")
    rows = with_parsed(pages).select("page_id", "fetched_at", unread, F.posexplode_outer("_objects").alias("_place", "o"))
    return rows.select("page_id", "fetched_at", "_unread", "_place", *fields)


def page_audit(pages: DataFrame) -> DataFrame:
    """Per landed page: readable, objects held, declared total, and the earliest identical page.

    Identical bodies are found by grouping on a SHA-256 digest of the body, and the
    counts are taken before the join, so neither body nor records are shuffled.
    """
    counted = with_parsed(pages.withColumn("_digest", F.sha2("body", 256))).select(
        "page_id", "fetched_at", "readable", F.when(F.col("readable"), F.size("_objects")).alias("objects"),
        F.when(F.col("readable"), F.col("_total")).alias("total"), "_digest")
    first = pages.groupBy(F.sha2("body", 256).alias("_digest")).agg(F.min("page_id").alias("_first"))
    return counted.join(first, "_digest", "left").select(
        "page_id", "fetched_at", "readable", "objects", "total",
        F.when(F.col("_first") < F.col("page_id"), F.col("_first")).alias("duplicateOf"),
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """The landed pages whose body cannot be read, kept whole for the quarantine."""
    return with_parsed(pages).where(~F.col("readable")).select("page_id", "fetched_at", "season_id", "page", "body")
