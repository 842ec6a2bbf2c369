"""Raw deck records -> the typed canonical deck table.

The whole step is narrow (no shuffle): one ``select`` of built-in expressions
over the raw columns, so it fuses into the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.functions import absolute_url, color_flags, epoch_to_utc, parse_percent
from decklens.schema import CANONICAL, CANONICAL_COLUMNS, SOURCES

# Root of the deck site; stored urls are this root followed by the record's path.
DEFAULT_BASE_URL = "https://decksite.example"


def restrict_domain(col: Column, values: tuple[str, ...] | list[str]) -> Column:
    """Keep ``col`` only when it is exactly one of ``values``; anything else becomes null."""
    return F.when(col.isin(list(values)), col)


def fill_unknown_archetype(archetype_id: Column, archetype_name: Column) -> tuple[Column, Column]:
    """Unknown archetype: a null id becomes -1 and a null or empty name ``'N/A'``, independently."""
    return (
        F.coalesce(archetype_id, F.lit(-1).cast("bigint")),
        F.coalesce(F.nullif(archetype_name, F.lit("")), F.lit("N/A")),
    )


def conform_schema(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Cast to the canonical types and order the columns by the canonical schema (plus ``extra``)."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in CANONICAL.fields]
    return df.select(*cols, *(extra or []))


def normalize_records(raw: DataFrame, base_url: str = DEFAULT_BASE_URL, keep: list[str] | None = None) -> DataFrame:
    """Turn raw deck records into canonical decks.

    Records without a player id cannot be loaded and are dropped here (the
    validation report lists them). Repeated records stay repeated. Columns in
    ``keep`` (for example ``fetchedAt``) are carried through after the 27
    canonical columns.
    """
    archetype_id, archetype_name = fill_unknown_archetype(F.col("archetypeId"), F.col("archetypeName"))
    derived = {
        **color_flags("colors"),
        "createdDatetime": epoch_to_utc("createdDate"),
        "updatedDatetime": epoch_to_utc("updatedDate"),
        "sourceName": restrict_domain(F.col("sourceName"), SOURCES),
        "url": absolute_url(base_url, "url"),
        "archetypeId": archetype_id,
        "archetypeName": archetype_name,
        "retired": F.coalesce(F.col("retired") == 1, F.lit(False)),
        "matches": F.col("wins") + F.col("losses") + F.col("draws"),
        "omwPercent": parse_percent("omw"),
    }
    out = raw.where(F.col("personId").isNotNull()).select(
        *[derived[c].alias(c) if c in derived else F.col(c) for c in CANONICAL_COLUMNS], *(keep or [])
    )
    return conform_schema(out, keep)


def canonical_columns() -> list[str]:
    return list(CANONICAL_COLUMNS)
