"""Counting each deck under its own source and under the synthetic total ``Both``.

``Both`` holds every deck, including those whose source is outside the domain
(null); per-source groups never include the null source.

Two forms:

* :func:`with_both` duplicates rows before grouping (one ``Generate``, no extra
  scan). It is needed for distinct counts, which cannot be summed across sources.
* :func:`rollup_additive` aggregates per source first and derives ``Both`` from
  the already aggregated rows, which is cheaper for sums and counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.schema import BOTH


def with_both(df: DataFrame, source: str = "sourceName") -> DataFrame:
    """Each row once under its own non-null source and once under ``Both``."""
    return df.withColumn(source, F.explode(F.array(F.col(source), F.lit(BOTH)))).where(F.col(source).isNotNull())


def rollup_additive(
    df: DataFrame, keys: list[str], measures: dict[str, Column], source: str = "sourceName"
) -> DataFrame:
    """Aggregate additive ``measures`` per ``keys`` (which include ``source``) and add the ``Both`` rows.

    ``measures`` maps output names to aggregate expressions whose results can be
    summed again (counts and sums).
    """
    per_source = df.groupBy(*keys).agg(*[m.alias(n) for n, m in measures.items()])
    return with_both(per_source, source).groupBy(*keys).agg(*[F.sum(n).alias(n) for n in measures])
