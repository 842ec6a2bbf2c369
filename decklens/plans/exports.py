"""Export jobs (Parquet, CSV, JDBC) and the report runners."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from decklens.operators import maintain as M
from decklens.plans.canonical import canonical_decks
from decklens.plans.loads import split_star
from decklens.plans.registry import ReportRegistry, default_registry
from decklens.plans.reports import _stored_canonical
from decklens.schema import CANONICAL, FLAT_DECK_COLUMNS, STORED_TABLES
from decklens.session import work_dir
from decklens.sources import sinks
from decklens.streaming.common import list_dirs

# Columns the canonical deck export is partitioned by.
DECK_PARTITIONS = ["seasonId", "archetypeId", "archetypeName"]
# Placeholder for a null text partition value (an empty or null folder name reads back as null).
NULL_TEXT = "<null>"


def fill_partition_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace null partition values: -1 for integers, ``<null>`` for text."""
    kinds = dict(df.dtypes)
    fills = {c: (-1 if kinds[c] in ("int", "bigint", "smallint", "tinyint") else NULL_TEXT) for c in cols}
    return df.fillna(fills)


def write_decks(spark: SparkSession, decks: DataFrame, path: str) -> None:
    """Write canonical decks partitioned by season and archetype.

    A rerun with only some partitions replaces those and keeps every other one. Where there is nothing to replace, whole
    folders are moved into place instead of one partition after the other.
    """
    mode = "overwrite" if list_dirs(spark, path) else "append"
    sinks.sink_parquet(fill_partition_keys(decks, DECK_PARTITIONS), path, DECK_PARTITIONS, mode)


def export_decks(spark: SparkSession, decks: DataFrame, path: str) -> DataFrame:
    """Write canonical decks as :func:`write_decks` does; returns the data read back."""
    write_decks(spark, decks, path)
    return spark.read.schema(CANONICAL).parquet(path).select(*CANONICAL.fieldNames())


def export_decks_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical decks exported as partitioned Parquet and read back."""
    return export_decks(spark, canonical_decks(spark, tables_dir), work_dir(spark, "export-parquet"))


def _flat_schema() -> StructType:
    return StructType([CANONICAL[c] for c in FLAT_DECK_COLUMNS])


def export_decks_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat decks table exported as CSV with a header and read back."""
    path = work_dir(spark, "export-csv")
    sinks.sink_csv(M.flat_decks(canonical_decks(spark, tables_dir)), path)
    return sinks.read_csv(spark, path, _flat_schema())


def export_tables_jdbc(spark: SparkSession, tables_dir: str, url: str, properties: dict[str, str] | None = None,
                       prefix: str = "") -> DataFrame:
    """Append the five backfilled tables to a database over JDBC and count what landed.

    ``url`` names the database (for example ``jdbc:postgresql://host/db``);
    table names get ``prefix``. Fails when rows landed differ from rows sent.
    """
    tables = split_star(spark, canonical_decks(spark, tables_dir))
    sent, landed = {}, {}
    for name in STORED_TABLES:
        fixed = sinks.materialize(spark, tables[name], f"jdbc-{name}")
        sent[name] = fixed.count()
        sinks.sink_jdbc(fixed, url, prefix + name, properties)
        landed[name] = sinks.read_jdbc(spark, url, prefix + name, properties).count()
    bad = {t: (sent[t], landed[t]) for t in sent if sent[t] != landed[t]}
    if bad:
        raise RuntimeError(f"rows landed differ from rows sent: {bad}")
    return spark.createDataFrame(list(landed.items()), "tableName string, rows bigint")


def _run(spark: SparkSession, registry: ReportRegistry, decks: DataFrame, purpose: str) -> DataFrame:
    written = registry.run(spark, decks, work_dir(spark, purpose))
    return spark.createDataFrame(written, "report string, rows bigint")


def run_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every registered report on the canonical decks; one row per report with the rows written."""
    return _run(spark, default_registry(), canonical_decks(spark, tables_dir), "reports")


def run_reports_on_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every registered report over the decks rebuilt from the stored tables."""
    return _run(spark, default_registry(), _stored_canonical(spark, tables_dir), "stored-reports")


def text_cells(report: DataFrame) -> DataFrame:
    """Nested columns as JSON text, for formats that hold plain cells; ``from_json`` reads them back."""
    nested = [f.name for f in report.schema.fields if isinstance(f.dataType, (ArrayType, MapType, StructType))]
    return report.withColumns({c: F.to_json(c, {"ignoreNullFields": "false"}) for c in nested})


def export_reports(spark: SparkSession, registry: ReportRegistry, decks: DataFrame, path: str) -> DataFrame:
    """Write every report of ``registry`` as CSV under ``path/<name>``, partitioned by season, for spreadsheets.

    A rerun replaces only the seasons that it writes. Returns ``report, seasonId, rows`` as counted in the files.
    """
    decks = sinks.materialize(spark, decks, "report-input")
    counts = []
    for name, (report, partition_cols) in registry.reports.items():
        cells = text_cells(report(decks))
        sinks.sink_csv(cells, f"{path}/{name}", partition_cols=partition_cols, mode="overwrite")
        landed = sinks.read_csv(spark, f"{path}/{name}", cells.schema)
        counts.append(landed.groupBy("seasonId").agg(F.count("*").alias("rows")).select(F.lit(name).alias("report"), "seasonId", "rows"))
    return reduce(DataFrame.union, counts)


def export_reports_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered report as CSV; one row per report and season with the rows read back."""
    return export_reports(spark, default_registry(), canonical_decks(spark, tables_dir), work_dir(spark, "reports-csv"))


__all__ = [
    "DECK_PARTITIONS", "export_decks", "export_decks_csv", "export_decks_parquet", "export_reports",
    "export_reports_csv", "export_tables_jdbc",
    "fill_partition_keys", "run_all_reports", "run_reports_on_stored", "text_cells", "write_decks",
]
