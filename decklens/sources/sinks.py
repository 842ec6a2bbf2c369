"""Writing tables: Parquet (plain or Hive-partitioned), CSV and JDBC.

Every writer targets a location the caller names; a job that needs scratch
space asks :func:`decklens.session.work_dir` for a fresh folder on shared
storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from decklens.session import work_dir


def sink_parquet(df: DataFrame, path: str, partition_cols: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write Snappy Parquet; with ``partition_cols``, Hive-style folders.

    In ``overwrite`` mode with partition columns, only the partitions present
    in ``df`` are replaced (dynamic partition overwrite); every other partition
    stays. Rows are first rebalanced by the partition columns: each task writes
    few files, and adaptive execution splits a large partition among tasks.
    """
    writer_df = df.hint("rebalance", *partition_cols) if partition_cols else df
    writer = writer_df.write.mode(mode).option("compression", "snappy")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def sink_parquet_counted(df: DataFrame, path: str, mode: str = "errorifexists") -> int:
    """Write ``df`` as Parquet and return the number of rows written (observed during the write)."""
    obs = Observation(f"rows_{abs(hash(path))}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).option("compression", "snappy").parquet(path)
    return int(obs.get["rows"])


def sink_parquet_partitioned_counted(df: DataFrame, path: str, partition_cols: list[str]) -> int:
    """Write ``df`` partitioned (replacing only the partitions it holds); returns the rows written."""
    obs = Observation(f"rows_{abs(hash(path))}")
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    return int(obs.get["rows"])


def sink_csv(df: DataFrame, path: str, header: bool = True, partition_cols: list[str] | None = None,
             mode: str = "errorifexists") -> None:
    """Write CSV in the bulk-load format: text quoted with double quotes, embedded quotes doubled.

    Nulls are written as empty fields and empty text as ``""``, so the two
    read back apart. ``partition_cols`` and ``mode`` work as in :func:`sink_parquet`.
    """
    rows = df.hint("rebalance", *partition_cols) if partition_cols else df
    (
        rows.write.mode(mode)
        .partitionBy(*partition_cols or [])
        .option("partitionOverwriteMode", "dynamic")
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )


# Read-side stand-in for a quoted empty field; Spark would otherwise read it as null.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema, header: bool = True) -> DataFrame:
    """Read CSV written by :func:`sink_csv` with its schema; empty text and null stay apart."""
    raw = (
        spark.read.schema(schema)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    cols = [
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.typeName() == "string" else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols)


def sink_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
              batchsize: int = 10000, num_partitions: int | None = None) -> None:
    """Bulk-append rows to a database table over JDBC (batched inserts, parallel connections)."""
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = out.write.mode("append").format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batchsize))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared work folder and read it back.

    This cuts the lineage (a lost executor recomputes from the written files,
    not from the whole plan) and fixes the rows and their partitions, so later
    steps that number rows see the same rows every time.
    """
    path = work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def with_surrogate_ids(df: DataFrame, start: int, column: str = "id") -> DataFrame:
    """Number the rows of ``df`` uniquely from ``start`` on, with gaps between its partitions."""
    return df.withColumn(column, F.monotonically_increasing_id() + F.lit(start))
