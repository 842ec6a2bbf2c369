"""Stream sources, batch-keyed change logs and running a stream to completion."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from decklens.sources.tables import table_path

BATCH = "batch"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (metadata only; empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` as a file stream with a fixed schema.

    A table stored as a folder of files is streamed file by file (oldest
    first); a table stored as one file is streamed from its folder with a
    file-name filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def write_batch_partition(df: DataFrame, path: str, batch_id: int, partition_cols: list[str] | None = None) -> None:
    """Write ``df`` as the partition ``batch=<batch_id>`` of ``path``, replacing only that partition."""
    cols = [BATCH, *(partition_cols or [])]
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def latest_per_key(log: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """From a batch-keyed change log, each key's row of its latest batch."""
    values = [c for c in columns if c != key]
    return log.groupBy(key).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")).select(
        *[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in columns]
    )


def run_available(query_builder: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a stream with an available-now trigger and wait until every landed file is processed."""
    query = query_builder()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
