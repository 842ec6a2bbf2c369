"""Reading the stored and landed tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files). Reads are lazy; Catalyst prunes the
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table, optionally only ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def scan_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read chosen columns of any Parquet dataset (file or partitioned folder)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


class StoredTables:
    """The five stored relational tables of one tables folder, read lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in ("decks", "people", "archetypes", "maindecks", "sideboards"):
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
