"""Readers for the catalog service's tables.

Each table is a parquet dataset ``<folder>/<name>.parquet``; it is read with
its declared schema so that a missing or mistyped column fails fast instead of
being inferred differently per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from librarium.sources.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog")


def read_volumes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "volumes")
