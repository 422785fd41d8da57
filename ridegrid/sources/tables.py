"""Named Parquet tables in one folder (``<root>/<name>.parquet``).

The readers return lazy DataFrames; the plans select only the columns they
use, so Parquet column pruning and filter pushdown reach the scan.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A named Parquet table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def trip_records(spark: SparkSession, root: str) -> DataFrame:
    """The trip records."""
    return read_table(spark, root, "trip_records")


def zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup as delivered (not cleaned)."""
    return read_table(spark, root, "zone_lookup")


def dispatch_bases(spark: SparkSession, root: str) -> DataFrame:
    """The register of dispatching bases."""
    return read_table(spark, root, "dispatch_bases")


def ingest_log(spark: SparkSession, root: str) -> DataFrame:
    """The monthly loader's event log."""
    return read_table(spark, root, "ingest_log")
