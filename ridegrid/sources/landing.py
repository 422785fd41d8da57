"""Monthly landing files: ``hv_trips_YYYY-MM.parquet`` in one folder.

* :func:`manifest` lists the matching files (name, month, size) with Spark's
  ``binaryFile`` source, which lists files without reading their contents, so
  files holding no rows are listed too;
* :func:`profiles` reads each file's own Parquet footer on the executors
  (row count, column count, column types), so drift between months is visible
  and no merged schema hides it;
* :func:`scan` reads every matching file as one trip table with a declared
  schema (32-bit ids widen to 64-bit) and takes the month from the file name.
  A file lacking a required column is an error naming the file.
"""
from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegrid.deploy import ship_package
from ridegrid.sources.schema import LANDING_SCHEMA

# File names of monthly landing files: hv_trips_YYYY-MM.parquet (case-sensitive).
MONTHLY_GLOB = "hv_trips_[0-9][0-9][0-9][0-9]-[0-9][0-9].parquet"
MONTH_PATTERN = r"^hv_trips_(\d{4}-\d{2})\.parquet$"

REQUIRED_TRIP_COLUMNS = ("PULocationID", "DOLocationID", "base_passenger_fare")


def landing_file_name(month: str) -> str:
    """File name of the landing file of ``month``."""
    return f"hv_trips_{month}.parquet"


def file_name_of(path_col) -> F.Column:
    """The last segment of a path column."""
    return F.element_at(F.split(path_col, "/"), -1)


def month_of(name_col) -> F.Column:
    """``YYYY-MM`` taken from a landing file name (empty if the name does not match)."""
    return F.regexp_extract(name_col, MONTH_PATTERN, 1)


def manifest(spark: SparkSession, folder: str, glob: str = MONTHLY_GLOB) -> DataFrame:
    """``(path, file_name, month, size_bytes)`` of the matching files."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    out = files.select(
        "path",
        file_name_of(F.col("path")).alias("file_name"),
        F.col("length").alias("size_bytes"),
    ).withColumn("month", month_of(F.col("file_name")))
    return out.select("path", "file_name", "month", "size_bytes")


def versions(spark: SparkSession, folder: str, glob: str = MONTHLY_GLOB) -> DataFrame:
    """``(month, path, size_bytes, modified_at)`` of the matching files, enough to notice a replaced one."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.select(
        month_of(file_name_of(F.col("path"))).alias("month"), "path", F.col("length").alias("size_bytes"), F.unix_micros("modificationTime").alias("modified_at")
    )


# Spark SQL names of Arrow types, for describing a file's footer.
def _spark_type_name(t) -> str:
    import pyarrow as pa

    if pa.types.is_int8(t):
        return "tinyint"
    if pa.types.is_int16(t):
        return "smallint"
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_float32(t):
        return "float"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_boolean(t):
        return "boolean"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_binary(t) or pa.types.is_large_binary(t):
        return "binary"
    if pa.types.is_date32(t):
        return "date"
    if pa.types.is_timestamp(t):
        return "timestamp" if t.tz else "timestamp_ntz"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    return str(t)


def _open_footer(path: str):
    import pyarrow.parquet as pq
    from pyarrow import fs

    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pq.ParquetFile(local)
    filesystem, inner = fs.FileSystem.from_uri(path)
    return pq.ParquetFile(filesystem.open_input_file(inner))


PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("column_count", T.IntegerType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("schema", T.StringType()),
    ]
)


def _profile_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path in pdf["path"]:
            pf = _open_footer(path)
            schema = pf.schema_arrow
            names = list(schema.names)
            out.append(
                {
                    "path": path,
                    "row_count": int(pf.metadata.num_rows),
                    "column_count": len(names),
                    "columns": names,
                    "schema": ",".join(f"{f.name}:{_spark_type_name(f.type)}" for f in schema),
                }
            )
        yield pd.DataFrame(out, columns=[f.name for f in PROFILE_SCHEMA.fields])


def _footers(files: DataFrame) -> DataFrame:
    """The footer of every file in column ``path``, the files spread over the tasks."""
    ship_package(files.sparkSession)
    tasks = files.sparkSession.sparkContext.defaultParallelism
    return files.select("path").repartition(tasks, "path").mapInPandas(_profile_batches, PROFILE_SCHEMA)


def profiles(spark: SparkSession, folder: str, glob: str = MONTHLY_GLOB) -> DataFrame:
    """Per matching file: ``file_name, month, row_count, column_count, columns, schema`` from its footer."""
    files = manifest(spark, folder, glob)
    return files.join(_footers(files), "path").select(
        "path", "file_name", "month", "row_count", "column_count", "columns", "schema"
    )


def check_required_columns(files: DataFrame, required: Sequence[str] = REQUIRED_TRIP_COLUMNS) -> None:
    """Raise naming the first file (by name) in column ``path`` whose footer lacks a required column."""
    prof = _footers(files).withColumn("file_name", file_name_of(F.col("path")))
    lacking = F.filter(F.array(*[F.lit(c) for c in required]), lambda c: ~F.array_contains(F.col("columns"), c))
    bad = (
        prof.select("file_name", lacking.alias("missing"))
        .where(F.size("missing") > 0)
        .orderBy("file_name")
        .limit(1)
        .collect()
    )
    if bad:
        raise ValueError(f"landing file {bad[0]['file_name']} lacks required column(s): {', '.join(bad[0]['missing'])}")


def scan(spark: SparkSession, folder: str, glob: str = MONTHLY_GLOB, schema: T.StructType = LANDING_SCHEMA,
         month_column: str = "source_month", check: bool = True) -> DataFrame:
    """All matching landing files as one table, with ``month_column`` from the file name."""
    if check:
        check_required_columns(manifest(spark, folder, glob))
    df = spark.read.schema(schema).option("pathGlobFilter", glob).parquet(folder)
    return df.withColumn(month_column, month_of(F.col("_metadata.file_name")))


def scan_files(spark: SparkSession, paths: Sequence[str], schema: T.StructType = LANDING_SCHEMA,
               month_column: str = "source_month", check: bool = True) -> DataFrame:
    """The given landing files as one table, with ``month_column`` from each file name; a file
    that lacks a required column is an error."""
    if check:
        check_required_columns(spark.createDataFrame([(p,) for p in paths], "path string"))
    df = spark.read.schema(schema).parquet(*paths)
    return df.withColumn(month_column, month_of(F.col("_metadata.file_name")))


def rows_per_month(spark: SparkSession, folder: str, glob: str = MONTHLY_GLOB) -> DataFrame:
    """``(month, row_count)`` per matching landing file, the month taken from the file name;
    files holding no rows count 0."""
    counts = scan(spark, folder, glob, month_column="month").groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))
    months = manifest(spark, folder, glob).select("month").distinct()
    return months.join(counts, "month", "left").select(
        "month", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )
