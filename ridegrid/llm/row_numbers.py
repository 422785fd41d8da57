"""Numbers for the rows of a table that stay the same however often it is read.

Steps that read a table again must mean the same row by the same number.  Numbers
dealt out while reading depend on how files are split, which changes with the
cores at hand; a row's file and its place in that file do not.
"""
from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.operators.lookup import checked_broadcast
from ridegrid.session import run_folder

# Rows of one file have the low bits of a number for themselves.
FILE_ROWS = 1 << 40


def number_rows(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a unique, lasting number in the new column ``name``.

    Rows read from Parquet files are numbered by file and place.  Other rows are
    numbered once and stored under the session's shared folder.
    """
    spark = docs.sparkSession
    file, place = f"{name}_file", f"{name}_place"
    # The two listings below differ in the slashes after the scheme.
    plain = lambda path: F.regexp_replace(path, "^([^/:]+):/+", "$1:/")
    try:
        placed = docs.select("*", plain(F.col("_metadata.file_path")).alias(file), F.col("_metadata.row_index").alias(place))
    except AnalysisException:
        path = run_folder(spark, "numbered")
        docs.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
        return spark.read.parquet(path)
    files = spark.createDataFrame(list(enumerate(sorted(docs.inputFiles()))), f"{name} long, {file} string").withColumn(file, plain(F.col(file)))
    # A left join, so that a file without a number is an error and not a silent loss.
    number = F.col(name) * FILE_ROWS + F.col(place)
    known = F.when(F.col(name).isNull(), F.raise_error(F.concat(F.lit("unknown file "), F.col(file))).cast("long")).otherwise(number)
    return placed.join(checked_broadcast(files), file, "left").withColumn(name, known).select(*[F.col(f"`{c}`") for c in docs.columns], name)
