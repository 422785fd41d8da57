"""Merge the small files of a partitioned table into few large ones.

Files of a partition are packed in name order into groups of about the target
size.  New files are first written beside the table's partitions and compared
with the old rows; only then do they replace them, partition by partition.
"""
from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegrid.operators.lookup import checked_broadcast
from ridegrid.session import ensure_checkpoint_dir

TARGET_BYTES = 128 << 20
# The folder that Spark writes for rows without a partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def data_files(spark: SparkSession, table_dir: str, partition: str) -> DataFrame:
    """``value, file, size``: the data files in the partition folders right below ``table_dir``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(table_dir)
    parts = F.split("path", "/")
    folder, table = F.element_at(parts, -2), F.element_at(parts, -3)
    value = F.url_decode(F.replace(F.substring(folder, len(partition) + 2, 1 << 20), F.lit("+"), F.lit("%2B")))
    own = files.where(folder.startswith(f"{partition}=") & (table == table_dir.rstrip("/").split("/")[-1]))
    return own.select(value.alias("value"), F.col("_metadata.file_path").alias("file"), F.col("length").alias("size"))


def _value(partition: str) -> Column:
    """A row's partition value as its folder names it."""
    return F.coalesce(F.col(f"`{partition}`"), F.lit(NO_VALUE))


def crowded(files: DataFrame, target: int) -> DataFrame:
    """``value`` of each partition with more files than its size asks for."""
    return files.groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).where(F.col("n") > 1 + F.floor(F.col("size") / target)).select("value")


def _pack(files: DataFrame, target: int) -> DataFrame:
    """``file, place``: files with one place are written as one; partitions that are not crowded keep theirs apart."""
    before = F.coalesce(F.sum("size").over(Window.partitionBy("value").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    many = crowded(files, target).withColumn("many", F.lit(True))
    group = F.when(F.col("many"), F.floor(before / target).cast("string")).otherwise(F.col("file"))
    grouped = files.join(many, "value", "left").select("value", "file", group.alias("group"))
    # One row per new file is numbered here.
    numbers = grouped.select("value", "group").distinct().withColumn("place", F.row_number().over(Window.orderBy("value", "group")) - 1)
    return grouped.join(numbers, ["value", "group"]).select("file", "place").checkpoint()


def _read(spark: SparkSession, table_dir: str, partition: str) -> DataFrame:
    """The table with its partition column as text, exactly as the folders name it."""
    fields = [T.StructField(f.name, T.StringType() if f.name == partition else f.dataType) for f in spark.read.parquet(table_dir).schema]
    return spark.read.schema(T.StructType(fields)).parquet(table_dir)


def _write(rows: DataFrame, places: DataFrame, path: str, partition: str) -> None:
    """Write one file for each place."""
    n = places.agg(F.max("place")).first()[0] + 1
    placed = rows.withColumn("_file", F.col("_metadata.file_path")).join(checked_broadcast(places.withColumnRenamed("file", "_file")), "_file")
    packed = placed.repartitionById(n, "place").drop("_file", "place")
    packed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def _digest(rows: DataFrame, partition: str) -> DataFrame:
    """Row count and a checksum of all values of each partition, whatever the order of rows."""
    row = F.xxhash64(*[F.struct(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for c in rows.columns]).cast("decimal(20,0)")
    return rows.groupBy(_value(partition).alias("value")).agg(F.count(F.lit(1)).alias("row_count"), F.sum(row).alias("checksum"))


def compact_table(spark: SparkSession, table_dir: str, partition: str = "month", target: int = TARGET_BYTES) -> DataFrame:
    """Leave every partition with at most one file more than its size divided by ``target``.

    Partitions that already meet this are not touched.  If the new files of any
    partition do not hold exactly the old rows, the run fails and all old files stay.
    Returns ``month, row_count, files_before, files_after`` for every partition value.
    """
    ensure_checkpoint_dir(spark)
    before = data_files(spark, table_dir, partition).checkpoint()
    todo = before.join(crowded(before, target), "value", "left_semi")
    values = [r.value for r in todo.select("value").distinct().collect()]
    if values:
        staged = f"{table_dir.rstrip('/')}/_compacting-{uuid.uuid4().hex[:12]}"
        folder = spark._jvm.org.apache.hadoop.fs.Path(staged)
        try:
            old = _read(spark, table_dir, partition).where(_value(partition).isin(values))
            _write(old, _pack(todo, target), staged, partition)
            new = _read(spark, staged, partition)
            if not _digest(old, partition).exceptAll(_digest(new, partition)).isEmpty():
                raise RuntimeError(f"compacted files of {table_dir} do not hold the rows of the old ones; the old files were kept")
            # Merging may have shrunk the files, so they are packed once more if that leaves too many.
            _write(new, _pack(data_files(spark, staged, partition), target), table_dir, partition)
        finally:
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
    count = lambda files, name: files.groupBy("value").agg(F.count(F.lit(1)).alias(name))
    rows = _read(spark, table_dir, partition).groupBy(_value(partition).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
    after = data_files(spark, table_dir, partition)
    both = count(before, "files_before").join(count(after, "files_after"), "value").join(rows, "value", "left")
    return both.select(F.nullif("value", F.lit(NO_VALUE)).alias("month"), F.coalesce("row_count", F.lit(0)).alias("row_count"), "files_before", "files_after")
