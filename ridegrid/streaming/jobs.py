"""Structured Streaming jobs over the monthly landing-file stream.

The source reads new ``hv_trips_YYYY-MM.parquet`` files with a declared schema,
one file per micro-batch (``maxFilesPerTrigger=1``), and takes the delivery
month from the file name.  Progress (which files were read) lives in the query's
checkpoint, so a stopped job resumes where it left off and never reads a file
twice.  Jobs are started with the ``availableNow`` trigger: they process every
file present and stop; a scheduler starts them again when files arrive.

Late data.  The jobs with a late-data rule drop a row when its pickup time is
earlier than ``T - delay``, where ``T`` is the greatest pickup time of all
earlier files.  Spark's built-in watermark judges late rows per event-time
*window* and against the watermark of the batch before the previous one, so
these jobs keep their own row-level watermark: a ``foreachBatch`` step records each batch's greatest
pickup time in a small table keyed by batch id, filters the batch against the
previous batches' value, and keeps still-open windows as a versioned state
table.  Every output write is keyed by batch id and replaces only that batch's
partition, so a batch replayed after a failure writes the same result again.
"""
from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegrid.functions.rounding import round_half_up
from ridegrid.functions.time import month_label
from ridegrid.functions.validity import FARE, PICKUP_ID, valid_trip
from ridegrid.operators.lookup import checked_broadcast
from ridegrid.plans.duplicates import unseen_trips
from ridegrid.plans.reports import pickup_role
from ridegrid.session import local_time
from ridegrid.sources.landing import MONTH_PATTERN, MONTHLY_GLOB, month_of, scan_files
from ridegrid.sources.schema import LANDING_SCHEMA, TRIP_COLUMNS


def file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """New landing files as a stream of trip rows with ``source_month`` from the file name."""
    stream = (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", MONTHLY_GLOB)
        .parquet(landing_dir)
    )
    return stream.withColumn("source_month", month_of(F.col("_metadata.file_name")))


FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def arriving_files(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The paths of new landing files as a stream; their contents are not read.

    A ``foreachBatch`` step gets rows that were already read whole, under a plan that
    Spark cannot adapt.  Given paths, it reads the files as ordinary tables: each pass reads
    only the columns it needs, and shuffles and written files fit the size of the data.
    """
    stream = (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", MONTHLY_GLOB)
        .load(landing_dir)
    )
    return stream.select("path")


def _trips_of(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The trips of a micro-batch of :func:`arriving_files`.

    Each file is read with its month as a constant, so that conditions on months cost nothing per row.
    """
    paths = [r.path for r in files.collect()]
    months = [re.search(MONTH_PATTERN, path.rsplit("/", 1)[-1]).group(1) for path in paths]
    trips = [scan_files(spark, [path], check=False).withColumn("source_month", F.lit(month)) for path, month in zip(paths, months, strict=True)]
    return reduce(DataFrame.unionByName, trips)


def wall_clock_instant(ntz):
    """A TIMESTAMP for a wall-clock TIMESTAMP_NTZ, read as UTC so differences stay exact
    (watermarks need TIMESTAMP; a session-zone cast would shift at daylight-saving changes)."""
    epoch = local_time(dt.datetime(1970, 1, 1))
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ntz))


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# --------------------------------------------------------------------------
# borough summary, kept up to date


def stream_borough_summary(spark: SparkSession, landing_dir: str, zones: DataFrame, out_dir: str) -> None:
    """Keep per-pickup-id partials as streaming state; after each file publish the full borough
    summary (lookup joined to the partials) to ``<out_dir>/summary``."""
    trips = file_stream(spark, landing_dir)
    partials = (
        trips.where(valid_trip())
        .groupBy(PICKUP_ID)
        .agg(F.count(F.lit(1)).alias("trip_count"), F.sum(FARE).alias("fare_sum"))
    )
    dim = checked_broadcast(pickup_role(zones, ("Borough",)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        summary = (
            batch.join(dim, PICKUP_ID, "left")
            .groupBy("pickup_borough")
            .agg(F.sum("trip_count").alias("trip_count"), F.sum("fare_sum").alias("fare_sum"))
            .select(
                "pickup_borough",
                "trip_count",
                round_half_up(F.col("fare_sum") / F.col("trip_count")).alias("avg_fare"),
                F.lit(batch_id).alias("batch_id"),
            )
        )
        summary.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/summary")

    _run(
        partials.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    )


def published_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The borough summary last published by :func:`stream_borough_summary`."""
    return spark.read.parquet(f"{out_dir}/summary").select("pickup_borough", "trip_count", "avg_fare")


# --------------------------------------------------------------------------
# exactly-once loading of new files


def stream_ingest(spark: SparkSession, landing_dir: str, table_dir: str) -> None:
    """Append each new landing file's rows to the ``month`` partition named by the file.

    The file sink records every committed batch in the table's own log, and the
    source records processed files in the checkpoint, so a restart neither
    loses nor repeats a file; readers of the table see committed batches only.
    """
    rows = file_stream(spark, landing_dir).withColumnRenamed("source_month", "month")
    _run(
        rows.writeStream.format("parquet")
        .partitionBy("month")
        .option("path", table_dir)
        .option("checkpointLocation", f"{table_dir}_checkpoint")
    )


def partition_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Committed rows per ``month`` partition of a table written by :func:`stream_ingest`."""
    return spark.read.parquet(table_dir).groupBy(F.col("month").cast("string").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


# --------------------------------------------------------------------------
# row-level watermark with foreachBatch


class BatchWatermark:
    """Greatest pickup time per committed batch, as a table partitioned by batch id.

    The values are also kept in driver memory while the query runs; the table
    is read only when a (re)started query processes its first batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._known: dict[int, dt.datetime | None] | None = None

    def _load(self) -> dict[int, dt.datetime | None]:
        if self._known is None:
            marks = _read(self.spark, self.folder, "batch_id bigint, max_pickup timestamp_ntz")
            self._known = {r.batch_id: r.max_pickup for r in marks.collect()}
        return self._known

    def before(self, batch_id: int) -> tuple[dt.datetime | None, int | None]:
        """(greatest pickup time of the batches before ``batch_id``, the last such batch)."""
        known = {b: t for b, t in self._load().items() if b < batch_id}
        times = [t for t in known.values() if t is not None]
        return (max(times) if times else None), (max(known) if known else None)

    def reaching(self, batch_id: int, moment: dt.datetime) -> list[int]:
        """The batches before ``batch_id`` that may hold a pickup at or after ``moment``."""
        return [b for b, t in sorted(self._load().items()) if b < batch_id and t is not None and t >= moment]

    def record(self, batch_id: int, max_pickup: dt.datetime | None) -> None:
        row = self.spark.createDataFrame([(batch_id, max_pickup)], "batch_id bigint, max_pickup timestamp_ntz").coalesce(1)
        row.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            self.folder
        )
        self._load()[batch_id] = max_pickup


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(path)


def file_watermarks(batch: DataFrame, t_prev: dt.datetime | None, delay: dt.timedelta):
    """Per file of a micro-batch: its watermark ``T - delay``, where ``T`` is the greatest pickup
    time of all earlier files (earlier batches and, in month order, earlier files of this
    batch); also the greatest pickup time after the batch.  The first file of the stream has
    no watermark.  Only one row per file reaches the driver."""
    per_file = batch.groupBy("source_month").agg(F.max("pickup_datetime").alias("mx")).orderBy("source_month").collect()
    marks = []
    t = t_prev
    for r in per_file:
        marks.append((r.source_month, t - delay if t is not None else None))
        if r.mx is not None:
            t = r.mx if t is None else max(t, r.mx)
    return marks, t


def _split_late(batch: DataFrame, marks) -> tuple[DataFrame, DataFrame]:
    """(kept rows, late rows): late when the pickup time is before its file's watermark."""
    late = F.lit(False)
    for month, mark in marks:
        if mark is not None:
            late = late | ((F.col("source_month") == month) & (F.col("pickup_datetime") < local_time(mark)))
    return batch.where(~F.coalesce(late, F.lit(False))), batch.where(late)


# From trips to rows of (pickup id, window_start, trip_count); rows of one window are added up.
WindowAssigner = Callable[[DataFrame], DataFrame]


def hourly_windows(df: DataFrame) -> DataFrame:
    """Whole clock hours: one window per row."""
    return df.select(PICKUP_ID, F.window("pickup_datetime", "1 hour").start.alias("window_start"), F.lit(1).alias("trip_count"))


def sliding_hour_windows(df: DataFrame) -> DataFrame:
    """One-hour windows starting every 15 minutes.

    Trips of one quarter of an hour share their four windows, so they are counted before
    they are assigned: the rows to merge are bounded by zones and time, not by trips.
    """
    quarter = F.window("pickup_datetime", "15 minutes").start.alias("quarter")
    counted = df.groupBy(PICKUP_ID, quarter).agg(F.count(F.lit(1)).alias("trip_count"))
    return counted.select(PICKUP_ID, F.window("quarter", "1 hour", "15 minutes").start.alias("window_start"), "trip_count")


WINDOW_STATE_SCHEMA = "PULocationID bigint, window_start timestamp_ntz, trip_count bigint"


def windowed_counts(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    windows: WindowAssigner,
    window_length: dt.timedelta,
    delay: dt.timedelta = dt.timedelta(days=1),
    files_per_batch: int = 1,
) -> None:
    """Valid-trip counts per (pickup id, window) with a row-level watermark ``T - delay``.

    Windows whose end the watermark has passed are written once to
    ``<out_dir>/emitted`` (partition of the batch that closed them); windows
    still open are written as one folder per batch, ``<out_dir>/open/v=<batch>``,
    and the next batch reads the previous version; rows dropped as late go to
    ``<out_dir>/late``.  The batch's greatest pickup time is recorded last, so a
    batch is complete once its watermark row exists.  Watermarks are computed
    per file, so results do not depend on ``files_per_batch``.
    """
    marks = BatchWatermark(spark, f"{out_dir}/watermark")

    def process(files: DataFrame, batch_id: int) -> None:
        batch = _trips_of(spark, files)
        t_prev, last = marks.before(batch_id)
        file_marks, t_new = file_watermarks(batch, t_prev, delay)
        kept, late = _split_late(batch, file_marks)
        _write_batch(late, f"{out_dir}/late", batch_id)
        counts = windows(kept.where(valid_trip()))
        if last is not None:
            counts = spark.read.schema(WINDOW_STATE_SCHEMA).parquet(f"{out_dir}/open/v={last}").unionByName(counts)
        # Both writes below need the counts; without this the file would be counted twice.
        merged = counts.groupBy(PICKUP_ID, "window_start").agg(F.sum("trip_count").alias("trip_count")).persist()
        # Kept rows stay in all shuffle partitions; rebalancing writes few files.
        found = merged.hint("rebalance")
        if t_new is not None:
            closes = F.col("window_start") + F.lit(window_length) <= local_time(t_new - delay)
        else:
            closes = F.lit(False)
        _write_batch(found.where(closes), f"{out_dir}/emitted", batch_id)
        found.where(~closes).write.mode("overwrite").parquet(f"{out_dir}/open/v={batch_id}")
        merged.unpersist()
        marks.record(batch_id, t_new)

    _run(
        arriving_files(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    )


# --------------------------------------------------------------------------
# deduplication with bounded state


def stream_dedupe(spark: SparkSession, landing_dir: str, table_dir: str, delay: str | dt.timedelta = "62 days",
                  files_per_batch: int = 1) -> None:
    """Append each trip once to ``table_dir``, dropping rows more than ``delay`` behind the
    row-level watermark.

    State is the set of trip identities already emitted, one folder per batch
    (``<table_dir>_state/v=<batch>``).  An equal trip behind the watermark would be
    late anyway, so only the batches that reach up to the watermark are read:
    ``delay`` bounds what a batch has to compare, however many came before.
    Emitted rows are written per batch id, so a replayed batch writes the same
    rows again.
    """
    if isinstance(delay, str):
        delay = _parse_days(delay)
    identity = list(TRIP_COLUMNS)
    marks = BatchWatermark(spark, f"{table_dir}_watermark")
    state_dir = f"{table_dir}_state"

    def process(files: DataFrame, batch_id: int) -> None:
        batch = _trips_of(spark, files)
        t_prev, _ = marks.before(batch_id)
        file_marks, t_new = file_watermarks(batch, t_prev, delay)
        kept, _ = _split_late(batch, file_marks)
        recent = marks.reaching(batch_id, t_prev - delay) if t_prev is not None else []
        seen = None
        if recent:
            states = spark.read.schema(LANDING_SCHEMA).parquet(*[f"{state_dir}/v={b}" for b in recent])
            seen = states.where(F.col("pickup_datetime") >= local_time(t_prev - delay))
        fresh = unseen_trips(kept, seen, identity)
        _write_batch(fresh, table_dir, batch_id)
        emitted = _read(spark, f"{table_dir}/batch_id={batch_id}", fresh.schema).select(*identity)
        if t_new is not None:
            emitted = emitted.where(F.col("pickup_datetime") >= local_time(t_new - delay))
        emitted.write.mode("overwrite").parquet(f"{state_dir}/v={batch_id}")
        marks.record(batch_id, t_new)

    _run(
        arriving_files(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{table_dir}_checkpoint")
    )


def _parse_days(text: str) -> dt.timedelta:
    number, unit = text.split()
    if not unit.startswith("day"):
        raise ValueError(f"delay must be given in days, got {text!r}")
    return dt.timedelta(days=int(number))


def trips_per_pickup_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per pickup month of a table written by :func:`stream_dedupe`."""
    return (
        spark.read.parquet(table_dir)
        .groupBy(month_label(F.col("pickup_datetime")).alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def final_window_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Emitted windows plus the windows still open after the last committed batch."""
    emitted = _read(spark, f"{out_dir}/emitted", WINDOW_STATE_SCHEMA + ", batch_id bigint").drop("batch_id")
    _, last = BatchWatermark(spark, f"{out_dir}/watermark").before(2**62)
    if last is None:
        return emitted
    still_open = spark.read.schema(WINDOW_STATE_SCHEMA).parquet(f"{out_dir}/open/v={last}")
    return emitted.unionByName(still_open)


LATE_SCHEMA = T.StructType(
    LANDING_SCHEMA.fields
    + [T.StructField("source_month", T.StringType()), T.StructField("batch_id", T.LongType())]
)


def late_rows_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per file month: rows dropped as late and the oldest pickup among them."""
    late = _read(spark, f"{out_dir}/late", LATE_SCHEMA)
    return late.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("late_rows"), F.min("pickup_datetime").alias("oldest_pickup")
    )


def surge_alerts(spark: SparkSession, out_dir: str, threshold: int = 25) -> DataFrame:
    """Windows whose kept valid trips number at least ``threshold``."""
    return final_window_counts(spark, out_dir).where(F.col("trip_count") >= threshold)
