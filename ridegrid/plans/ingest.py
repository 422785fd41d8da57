"""Loading monthly landing files into a month-partitioned trip table.

Whole months are written with dynamic partition overwrite: only the partitions
present in the written data are replaced, each at job commit, so a failed job leaves
the old partitions in place and a rerun replaces a partial partition whole.  A month
counts as loaded only once a row for it is appended to the table's load log
(``<table>/_loaded_months``), which happens after its partition was committed;
Spark skips folders starting with ``_`` when reading the table.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegrid.functions.time import month_label
from ridegrid.operators.lookup import clean_zones
from ridegrid.plans.duplicates import unseen_trips
from ridegrid.session import ensure_checkpoint_dir, path_exists
from ridegrid.sources import landing, tables
from ridegrid.sources.schema import TRIP_COLUMNS
from ridegrid.sources.zone_csv import read_zone_csv

LOG_DIR = "_loaded_months"
LOG_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType())]
)


def month_range(spark: SparkSession, first: str, last: str) -> DataFrame:
    """One row per ``YYYY-MM`` label from ``first`` to ``last``."""
    return spark.range(1).select(
        F.explode(
            F.transform(
                F.sequence(F.to_date(F.lit(first + "-01")), F.to_date(F.lit(last + "-01")), F.expr("INTERVAL 1 MONTH")),
                lambda d: F.date_format(d, "yyyy-MM"),
            )
        ).alias("month")
    )


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None if there is nothing; a table that cannot be read is an error."""
    if not path_exists(spark, path):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def loaded_months(spark: SparkSession, table_dir: str) -> DataFrame:
    """Months recorded in the table's load log (committed loads only)."""
    log = _read_or_none(spark, f"{table_dir}/{LOG_DIR}", LOG_SCHEMA)
    if log is None:
        return spark.createDataFrame([], LOG_SCHEMA).select("month")
    return log.select("month").distinct()


def write_months(df: DataFrame, table_dir: str, partition: str = "month", months: Sequence[str] = ()) -> None:
    """Replace the partitions present in ``df`` and those of ``months``, which are emptied if ``df`` has no rows for them."""
    filled = {r[0] for r in df.select(partition).distinct().collect()} if months else set()
    for month in sorted(set(months) - filled):
        df.drop(partition).limit(0).write.mode("overwrite").parquet(f"{table_dir}/{partition}={month}")
    if months and not filled:
        return
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(table_dir)


def record_loaded(spark: SparkSession, table_dir: str, months: Sequence[str]) -> None:
    """Append months to the load log once their partitions are committed."""
    log = spark.createDataFrame([(m,) for m in months], "month string").withColumn("loaded_at", F.localtimestamp())
    log.write.mode("append").parquet(f"{table_dir}/{LOG_DIR}")


def partition_counts(spark: SparkSession, table_dir: str, partition: str = "month") -> DataFrame:
    """Rows per partition value of a partitioned table (empty if the table does not exist)."""
    table = _read_or_none(spark, table_dir)
    if table is None:
        return spark.createDataFrame([], f"{partition} string, row_count bigint")
    return table.groupBy(F.col(partition).cast("string").alias(partition)).agg(F.count(F.lit(1)).alias("row_count"))


def load_missing_months(
    spark: SparkSession, landing_dir: str, table_dir: str, first: str = "2020-01", last: str = "2022-12"
) -> DataFrame:
    """Load every month of ``first..last`` not yet loaded from its landing file.

    Raises naming the months of the range that have no landing file.  Returns
    ``(month, action, row_count)`` with action ``loaded`` (this run) or
    ``present`` (before), and the partition's rows after the run.
    """
    wanted = [r.month for r in month_range(spark, first, last).collect()]
    done = {r.month for r in loaded_months(spark, table_dir).collect()}
    todo = [m for m in wanted if m not in done]
    files = {r.month: r.path for r in landing.manifest(spark, landing_dir).select("month", "path").collect()}
    missing = [m for m in todo if m not in files]
    if missing:
        raise FileNotFoundError(f"no landing file for month(s): {', '.join(missing)}")
    if todo:
        rows = landing.scan_files(spark, [files[m] for m in todo], month_column="month")
        write_months(rows, table_dir, months=todo)
        record_loaded(spark, table_dir, todo)
    actions = spark.createDataFrame([(m, "loaded" if m in todo else "present") for m in wanted], "month string, action string")
    counts = partition_counts(spark, table_dir)
    return actions.join(counts, "month", "left").select(
        "month", "action", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )


def months_to_reload(log: DataFrame, first: str = "2020-01", last: str = "2022-12") -> DataFrame:
    """Months of ``first..last`` that a loader run must load again, from the loader's event log.

    A month's deciding run is its largest ``run_id`` with a ``started`` or
    ``completed`` event; the month is loaded if that run completed it.
    Otherwise it is listed with the deciding run and ``failed`` (the run logged
    a failure for it) or ``started``; months never started are listed with
    NULLs.  Repeated lines and ``logged_at`` order do not matter.
    """
    spark = log.sparkSession
    deciding = (
        log.where(F.col("event").isin("started", "completed"))
        .groupBy("month")
        .agg(F.max("run_id").alias("last_run_id"))
    )
    events = log.join(deciding, "month").where(F.col("run_id") == F.col("last_run_id"))
    status = events.groupBy("month", "last_run_id").agg(
        F.max((F.col("event") == "completed").cast("int")).alias("completed"),
        F.max((F.col("event") == "failed").cast("int")).alias("failed"),
    )
    months = month_range(spark, first, last)
    out = months.join(status, "month", "left").where(F.coalesce(F.col("completed"), F.lit(0)) == 0)
    return out.select(
        "month",
        F.col("last_run_id").cast("long").alias("last_run_id"),
        F.when(F.col("last_run_id").isNull(), F.lit(None).cast("string"))
        .when(F.col("failed") == 1, "failed")
        .otherwise("started")
        .alias("last_event"),
    )


def ingest_resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Months the loader must load or reload, from the ``ingest_log`` table."""
    return months_to_reload(tables.ingest_log(spark, root))


INGEST_RESUME_AFTER_STOP_SQL = """
WITH d AS (
  SELECT month, max(run_id) AS last_run_id FROM ingest_log
  WHERE event IN ('started', 'completed') GROUP BY month
), s AS (
  SELECT d.month, d.last_run_id, bool_or(l.event = 'completed') AS completed, bool_or(l.event = 'failed') AS failed
  FROM d JOIN ingest_log l ON l.month = d.month AND l.run_id = d.last_run_id
  GROUP BY d.month, d.last_run_id
), months AS (
  SELECT strftime(x, '%Y-%m') AS month
  FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2022-12-01', INTERVAL 1 MONTH)) AS x)
)
SELECT m.month, s.last_run_id,
       CASE WHEN s.last_run_id IS NULL THEN NULL WHEN s.failed THEN 'failed' ELSE 'started' END AS last_event
FROM months m LEFT JOIN s USING (month)
WHERE NOT coalesce(s.completed, false)
"""


def resume_load(spark: SparkSession, log_path: str, landing_dir: str, table_dir: str,
                first: str = "2020-01", last: str = "2022-12") -> DataFrame:
    """Reload the months the event log lists, replacing partial partitions, and append this
    run's ``started`` and ``completed`` events to the log.  Returns the listed months."""
    log = spark.read.parquet(log_path)
    todo_rows = months_to_reload(log, first, last).collect()
    months = [r.month for r in todo_rows]
    run_id = (log.agg(F.max("run_id")).first()[0] or 0) + 1
    files = landing.manifest(spark, landing_dir).select("month", "path", "file_name", "size_bytes")
    have = {r.month: r for r in files.collect()}
    missing = [m for m in months if m not in have]
    if missing:
        raise FileNotFoundError(f"no landing file for month(s): {', '.join(missing)}")
    if months:
        started = [(run_id, m, have[m].file_name, "started", None) for m in months]
        _append_events(spark, log_path, started)
        rows = landing.scan_files(spark, [have[m].path for m in months], month_column="month")
        write_months(rows, table_dir, months=months)
        record_loaded(spark, table_dir, months)
        completed = [(run_id, m, have[m].file_name, "completed", int(have[m].size_bytes)) for m in months]
        _append_events(spark, log_path, completed)
    return spark.createDataFrame(todo_rows, "month string, last_run_id bigint, last_event string")


def _append_events(spark: SparkSession, log_path: str, events: list) -> None:
    df = spark.createDataFrame(events, "run_id bigint, month string, landing_file string, event string, bytes bigint")
    df.withColumn("logged_at", F.localtimestamp()).write.mode("append").parquet(log_path)


# --------------------------------------------------------------------------
# zone dimension


def load_zone_lookup(spark: SparkSession, csv_path: str, table_dir: str) -> DataFrame:
    """Read the zone CSV by header, keep complete rows, one per id (smallest Zone, then Borough),
    and write the clean dimension, replacing the previous one."""
    clean = clean_zones(read_zone_csv(spark, csv_path))
    clean.write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir)


def merge_zone_update(spark: SparkSession, table_dir: str, new_csv: str) -> DataFrame:
    """Upsert a new zone CSV into the clean dimension by ``LocationID``.

    The new version is cleaned by the same rules; ids in it replace the current
    rows, ids only in the current table are kept.  The merged table is
    checkpointed before it overwrites ``table_dir`` (the write cannot read the
    files it replaces).  Returns the merged rows with ``changed``.
    """
    current = spark.read.parquet(table_dir)
    new = clean_zones(read_zone_csv(spark, new_csv))
    attrs = ["Borough", "Zone", "service_zone"]
    joined = current.alias("c").join(new.alias("n"), F.col("c.LocationID") == F.col("n.LocationID"), "full_outer")
    in_new = F.col("n.LocationID").isNotNull()
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(f"c.{a}").eqNullSafe(F.col(f"n.{a}"))
    merged = joined.select(
        F.coalesce(F.col("n.LocationID"), F.col("c.LocationID")).alias("LocationID"),
        *[F.when(in_new, F.col(f"n.{a}")).otherwise(F.col(f"c.{a}")).alias(a) for a in attrs],
        (in_new & (F.col("c.LocationID").isNull() | ~same)).alias("changed"),
    )
    ensure_checkpoint_dir(spark)
    merged = merged.checkpoint(eager=True)
    merged.drop("changed").write.mode("overwrite").parquet(table_dir)
    return merged


# --------------------------------------------------------------------------
# upsert by pickup month, replace one month


def pickup_month_col():
    """``YYYY-MM`` of ``pickup_datetime``."""
    return month_label(F.col("pickup_datetime"))


def upsert_file(spark: SparkSession, file_path: str, table_dir: str, identity: Sequence[str] = TRIP_COLUMNS,
                check: bool = True) -> None:
    """Merge one landing file into a table partitioned by ``pickup_month``: only trips not yet in
    the table are added, as new files in the partitions they belong to.

    Nothing already in the table is written again.  A run that stops half-way leaves
    some of the trips; applying the file again adds the rest.
    """
    new = landing.scan_files(spark, [file_path], check=check)
    touched = [r.pickup_month for r in new.select(pickup_month_col().alias("pickup_month")).distinct().collect()]
    if not touched:
        return
    existing = _read_or_none(spark, table_dir)
    if existing is not None:
        existing = existing.where(F.col("pickup_month").isin(touched))
    fresh = unseen_trips(new, existing, identity).withColumn("pickup_month", pickup_month_col())
    fresh.write.mode("append").partitionBy("pickup_month").parquet(table_dir)


def upsert_monthly_files(spark: SparkSession, landing_dir: str, table_dir: str) -> DataFrame:
    """Apply every landing file in month order; returns ``(pickup_month, trip_count)``."""
    files = landing.manifest(spark, landing_dir)
    landing.check_required_columns(files)
    for r in files.orderBy("file_name").select("path").collect():
        upsert_file(spark, r.path, table_dir, check=False)
    return partition_counts(spark, table_dir, "pickup_month").select(
        "pickup_month", F.col("row_count").alias("trip_count")
    )


def replace_month(spark: SparkSession, table_dir: str, month: str, new_file: str) -> DataFrame:
    """Replace the partition of ``month`` with the rows of ``new_file``; other partitions are not
    touched.  Returns ``(month, row_count)`` per partition."""
    rows = landing.scan_files(spark, [new_file], month_column="month").withColumn("month", F.lit(month))
    write_months(rows, table_dir, months=[month])
    return partition_counts(spark, table_dir)
