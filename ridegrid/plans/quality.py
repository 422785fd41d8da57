"""Data-quality reports: validation, quarantine, unmatched ids, lookup issues,
stage reconciliation, timestamp sanity and fare outliers."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.validity import DROPOFF_ID, FARE, PICKUP_ID, rejection_reason
from ridegrid.operators.lookup import attach, checked_broadcast, clean_zones
from ridegrid.operators.percentiles import exact_percentiles, null_safe_on
from ridegrid.plans.common import CLEAN_ZONES_SQL, VALID_TRIPS_SQL, trips_and_clean_zones, valid_trips
from ridegrid.plans.reports import borough_summary, pickup_role
from ridegrid.session import ensure_checkpoint_dir, run_folder
from ridegrid.sources.schema import TRIP_COLUMNS
from ridegrid.sources import tables

REASON_SQL = """CASE WHEN PULocationID IS NULL THEN 'missing_pickup'
            WHEN DOLocationID IS NULL THEN 'missing_dropoff'
            WHEN base_passenger_fare IS NULL OR isnan(base_passenger_fare) THEN 'missing_fare'
            WHEN base_passenger_fare <= 0 THEN 'nonpositive_fare' END"""


def trip_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per source month by the first validation rule they break (or ``valid``)."""
    trips = tables.trip_records(spark, root)
    return (
        trips.select("source_month", F.coalesce(rejection_reason(), F.lit("valid")).alias("reason"))
        .groupBy("source_month", "reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


TRIP_VALIDATION_REPORT_SQL = f"""
SELECT source_month, coalesce({REASON_SQL}, 'valid') AS reason, count(*) AS row_count
FROM trip_records GROUP BY ALL
"""


QUARANTINE_COLUMNS = ("source_month", "pickup_datetime", PICKUP_ID, DROPOFF_ID, FARE, "reason")


def split_valid_and_rejected(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``reason``); together exactly the input."""
    tagged = trips.withColumn("reason", rejection_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def write_quarantine(trips: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write valid rows to the clean trip table and rejected rows, with reason, to the quarantine."""
    valid, rejected = split_valid_and_rejected(trips)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    valid.write.mode("overwrite").parquet(clean_path)


def quarantine_invalid_trips(spark: SparkSession, root: str) -> DataFrame:
    """Write clean and quarantine tables; return the quarantined rows with their reason."""
    out = run_folder(spark, "quarantine")
    write_quarantine(tables.trip_records(spark, root), f"{out}/clean_trips", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select(*QUARANTINE_COLUMNS)


QUARANTINE_INVALID_TRIPS_SQL = f"""
SELECT source_month, pickup_datetime, PULocationID, DOLocationID, base_passenger_fare, {REASON_SQL} AS reason
FROM trip_records WHERE ({REASON_SQL}) IS NOT NULL
"""


def unmatched_zone_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids used by valid trips that the clean lookup cannot resolve, with pickup and dropoff counts."""
    trips = tables.trip_records(spark, root)
    clean_ids = clean_zones(tables.zone_lookup(spark, root), dedupe=False).select(
        F.col("LocationID").alias("location_id")
    ).distinct()
    roles = F.array(
        F.struct(F.col(PICKUP_ID).alias("id"), F.lit(1).alias("pu"), F.lit(0).alias("do")),
        F.struct(F.col(DROPOFF_ID).alias("id"), F.lit(0).alias("pu"), F.lit(1).alias("do")),
    )
    uses = valid_trips(trips).select(F.explode(roles).alias("r")).select("r.*")
    counts = uses.groupBy(F.col("id").alias("location_id")).agg(
        F.sum("pu").cast("long").alias("pickup_trips"), F.sum("do").cast("long").alias("dropoff_trips")
    )
    return counts.join(checked_broadcast(clean_ids), "location_id", "left_anti")


UNMATCHED_ZONE_IDS_SQL = f"""
WITH {VALID_TRIPS_SQL},
ids AS (SELECT DISTINCT LocationID FROM zone_lookup
        WHERE LocationID IS NOT NULL AND Borough IS NOT NULL AND Zone IS NOT NULL),
u AS (SELECT PULocationID AS id, 1 AS pu, 0 AS dr FROM valid
      UNION ALL SELECT DOLocationID, 0, 1 FROM valid)
SELECT id AS location_id, sum(pu)::BIGINT AS pickup_trips, sum(dr)::BIGINT AS dropoff_trips
FROM u WHERE id NOT IN (SELECT LocationID FROM ids) GROUP BY id
"""


def zone_lookup_issues(spark: SparkSession, root: str) -> DataFrame:
    """Lookup rows that would be dropped, merged or misread, counted per (LocationID, issue)."""
    z = tables.zone_lookup(spark, root).select("LocationID", "Borough", "Zone", "service_zone")
    texts = ["Borough", "Zone", "service_zone"]
    per_id = z.groupBy("LocationID").agg(F.count(F.lit(1)).alias("id_rows"))
    pairs = (
        z.where(F.col("Borough").isNotNull() & F.col("Zone").isNotNull())
        .groupBy("Borough", "Zone")
        .agg(F.countDistinct("LocationID").alias("ids_with_name"))
    )
    flagged = z.join(per_id, null_safe_on(z, per_id, ["LocationID"])).drop(per_id["LocationID"])
    flagged = flagged.join(pairs, ["Borough", "Zone"], "left")
    untrimmed = F.lit(False)
    for c in texts:
        untrimmed = untrimmed | F.coalesce(F.col(c).rlike(r"^\s|\s$"), F.lit(False))
    na_text = F.lit(False)
    for c in texts:
        na_text = na_text | F.coalesce(F.col(c) == "N/A", F.lit(False))
    issues = {
        "missing_borough": F.col("Borough").isNull(),
        "missing_zone": F.col("Zone").isNull(),
        "missing_service_zone": F.col("service_zone").isNull(),
        "na_text": na_text,
        "repeated_id": F.col("id_rows") > 1,
        "shared_name": F.coalesce(F.col("ids_with_name") > 1, F.lit(False)),
        "untrimmed": untrimmed,
    }
    tagged = flagged.select(
        "LocationID",
        F.explode(F.array(*[F.when(cond, F.lit(name)) for name, cond in issues.items()])).alias("issue"),
    ).where(F.col("issue").isNotNull())
    return tagged.groupBy("LocationID", "issue").agg(F.count(F.lit(1)).alias("row_count"))


ZONE_LOOKUP_ISSUES_SQL = """
WITH z AS (
  SELECT *, count(*) OVER (PARTITION BY LocationID) AS id_rows FROM zone_lookup
), pairs AS (
  SELECT Borough, Zone, count(DISTINCT LocationID) AS ids_with_name FROM zone_lookup
  WHERE Borough IS NOT NULL AND Zone IS NOT NULL GROUP BY ALL
), f AS (
  SELECT z.*, p.ids_with_name FROM z LEFT JOIN pairs p ON z.Borough = p.Borough AND z.Zone = p.Zone
), t AS (
  SELECT LocationID, 'missing_borough' AS issue FROM f WHERE Borough IS NULL
  UNION ALL SELECT LocationID, 'missing_zone' FROM f WHERE Zone IS NULL
  UNION ALL SELECT LocationID, 'missing_service_zone' FROM f WHERE service_zone IS NULL
  UNION ALL SELECT LocationID, 'na_text' FROM f
    WHERE coalesce(Borough = 'N/A', false) OR coalesce(Zone = 'N/A', false) OR coalesce(service_zone = 'N/A', false)
  UNION ALL SELECT LocationID, 'repeated_id' FROM f WHERE id_rows > 1
  UNION ALL SELECT LocationID, 'shared_name' FROM f WHERE ids_with_name > 1
  UNION ALL SELECT LocationID, 'untrimmed' FROM f
    WHERE coalesce(regexp_matches(Borough, '^\\s|\\s$'), false) OR coalesce(regexp_matches(Zone, '^\\s|\\s$'), false)
       OR coalesce(regexp_matches(service_zone, '^\\s|\\s$'), false)
)
SELECT LocationID, issue, count(*) AS row_count FROM t GROUP BY ALL
"""


STAGES = ("read", "missing_key", "bad_fare", "valid", "matched", "unmatched", "summarised")


def reconciled(counts: DataFrame) -> DataFrame:
    """``stage, row_count`` from rows ``stage, n``; reading the result fails if the counts contradict each other.

    Rows read are those with a missing key, a bad fare or valid; the report
    covers exactly the valid ones, of which no more than all can be matched.
    """
    # At most seven rows: one global row with every stage, checked, then one row per stage again.
    wide = counts.agg(
        *[F.coalesce(F.sum(F.when(F.col("stage") == s, F.col("n"))), F.lit(0)).cast("long").alias(s) for s in STAGES if s != "unmatched"]
    ).withColumn("unmatched", F.col("valid") - F.col("matched"))
    laws = (
        (F.col("read") == F.col("missing_key") + F.col("bad_fare") + F.col("valid"))
        & (F.col("unmatched") >= 0)
        & (F.col("valid") == F.col("summarised"))
    )
    checked = wide.withColumn("ok", F.when(laws, F.lit(True)).otherwise(F.raise_error(F.lit("stage counts do not reconcile"))))
    stacked = checked.select(
        F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("row_count")) for s in STAGES])).alias("s"),
        "ok",
    )
    return stacked.where(F.col("ok")).select("s.stage", "s.row_count")


def stage_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Row counts from read to report; the run fails if the counts do not reconcile.

    The rows read, the stages and the report's total are counted independently:
    from the table, by the rejection rules, and from the borough summary itself.
    """
    trips, zones = trips_and_clean_zones(spark, root)
    reason = rejection_reason()
    stage = (
        F.when(reason.isin("missing_pickup", "missing_dropoff"), "missing_key")
        .when(reason.isNotNull(), "bad_fare")
        .otherwise("valid")
    )
    parts = trips.select(PICKUP_ID, stage.alias("stage")).groupBy(PICKUP_ID, "stage").agg(F.count(F.lit(1)).alias("n"))
    ids = zones.select(F.col("LocationID").alias(PICKUP_ID), F.lit(True).alias("matched"))
    matched = F.when((F.col("stage") == "valid") & F.col("matched"), F.lit("matched"))
    stages = attach(parts, ids, PICKUP_ID).select(F.explode(F.array("stage", matched)).alias("stage"), "n").where("stage IS NOT NULL")
    read = trips.agg(F.count(F.lit(1)).alias("n")).select(F.lit("read").alias("stage"), "n")
    summary = borough_summary(spark, root).select(F.lit("summarised").alias("stage"), F.col("trip_count").alias("n"))
    return reconciled(stages.union(read).union(summary))


STAGE_COUNT_RECONCILIATION_SQL = f"""
WITH {CLEAN_ZONES_SQL},
t AS (SELECT *, {REASON_SQL} AS reason FROM trip_records),
c AS (
  SELECT count(*) AS read,
         count(CASE WHEN reason IN ('missing_pickup', 'missing_dropoff') THEN 1 END) AS missing_key,
         count(CASE WHEN reason IN ('missing_fare', 'nonpositive_fare') THEN 1 END) AS bad_fare,
         count(CASE WHEN reason IS NULL THEN 1 END) AS valid,
         count(CASE WHEN reason IS NULL AND PULocationID IN (SELECT LocationID FROM clean_zones) THEN 1 END) AS matched
  FROM t
)
SELECT 'read' AS stage, read AS row_count FROM c
UNION ALL SELECT 'missing_key', missing_key FROM c
UNION ALL SELECT 'bad_fare', bad_fare FROM c
UNION ALL SELECT 'valid', valid FROM c
UNION ALL SELECT 'matched', matched FROM c
UNION ALL SELECT 'unmatched', valid - matched FROM c
UNION ALL SELECT 'summarised', valid FROM c
"""


CHECKS = ("dropoff_before_pickup", "request_after_pickup", "on_scene_outside", "zero_duration", "duration_mismatch")


def timestamp_sanity_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per licence whose timestamps contradict each other or their duration, per check."""
    t = tables.trip_records(spark, root)
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    request, on_scene = F.col("request_datetime"), F.col("on_scene_datetime")
    elapsed = F.timestamp_diff("MICROSECOND", pickup, dropoff) / 1e6
    conds = {
        "dropoff_before_pickup": dropoff < pickup,
        "request_after_pickup": request > pickup,
        "on_scene_outside": (on_scene < request) | (on_scene > pickup),
        "zero_duration": F.col("trip_time") <= 0,
        "duration_mismatch": F.abs(F.col("trip_time") - elapsed) > 120,
    }
    agg = t.groupBy("hvfhs_license_num").agg(*[F.count(F.when(c, 1)).alias(n) for n, c in conds.items()])
    stacked = agg.select(
        "hvfhs_license_num",
        F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("row_count")) for n in CHECKS])).alias("s"),
    ).select("hvfhs_license_num", "s.check", "s.row_count")
    return stacked.where(F.col("row_count") > 0)


TIMESTAMP_SANITY_REPORT_SQL = """
WITH t AS (
  SELECT hvfhs_license_num,
         dropoff_datetime < pickup_datetime AS c1,
         request_datetime > pickup_datetime AS c2,
         on_scene_datetime < request_datetime OR on_scene_datetime > pickup_datetime AS c3,
         trip_time <= 0 AS c4,
         abs(trip_time - (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6) > 120 AS c5
  FROM trip_records
), u AS (
  SELECT hvfhs_license_num, 'dropoff_before_pickup' AS "check" FROM t WHERE c1
  UNION ALL SELECT hvfhs_license_num, 'request_after_pickup' FROM t WHERE c2
  UNION ALL SELECT hvfhs_license_num, 'on_scene_outside' FROM t WHERE c3
  UNION ALL SELECT hvfhs_license_num, 'zero_duration' FROM t WHERE c4
  UNION ALL SELECT hvfhs_license_num, 'duration_mismatch' FROM t WHERE c5
)
SELECT hvfhs_license_num, "check", count(*) AS row_count FROM u GROUP BY ALL
"""


def fare_outliers(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Valid trips per pickup borough whose fare per mile lies beyond ``k`` interquartile ranges."""
    trips, zones = trips_and_clean_zones(spark, root)
    v = valid_trips(trips).where(F.col("trip_miles") > 0).select(
        PICKUP_ID, (F.col(FARE) / F.col("trip_miles")).alias("fpm")
    )
    rows = attach(v, pickup_role(zones, ("Borough",)), PICKUP_ID).select("pickup_borough", "fpm")
    quart = exact_percentiles(rows, ["pickup_borough"], "fpm", [0.25, 0.75], ["q1", "q3"])
    # One row per borough: materialised, then broadcast to the row-level pass.
    ensure_checkpoint_dir(spark)
    quart = checked_broadcast(quart.checkpoint(eager=True))
    iqr = F.col("q.q3") - F.col("q.q1")
    joined = rows.alias("r").join(quart.alias("q"), null_safe_on(rows, quart, ["pickup_borough"]))
    outlier = (F.col("r.fpm") < F.col("q.q1") - k * iqr) | (F.col("r.fpm") > F.col("q.q3") + k * iqr)
    return joined.groupBy(F.col("r.pickup_borough").alias("pickup_borough")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(outlier, 1)).alias("outliers"),
        F.max("q.q1").alias("q1"),
        F.max("q.q3").alias("q3"),
    )


FARE_OUTLIERS_SQL = f"""
WITH {VALID_TRIPS_SQL}, {CLEAN_ZONES_SQL},
r AS (
  SELECT z.Borough AS pickup_borough, t.base_passenger_fare / t.trip_miles AS fpm
  FROM valid t LEFT JOIN clean_zones z ON t.PULocationID = z.LocationID
  WHERE t.trip_miles > 0
), q AS (
  SELECT pickup_borough, quantile_cont(fpm, 0.25) AS q1, quantile_cont(fpm, 0.75) AS q3 FROM r GROUP BY ALL
)
SELECT r.pickup_borough, count(*) AS trips,
       count(CASE WHEN fpm < q1 - 3 * (q3 - q1) OR fpm > q3 + 3 * (q3 - q1) THEN 1 END) AS outliers,
       max(q1) AS q1, max(q3) AS q3
FROM r JOIN q ON r.pickup_borough IS NOT DISTINCT FROM q.pickup_borough
GROUP BY r.pickup_borough
"""


PREVIEW_COLUMNS = (
    "hvfhs_license_num",
    "dispatching_base_num",
    "pickup_datetime",
    PICKUP_ID,
    DROPOFF_ID,
    FARE,
    "source_month",
)


def preview(trips: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows ordered by pickup time, then by every other column in table order
    (ascending, NULL first, NaN above all numbers), so the preview is the same on every run.
    Spark plans this as a per-partition top-n merged on one task (``TakeOrderedAndProject``)."""
    order = [F.col("pickup_datetime").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in trips.columns if c != "pickup_datetime"
    ]
    return trips.orderBy(*order).limit(n).select(*PREVIEW_COLUMNS)


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A quick look at the trip records: the first ten rows in a stated order."""
    return preview(tables.trip_records(spark, root), n)


PREVIEW_ROWS_SQL = f"""
SELECT {", ".join(PREVIEW_COLUMNS)} FROM trip_records
ORDER BY pickup_datetime NULLS FIRST,
  {", ".join(c + " NULLS FIRST" for c in TRIP_COLUMNS if c != "pickup_datetime")}, source_month NULLS FIRST
LIMIT 10
"""
