"""Command line for the batch jobs, for ``spark-submit`` or ``python -m ridegrid``.

    python -m ridegrid report --landing DIR --zones CSV --out DIR [--variant default|cluster|partials|join_first]
    python -m ridegrid load-months --landing DIR --table DIR [--first 2020-01] [--last 2022-12]
    python -m ridegrid resume --log DIR --landing DIR --table DIR
    python -m ridegrid load-zones --zones CSV --table DIR
    python -m ridegrid merge-zones --zones CSV --table DIR
    python -m ridegrid replace-month --table DIR --month YYYY-MM --file PARQUET
    python -m ridegrid refresh-report --landing DIR --zones CSV --state DIR --out DIR
    python -m ridegrid compact --table DIR [--partition month] [--target-mb 128]
    python -m ridegrid upsert-by-pickup-month --landing DIR --table DIR

The session comes from the launcher (``spark-submit`` settings or defaults);
``spark.checkpoint.dir`` must name a shared folder for the jobs that
checkpoint.
"""
from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ridegrid.deploy import ship_package
from ridegrid.plans import compaction, ingest, jobs, refresh

VARIANTS = {
    "default": jobs.DEFAULT_REPORT,
    "cluster": jobs.CLUSTER_REPORT,
    "partials": jobs.PARTIALS_REPORT,
    "join_first": jobs.JOIN_FIRST_REPORT,
}


def build_parser() -> argparse.ArgumentParser:
    """Arguments of the sub-commands listed in the module docstring."""
    p = argparse.ArgumentParser(prog="ridegrid")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("report", help="borough summary and top zones from landing files")
    r.add_argument("--landing", required=True)
    r.add_argument("--zones", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--variant", choices=sorted(VARIANTS), default="default")
    m = sub.add_parser("load-months", help="load months not yet in the month-partitioned table")
    m.add_argument("--landing", required=True)
    m.add_argument("--table", required=True)
    m.add_argument("--first", default="2020-01")
    m.add_argument("--last", default="2022-12")
    s = sub.add_parser("resume", help="reload the months a stopped load left unfinished")
    s.add_argument("--log", required=True)
    s.add_argument("--landing", required=True)
    s.add_argument("--table", required=True)
    z = sub.add_parser("load-zones", help="write the clean zone dimension from the zone CSV")
    z.add_argument("--zones", required=True)
    z.add_argument("--table", required=True)
    u = sub.add_parser("merge-zones", help="upsert a new zone CSV into the zone dimension")
    u.add_argument("--zones", required=True)
    u.add_argument("--table", required=True)
    c = sub.add_parser("replace-month", help="replace one month partition with a re-delivered file")
    c.add_argument("--table", required=True)
    c.add_argument("--month", required=True)
    c.add_argument("--file", required=True)
    f = sub.add_parser("refresh-report", help="bring the default report up to date, reading only new and changed landing files")
    f.add_argument("--landing", required=True)
    f.add_argument("--zones", required=True)
    f.add_argument("--state", required=True)
    f.add_argument("--out", required=True)
    t = sub.add_parser("compact", help="merge the small files of a partitioned table")
    t.add_argument("--table", required=True)
    t.add_argument("--partition", default="month")
    t.add_argument("--target-mb", type=int, default=compaction.TARGET_BYTES >> 20)
    k = sub.add_parser("upsert-by-pickup-month", help="merge landing files into a table by pickup month")
    k.add_argument("--landing", required=True)
    k.add_argument("--table", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    """Run one sub-command on the session the launcher provides."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"ridegrid-{args.command}").getOrCreate()
    ship_package(spark)
    if args.command == "report":
        paths = jobs.run_report(spark, args.landing, args.zones, args.out, VARIANTS[args.variant])
        print(paths.borough_summary, paths.top_zones)
    elif args.command == "load-months":
        ingest.load_missing_months(spark, args.landing, args.table, args.first, args.last).show(100, truncate=False)
    elif args.command == "resume":
        ingest.resume_load(spark, args.log, args.landing, args.table).show(100, truncate=False)
    elif args.command == "load-zones":
        print(ingest.load_zone_lookup(spark, args.zones, args.table).count(), "zones")
    elif args.command == "merge-zones":
        merged = ingest.merge_zone_update(spark, args.table, args.zones)
        print(merged.where("changed").count(), "zones changed or added")
    elif args.command == "replace-month":
        ingest.replace_month(spark, args.table, args.month, args.file).show(100, truncate=False)
    elif args.command == "refresh-report":
        refresh.refresh_report(spark, args.landing, args.zones, args.state, args.out).show(1000, truncate=False)
    elif args.command == "compact":
        compaction.compact_table(spark, args.table, args.partition, args.target_mb << 20).show(1000, truncate=False)
    elif args.command == "upsert-by-pickup-month":
        ingest.upsert_monthly_files(spark, args.landing, args.table).show(100, truncate=False)


if __name__ == "__main__":
    main()
