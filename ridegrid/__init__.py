"""ridegrid: Spark jobs for ride-hail trip records and their zone lookup.

The package is organised the way a Spark job is put together:

* ``sources``   -- readers for the trip table, the zone lookup, monthly landing
                   files and the zone CSV;
* ``functions`` -- column expressions (validity rules, rounding, text cleanup,
                   month labels) that stay inside Spark's code generation;
* ``operators`` -- reusable DataFrame-to-DataFrame steps (lookup cleaning and
                   joining, partial aggregates, ranking, exact percentiles,
                   sketches, graph iterations, deduplication);
* ``plans``     -- the reports and batch jobs built from those steps;
* ``streaming`` -- Structured Streaming versions of the monthly-file jobs.

Every public query takes a ``SparkSession`` and a folder of Parquet tables and
returns a lazy ``DataFrame``; nothing is collected to the driver except file
names, month labels and small control values.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
