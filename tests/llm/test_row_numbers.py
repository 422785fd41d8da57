"""Row numbers that last, whatever the parallelism of the next read."""
from __future__ import annotations

from pyspark.sql import functions as F

from ridegrid.llm.repeated_passages import remove_repeats
from ridegrid.llm.row_numbers import number_rows


def _with_cores(spark, cores, action):
    names = {"spark.sql.leafNodeDefaultParallelism": str(cores), "spark.sql.files.openCostInBytes": "1000", "spark.sql.files.maxPartitionBytes": "8000"}
    old = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        return action()
    finally:
        for name, value in old.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_numbers_do_not_depend_on_cores(spark, scratch):
    spark.range(5000).selectExpr("id", "repeat(md5(string(id)), 4) AS text", "id AS `odd name`").repartition(3).write.option("parquet.block.size", 20_000).parquet(f"{scratch}/my docs")
    docs = spark.read.parquet(f"{scratch}/my docs")
    read = lambda: {r.id: r.row for r in number_rows(docs, "row").collect()}
    first, second = _with_cores(spark, 1, read), _with_cores(spark, 16, read)
    assert first == second and len(set(first.values())) == 5000
    # Rows that come from no file are stored with their numbers.
    made = number_rows(spark.range(100).select("id", F.rand().alias("x")), "row")
    assert made.collect() == made.collect() and made.select("row").distinct().count() == 100


def test_repeats_are_cut_from_the_right_rows(spark, scratch):
    text = F.concat(*[F.md5(F.concat(F.col("key").cast("string"), F.lit(f"-{i}"))) for i in range(9)])
    # Every third text stands twice; all others are unique.
    rows = spark.range(1200).select("id", F.when(F.col("id") % 3 == 0, F.floor(F.col("id") / 6)).otherwise(F.col("id") + 10_000).alias("key")).select("id", text.alias("text"))
    rows.orderBy("id").coalesce(2).write.option("parquet.block.size", 20_000).parquet(f"{scratch}/docs")
    plan = _with_cores(spark, 2, lambda: remove_repeats(spark.read.parquet(f"{scratch}/docs"), doc_id="id"))
    found = _with_cores(spark, 16, lambda: {r.doc_id: r.n_removed for r in plan.collect()})
    assert found == {i: 288 if i % 3 == 0 else 0 for i in range(1200)}
