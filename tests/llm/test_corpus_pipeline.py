"""The chained stages on the smallest sample and on made-up copies."""
from __future__ import annotations

import corpus_pipeline
from ridegrid.sources.tables import read_table


def test_stages_keep_columns_and_pass_rows_on(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    encoded = corpus_pipeline.run(spark, sf_small)
    rows = encoded.collect()
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    assert 0 < len(rows) < docs.count() and {r.doc_id for r in rows} <= ids
    assert all(len(r.ids) == r.n_pieces for r in rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf_small).columns == docs.columns, name


def test_one_of_each_copy_stays_whatever_the_splits(spark, scratch):
    # Every text stands twice, under repeated and missing ids and a column named like the stage's own.
    words = "concat_ws(' ', transform(sequence(1, 60), i -> md5(concat(id % 150, '-', i))))"
    made = spark.range(300).selectExpr("IF(id % 3 = 0, null, id % 7) AS doc_id", f"{words} AS text", "id % 150 AS kind", "'en' AS lang")
    made.repartition(3).write.option("parquet.block.size", 30_000).parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        assert sorted(r.kind for r in kept.collect()) == list(range(150))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
