"""Merging small files: rows unchanged, few files, nothing rewritten twice, old files kept on failure."""
from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from ridegrid.plans import compaction


def _table(spark, scratch, files=12):
    # Made-up rows with repeats, nulls, NaN and partition values that look like numbers or need escaping.
    rows = spark.range(3000).selectExpr(
        "id % 700 AS a", "if(id % 5 = 0, null, id % 3) AS b", "if(id % 7 = 0, double('NaN'), id / 4) AS c", "repeat(char(65 + id % 26), 40) AS text",
        "CASE WHEN id < 2500 THEN '01' WHEN id < 2990 THEN '2020-01' WHEN id < 2999 THEN 'a/b c' END AS month",
    )
    path = f"{scratch}/trips"
    rows.repartition(files).write.partitionBy("month").parquet(path)
    return path


def _state(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def _rows(spark, path):
    return sorted(map(str, compaction._read(spark, path, "month").select("a", "b", "c", "text", "month").collect()))


def test_few_files_with_the_same_rows(spark, scratch):
    path = _table(spark, scratch)
    old, sizes = _rows(spark, path), {r.value: r.size for r in compaction.data_files(spark, path, "month").groupBy("value").agg(F.sum("size").alias("size")).collect()}
    target = sizes["01"] // 3
    done = {r.month: r for r in compaction.compact_table(spark, path, target=target).collect()}
    assert _rows(spark, path) == old and sum(r.row_count for r in done.values()) == 3000
    for value, r in done.items():
        assert r.files_after <= min(r.files_before, 1 + sizes[value or compaction.NO_VALUE] / target)
    assert set(done) == {"01", "2020-01", "a/b c", None}
    assert done["01"].files_after > 1 and done["2020-01"].files_after == 1
    assert not glob.glob(f"{path}/_compacting*")

    files = _state(path)
    again = compaction.compact_table(spark, path, target=target).collect()
    assert _state(path) == files and all(r.files_before == r.files_after for r in again)


def test_changed_rows_keep_the_old_files(spark, scratch, monkeypatch):
    path = _table(spark, scratch)
    files, write = _state(path), compaction._write
    monkeypatch.setattr(compaction, "_write", lambda rows, *rest: write(rows.where("a <> 3"), *rest))
    with pytest.raises(RuntimeError, match="old files were kept"):
        compaction.compact_table(spark, path)
    assert _state(path) == files
