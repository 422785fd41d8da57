"""Heavy hitters with bounded memory (Misra-Gries / frequent-items summaries).

Each Spark partition folds its Arrow batches into a summary of at most ``k``
counters: the batch's exact counts are added to the summary and, when more than
``k`` keys remain, the ``(k+1)``-th largest counter is subtracted from all and
non-positive counters are dropped.  This is the mergeable-summaries merge of
Agarwal et al. (PODS 2012): a summary of ``m`` rows under-counts every key by
at most ``m / (k + 1)`` and never over-counts.  The per-partition summaries
(at most ``k`` rows each, plus one row with the partition's row count) are then
added up by key with an ordinary aggregation, which keeps the bound for the
whole input: ``0 <= true - estimate <= n / (k + 1)``.
"""
from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegrid.deploy import ship_package
from ridegrid.session import ensure_checkpoint_dir


def _fold(summary: pd.Series, counts: pd.Series, k: int) -> pd.Series:
    merged = summary.add(counts, fill_value=0) if len(summary) else counts.astype("int64")
    if len(merged) > k:
        cut = merged.nlargest(k + 1).iloc[-1]
        merged = merged - cut
        merged = merged[merged > 0]
    return merged.astype("int64")


def misra_gries_summaries(df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Per partition: up to ``k`` (key, counter) rows and one row (NULL keys, rows seen) with ``is_total``."""
    keys = list(keys)
    key_fields = [df.schema[c] for c in keys]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [T.StructField("counter", T.LongType(), False), T.StructField("is_total", T.BooleanType(), False)]
    )

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for pdf in batches:
            if pdf.empty:
                continue
            seen += len(pdf)
            counts = pdf.groupby(keys, dropna=False).size()
            summary = _fold(summary, counts, k)
        total = pd.DataFrame({**{c: [None] for c in keys}, "counter": [seen], "is_total": [True]})
        if len(summary) == 0:
            yield total
            return
        rows = summary.reset_index()
        rows.columns = keys + ["counter"]
        rows["is_total"] = False
        yield pd.concat([rows, total], ignore_index=True)

    ship_package(df.sparkSession)
    return df.select(*keys).mapInPandas(summarize, out_schema)


def heavy_hitters(df: DataFrame, keys: Sequence[str], support: float, k: int | None = None) -> DataFrame:
    """Keys holding at least ``support`` of the rows, with under-counting estimates.

    With ``k`` counters the estimate is at most ``n / (k + 1)`` below the truth.
    Keys are reported when their estimate reaches ``support - slack`` where
    ``slack = 1 / (k + 1)``, so every key with share ``>= support`` appears and
    none with share below ``support - slack`` does.  Returns ``*keys,
    est_count, n``.
    """
    k = k or int(4 / support)
    slack = 1.0 / (k + 1)
    summaries = misra_gries_summaries(df, keys, k)
    merged = summaries.groupBy(*keys, "is_total").agg(F.sum("counter").alias("est_count"))
    # The merged summaries hold at most one row per key seen in a summary; they
    # are materialised once so the input is summarised in a single pass.
    ensure_checkpoint_dir(df.sparkSession)
    merged = merged.checkpoint(eager=True)
    n = merged.where(F.col("is_total")).agg(F.coalesce(F.sum("est_count"), F.lit(0))).first()[0]
    cands = merged.where(~F.col("is_total")).drop("is_total")
    return cands.where(F.col("est_count") >= F.lit((support - slack) * n)).withColumn("n", F.lit(n).cast("long"))
