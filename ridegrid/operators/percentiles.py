"""Exact percentiles per group without gathering a group into one task.

Percentile by linear interpolation between closest ranks: for the sorted
values ``v[0..n-1]`` of a group, the ``p`` percentile is
``v[floor(x)] + (x - floor(x)) * (v[ceil(x)] - v[floor(x)])`` with
``x = p * (n - 1)``.

Spark's built-in ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a group holding a third of a very large table would be
finished by one task.  This operator runs a bracket-and-select plan instead,
with two scans of the input:

1. Per group: ``n``, ``min``, ``max`` and a quantile sketch
   (``percentile_approx``, whose rank error is at most ``n / accuracy``) read
   at ``p - 3/accuracy`` and ``p + 3/accuracy``.  Those values lie at least
   ``2 n / accuracy`` ranks below and above ``p n``, so for
   ``n >= 2 * accuracy`` they bracket ranks ``floor(x)`` and ``ceil(x)`` with
   at least three ranks to spare; smaller groups use ``[min, max]``.
2. Each row is mapped, per requested ``p``, to "below the bracket" or to its
   value if inside the bracket, and counted by (group, p, value) with map-side
   partial aggregation.  A bracket spans about ``6 n / accuracy`` ranks, so a
   group keeps at most that many distinct values plus one "below" row.
3. A running sum over those rows (one window partition per group and ``p``)
   gives every kept value its rank range, and the two target ranks are read
   off.

The per-group statistics are materialised once (checkpoint) and broadcast to
the second scan after a row-count check; the other per-group tables are small
aggregates that adaptive execution broadcasts once their size is known.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.operators.lookup import checked_broadcast
from ridegrid.session import ensure_checkpoint_dir

DEFAULT_ACCURACY = 10_000


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on ``keys`` where NULL matches NULL."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def exact_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per group: ``n`` (non-null values) and one column per probability.

    NULL group keys form their own group.  Returns ``*groups, n, *names``.
    """
    names = list(names) if names is not None else [f"p{int(round(p * 100))}" for p in probs]
    out = exact_percentiles_of(df, groups, [(value, p, name) for p, name in zip(probs, names)], accuracy)
    return out.drop("rows").withColumnRenamed(f"n_{value}", "n")


def exact_percentiles_of(
    df: DataFrame,
    groups: Sequence[str],
    specs: Sequence[tuple[str, float, str]],
    accuracy: int = DEFAULT_ACCURACY,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Percentiles of several columns per group in the same two scans.

    ``specs`` lists ``(value column, probability, output name)``.  Returns
    ``*groups``, ``rows`` (all rows of the group), ``n_<column>`` (non-null
    values of each column), the ``extra`` aggregates (name to aggregate
    expression over ``df``, computed in the first scan) and one column per
    spec; each column's NULLs are ignored for that column only.
    """
    groups = list(groups)
    specs = [(c, float(p), name) for c, p, name in specs]
    k = len(specs)
    columns = list(dict.fromkeys(c for c, _, _ in specs))
    margin = 3.0 / accuracy
    small_n = 2 * accuracy

    def v(c: str):
        return F.col(f"v_{columns.index(c)}")

    extra = dict(extra or {})
    valued = df.withColumns({f"v_{j}": F.col(c).cast("double") for j, c in enumerate(columns)})
    base = valued.select(*groups, *[f"v_{j}" for j in range(len(columns))])
    sketch_q = {c: [] for c in columns}
    for c, p, _ in specs:
        sketch_q[c] += [max(0.0, p - margin), min(1.0, p + margin)]
    aggs = []
    for j, c in enumerate(columns):
        aggs += [
            F.count(v(c)).alias(f"n_{j}"),
            F.min(v(c)).alias(f"min_{j}"),
            F.max(v(c)).alias(f"max_{j}"),
            F.percentile_approx(v(c), sketch_q[c], accuracy).alias(f"sk_{j}"),
        ]
    stats = valued.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"), *aggs, *[agg.alias(name) for name, agg in extra.items()]
    )
    brackets = []
    seen = {c: 0 for c in columns}
    for i, (c, p, _) in enumerate(specs):
        j = columns.index(c)
        slot = seen[c]
        seen[c] += 2
        small = F.col(f"n_{j}") < small_n
        brackets += [
            F.when(small, F.col(f"min_{j}")).otherwise(F.col(f"sk_{j}")[slot]).alias(f"lo_{i}"),
            F.when(small, F.col(f"max_{j}")).otherwise(F.col(f"sk_{j}")[slot + 1]).alias(f"hi_{i}"),
        ]
    stats = stats.select(*groups, "rows", *extra, *[F.col(f"n_{j}") for j in range(len(columns))], *brackets)
    # One row per group, read three times below: materialised once, lineage cut.
    ensure_checkpoint_dir(df.sparkSession)
    stats = stats.checkpoint(eager=True)

    joined = base.alias("t").join(checked_broadcast(stats).alias("s"), null_safe_on(base, stats, groups)).select(
        *[F.col(f"t.{g}").alias(g) for g in groups],
        *[F.col(f"t.v_{j}") for j in range(len(columns))],
        *[F.col(f"s.lo_{i}") for i in range(k)],
        *[F.col(f"s.hi_{i}") for i in range(k)],
    )
    # kind 0: a row below the bracket (value dropped); kind 1: a value inside it.
    entries = F.array(
        *[
            F.when(
                v(c) < F.col(f"lo_{i}"),
                F.struct(F.lit(i).alias("i"), F.lit(0).alias("kind"), F.lit(None).cast("double").alias("x")),
            ).when(
                v(c) <= F.col(f"hi_{i}"),
                F.struct(F.lit(i).alias("i"), F.lit(1).alias("kind"), v(c).alias("x")),
            )
            for i, (c, _, _) in enumerate(specs)
        ]
    )
    counted = (
        joined.select(*groups, F.explode(entries).alias("e"))
        .where(F.col("e").isNotNull())
        .select(*groups, "e.i", "e.kind", "e.x")
        .groupBy(*groups, "i", "kind", "x")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    keys_i = groups + ["i"]
    w = Window.partitionBy(*keys_i).orderBy("kind", "x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("upto", F.sum("copies").over(w)).where(F.col("kind") == 1)

    targets = stats.select(
        *groups,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("i"), F.lit(p).alias("p"), F.col(f"n_{columns.index(c)}").alias("n"))
                    for i, (c, p, _) in enumerate(specs)
                ]
            )
        ).alias("q"),
    ).select(*groups, "q.i", (F.col("q.p") * (F.col("q.n") - 1)).alias("pos"))
    targets = targets.withColumns({"r_lo": F.floor("pos"), "r_hi": F.ceil("pos"), "frac": F.col("pos") - F.floor("pos")})

    targets = checked_broadcast(targets)
    located = ranked.alias("r").join(targets.alias("g"), null_safe_on(ranked, targets, keys_i)).select(
        *[F.col(f"g.{g}").alias(g) for g in groups],
        F.col("g.i").alias("i"),
        "g.frac",
        "r.x",
        (F.col("r.upto") - F.col("r.copies")).alias("first_rank"),
        (F.col("r.upto") - 1).alias("last_rank"),
        "g.r_lo",
        "g.r_hi",
    )
    covers_lo = F.col("r_lo").between(F.col("first_rank"), F.col("last_rank"))
    covers_hi = F.col("r_hi").between(F.col("first_rank"), F.col("last_rank"))
    picked = located.groupBy(*keys_i).agg(
        F.max("frac").alias("frac"),
        F.max(F.when(covers_lo, F.col("x"))).alias("v_lo"),
        F.max(F.when(covers_hi, F.col("x"))).alias("v_hi"),
    ).withColumn("value", F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo")))
    values = picked.groupBy(*groups).agg(
        *[F.max(F.when(F.col("i") == i, F.col("value"))).alias(name) for i, (_, _, name) in enumerate(specs)]
    )
    counts = stats.select(*groups, "rows", *extra, *[F.col(f"n_{j}").alias(f"n_{c}") for j, c in enumerate(columns)])
    out = counts.alias("c").join(values.alias("x"), null_safe_on(counts, values, groups), "left")
    return out.select(
        *[F.col(f"c.{g}").alias(g) for g in groups],
        "c.rows",
        *[F.col(f"c.{name}") for name in extra],
        *[F.col(f"c.n_{c}") for c in columns],
        *[F.col(f"x.{name}") for _, _, name in specs],
    )
