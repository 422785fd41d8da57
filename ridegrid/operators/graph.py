"""Iterative graph algorithms on edge DataFrames.

Each iteration is a join of the edge list with the current node values and an
aggregation by node, so the work is spread over the cluster like any other
join.  Every few iterations the node values are checkpointed
(``DataFrame.checkpoint``, written under the session's checkpoint folder),
which cuts the growing lineage and lets a lost executor recompute from the last
checkpoint instead of from the first iteration.  Convergence is tested with one
small aggregate per round; only that number reaches the driver.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.session import ensure_checkpoint_dir


# Node tables up to this many rows are broadcast to the edge-list tasks; the
# node count is computed exactly before the iterations start.
BROADCAST_NODES = 2_000_000


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_NODES else df


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 300,
    checkpoint_every: int = 4,
) -> DataFrame:
    """PageRank of a weighted directed graph ``(src, dst, weight)``.

    Nodes are all ``src`` and ``dst`` values.  A node without out-edges spreads
    its score evenly over all nodes, so scores sum to 1:

        s(v) = (1 - d) / N + d * (sum_u s(u) w(u, v) / W(u) + dangling / N)

    With uniform teleport and dangling distributions, ``s`` is the normalised
    solution ``x / sum(x)`` of ``x = (1 - d) / N + d * P^T x`` where ``P`` has
    only the real edges (Langville and Meyer, 2006).  Iterating that linear
    system needs no global sum per round; the sum is taken once at the end.
    The iteration contracts by ``d`` per round, so stopping when the largest
    relative change is below ``tol`` leaves an error below ``tol * d / (1 - d)``.
    Raises if ``max_iter`` rounds are not enough.
    Returns ``(node, score)``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    norm = _checkpoint(
        edges.join(out_w, "src").select("src", "dst", (F.lit(damping) * F.col("weight") / F.col("out_weight")).alias("p"))
    )
    nodes = _checkpoint(
        edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    base = (1.0 - damping) / n
    ranks = nodes.select("node", F.lit(1.0 / n).alias("x"))
    for it in range(1, max_iter + 1):
        contrib = (
            norm.join(_small(ranks.select(F.col("node").alias("src"), "x"), n), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("x") * F.col("p")).alias("c"))
        )
        new = ranks.select("node", F.col("x").alias("old")).join(_small(contrib, n), "node", "left").select(
            "node", "old", (F.lit(base) + F.coalesce(F.col("c"), F.lit(0.0))).alias("x")
        )
        if it % checkpoint_every == 0 or it == max_iter:
            new = _checkpoint(new)
            change = new.agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x"))).first()[0]
            ranks = new.drop("old")
            if change is not None and change < tol:
                break
        else:
            ranks = new.drop("old")
    else:
        raise RuntimeError(f"PageRank did not reach the tolerance {tol} in {max_iter} rounds")
    ranks = _checkpoint(ranks)
    total = ranks.agg(F.sum("x")).first()[0]
    return ranks.select("node", (F.col("x") / F.lit(total)).alias("score"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph ``(a, b)``: ``(node, component)``, the smallest node id of each.

    Alternates the large-star and small-star steps of Kiveris et al. (2014):
    every node passes its smallest neighbour on to its larger, then to its
    smaller neighbours.  Links only ever move to smaller nodes, so the rounds
    end by themselves, with every node linked to the smallest of its component;
    long chains take few rounds.  Rows with a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    given = _checkpoint(
        edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )
    links = given.where("hi != lo")
    before = None
    while True:
        both = links.union(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least(F.col("hi"), F.min("lo")).alias("least"))
        large = both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(least, "hi").where("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        links = _checkpoint(small.union(least.select("hi", F.col("least").alias("lo"))).distinct())
        now = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if now == before:
            break
        before = now
    alone = given.select(F.explode(F.array("hi", "lo")).alias("node")).distinct()
    return alone.join(links.withColumnRenamed("hi", "node"), "node", "left").select(
        "node", F.coalesce("lo", "node").alias("component")
    )


def partner_communities(edges: DataFrame) -> DataFrame:
    """Communities of a weighted undirected graph ``(a, b, weight)``: ``(node, community)``.

    Every node is linked to its strongest partner: the neighbour whose shared
    weight exceeds by most what the sizes of the two nodes alone would give
    (``w(a, b) - W(a) W(b) / 2m``, as in modularity; ties to the smaller node).
    Nodes linked in this way form a community, labelled with its smallest node.
    A large hub therefore attracts only the nodes that exchange more with it than
    its size explains.  A node above expectation with nobody stays alone.
    """
    both = edges.where("a != b").select(F.col("a").alias("u"), F.col("b").alias("v"), "weight")
    both = both.union(both.select(F.col("v").alias("u"), F.col("u").alias("v"), "weight"))
    ensure_checkpoint_dir(edges.sparkSession)
    both = _checkpoint(both.groupBy("u", "v").agg(F.sum("weight").alias("weight")))
    sizes = both.groupBy(F.col("u").alias("node")).agg(F.sum("weight").alias("size"))
    total = both.agg(F.sum("weight")).first()[0] or 1
    excess = (
        both.join(sizes.select(F.col("node").alias("u"), F.col("size").alias("size_u")), "u")
        .join(sizes.select(F.col("node").alias("v"), F.col("size").alias("size_v")), "v")
        .withColumn("excess", F.col("weight") - F.col("size_u").cast("double") * F.col("size_v") / F.lit(total))
    )
    best = excess.groupBy("u").agg(F.min(F.struct((-F.col("excess")).alias("order"), "v")).alias("best"))
    partner = F.when(F.col("best.order") < 0, F.col("best.v")).otherwise(F.col("u"))
    return connected_components(best.select(F.col("u").alias("a"), partner.alias("b"))).withColumnRenamed("component", "community")
