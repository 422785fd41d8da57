"""Show how text filters overlap, for every order in which they could run.

Which filters a document fails does not depend on the order, so the corpus is
read once and reduced to counts: how many documents of a part fail exactly this
set of filters.  The sets of filters already applied form a lattice; an order is a
path through it from no filter to all, and each step of an order is one edge.  An
edge's removals follow from the counts and serve every order that takes it.

The number of orders taking an edge is the number of paths reaching its start
times the number leaving its end.  Weighting removals by it gives each filter's
total over all orders (its Shapley value times the number of orders).
"""
from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridegrid.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"


def text_rules(text: Column) -> dict[str, Column]:
    """A: under 200 words.  B: under half of the words distinct.  C: over 2 percent capitals A-Z.  D: holds a symbol."""
    words = F.array_remove(F.split(text, SPACES), "")
    distinct, number = F.size(F.array_distinct(words)).cast("long"), F.size(words).cast("long")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    return {
        "A": number < 200,
        "B": 100 * distinct < 50 * number,
        "C": 100 * capitals > 2 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def lattice_edges(n: int) -> list[tuple[int, int, int]]:
    """``(applied, filter, orders)`` of every edge: the set already applied, the next filter (as bits), the orders taking it."""
    every = (1 << n) - 1
    reaching, leaving = [1] * (every + 1), [1] * (every + 1)
    for state in range(1, every + 1):
        reaching[state] = sum(reaching[state ^ 1 << i] for i in range(n) if state >> i & 1)
    for state in range(every - 1, -1, -1):
        leaving[state] = sum(leaving[state | 1 << i] for i in range(n) if not state >> i & 1)
    return [(s, 1 << i, reaching[s] * leaving[s | 1 << i]) for s in range(every) for i in range(n) if not s >> i & 1]


def _order_steps(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Every step of every order with the edge it takes."""
    rows = []
    for order in permutations(range(len(names))):
        applied = 0
        for step, i in enumerate(order, 1):
            rows.append(("".join(names[k] for k in order), step, applied, 1 << i))
            applied |= 1 << i
    return spark.createDataFrame(rows, "filter_order string, step int, applied int, filter int")


def failure_counts(
    docs: DataFrame,
    labels: DataFrame,
    rules: Callable[[Column], dict[str, Column]] = text_rules,
    doc_id: str = "doc_id",
    text: str = "text",
    part: str = "source",
) -> DataFrame:
    """``part, failed, docs, good_docs, toxic_docs``: how many documents fail exactly the filters set in ``failed``.

    Bit i stands for rule i, the bit after the last rule for a text that also stands
    under a smaller id anywhere in the table.  Null texts are empty texts, a null part
    is the empty string, a document without id is never a repeat, and rows that
    repeat an id count each.  A document is good or toxic if ``labels`` (``doc_id,
    quality, toxic``) says so in any row.
    """
    narrow = docs.select(
        F.col(f"`{doc_id}`").alias("id"),
        F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    )
    checks = list(rules(F.col("text")).values())
    bits = reduce(Column.__add__, [F.when(check, 1 << i).otherwise(0) for i, check in enumerate(checks)])
    # Copies within a task collapse here, so a text that fills a third of the table does not fill a task.
    rows = narrow.select("id", "part", F.unhex(F.md5("text")).alias("same"), bits.alias("failed")).groupBy("id", "part", "same", "failed").agg(F.count(F.lit(1)).alias("n"))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = rows.join(known, "id", "left").select("id", "part", "same", "failed", "n", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
    texts = rows.groupBy("same", "part", "failed", "good", "toxic").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("without_id"),
        F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("first"),
    )
    holds_first = F.col("first.id") == F.min("first.id").over(Window.partitionBy("same"))
    single = F.col("without_id") + F.when(holds_first, F.col("first.n")).otherwise(0)
    kinds = texts.withColumn("single", single).select(
        "part", "good", "toxic",
        F.explode(F.array(
            F.struct("failed", F.col("single").alias("docs")),
            F.struct((F.col("failed") + (1 << len(checks))).alias("failed"), (F.col("n") - F.col("single")).alias("docs")),
        )).alias("kind"),
    )
    return kinds.groupBy("part", "kind.failed").agg(
        F.sum("kind.docs").alias("docs"),
        F.sum(F.col("kind.docs") * F.col("good")).alias("good_docs"),
        F.sum(F.col("kind.docs") * F.col("toxic")).alias("toxic_docs"),
    )


def audit_orders(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """What every filter does at every step of every order, for each part of ``failure_counts``.

    ``kept`` and ``removed`` are the documents after and at the step, ``redundant``
    those that fail its filter but went earlier, ``unique_fails`` those that fail no
    other filter; ``shapley`` is the filter's removals summed over all orders.
    ``names`` are the letters of the filters in the order of their bits.
    """
    edges = F.array(*[F.struct(F.lit(a).alias("applied"), F.lit(i).alias("filter"), F.lit(o).alias("orders")) for a, i, o in lattice_edges(len(names))])
    spread = counts.select("*", F.explode(edges).alias("edge")).select("*", "edge.*")
    fails = F.col("failed").bitwiseAND(F.col("filter")) != 0
    arrives = F.col("failed").bitwiseAND(F.col("applied")) == 0
    total = lambda condition, value="docs": F.sum(F.when(condition, F.col(value)).otherwise(0))
    removals = spread.groupBy("part", "applied", "filter", "orders").agg(
        total(arrives & ~fails).alias("kept"),
        total(arrives & fails).alias("removed"),
        total(~arrives & fails).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(arrives & fails, "good_docs").alias("good_lost"),
        total(arrives & fails, "toxic_docs").alias("toxic_lost"),
    )
    over_orders = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter"))
    steps = _order_steps(counts.sparkSession, names)
    return removals.withColumn("shapley", over_orders).join(F.broadcast(steps), ["applied", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of the rules A to D and of repeated texts (E) over ``<root>/documents``, for each source."""
    counts = failure_counts(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return audit_orders(counts, "ABCDE")
