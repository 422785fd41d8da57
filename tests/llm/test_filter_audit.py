"""The filter audit against running every order of the filters one by one."""
from __future__ import annotations

import re
from itertools import permutations

from ridegrid.llm.filter_audit import audit_orders, failure_counts, lattice_edges

# Made-up rows: a null and an empty text, a null source and id, repeated rows and ids, copies across sources.
WORDS = " ".join(f"w{i}" for i in range(210))
DOCS = [
    (1, WORDS, "a"), (2, WORDS, "a"), (3, WORDS, "b"), (3, WORDS, "b"), (4, WORDS + " $", "a"), (5, None, "a"), (6, "", None),
    (7, "ABC DEF", "b"), (None, WORDS, "b"), (None, "same same same", "b"), (8, "same same same", ""), (8, "other", "a"),
    (9, "x " * 250, "a"), (10, "x " * 250, "b"), (11, "\x0b\t X#", "a"), (1, WORDS, "a"), (0, "é É É", "a"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (2, 0, 0), (3, None, 1), (7, 1, None), (None, 1, 1), (99, 1, 1), (10, 1, 1)]


def _failures(docs):
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and first[text] < i,
        }
        yield i, part or "", {name for name, fails in failed.items() if fails}


def test_every_order_step_by_step(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, source string").selectExpr("*", "1 AS id", "2 AS part", "3 AS failed", "4 AS same")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_orders(failure_counts(docs, labels), "ABCDE").collect()}
    rows = list(_failures(DOCS))
    good, toxic = {i for i, q, _ in LABELS if q == 1} - {None}, {i for i, _, t in LABELS if t == 1} - {None}
    expected, removals = {}, {}
    for part in {row[1] for row in rows}:
        own = [row for row in rows if row[1] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[2]], [r for r in left if name not in r[2]]
                removals[part, name] = removals.get((part, name), 0) + len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in r[2] for r in own) - len(gone), sum(r[2] == {name} for r in own),
                    sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone),
                )
    assert got == {key: value + (removals[key[0], key[1][key[2] - 1]],) for key, value in expected.items()}


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_orders(failure_counts(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")), "ABCDE").collect() == []


def test_orders_through_each_edge():
    for n, orders in ((1, 1), (3, 6), (5, 120)):
        edges = lattice_edges(n)
        assert len(edges) == n << (n - 1)
        # Every order takes one edge out of the empty set, and n edges in all.
        assert sum(o for applied, _, o in edges if applied == 0) == orders and sum(o for *_, o in edges) == n * orders
