"""Group documents whose SimHash fingerprints differ in few bits.

Comparing only fingerprints that share an anchor point finds every close pair.
A 64-bit fingerprint is cut into two halves, so of up to three differing bits
one half holds at most one.  In each half the anchors are the words of a
covering code: the 23 low bits are covered by the perfect binary Golay code, no
point being more than 3 bits from its nearest code word, and the 9 high bits
stand for themselves.  Every fingerprint lives at its nearest anchor and visits
all anchors within that radius plus the bits that may differ, so of two close
fingerprints one visits the other's home.  With 2**21 anchors a half, an anchor
sees few fingerprints that are not close.

Documents with equal fingerprints are one point from the start, so a large
group of copies costs one row.
"""
from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.text_bytes import map_texts
from ridegrid.operators.graph import connected_components
from ridegrid.session import ensure_checkpoint_dir
from ridegrid.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

# Generator polynomial of the binary Golay code of length 23 and distance 7.
GOLAY = 0b110001110101
CODE_BITS, CHECK_BITS, RADIUS = 23, 11, 3


def _hashes(text: bytes, size: int) -> list[int]:
    """Hash of every run of ``size`` words of the text, or of all its words if it has fewer."""
    words = text.lower().split()
    whole = b" ".join(words)
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(whole, SEED)] if words else []
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-size]]).tolist()
    digest = xxhash.xxh64_intdigest
    return [digest(whole[a:b], SEED) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist())]


def _fingerprints(column: pa.Array, size: int) -> np.ndarray:
    """One fingerprint for each text: the majority of each bit over its shingle hashes; no words give zero."""
    found = [_hashes(t or b"", size) for t in column.cast(pa.binary()).to_pylist()]
    counts = np.array([len(x) for x in found])
    out = np.zeros(len(found), np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return out.view(np.int64)
    flat = np.concatenate([np.array(found[i], np.uint64) for i in filled])
    begins = np.concatenate([[0], np.cumsum(counts[filled])[:-1]])
    half = counts[filled].astype(np.uint64)
    low, one = np.uint64(0xFFFFFFFF), np.uint64(1)
    for k in range(32):  # bits k and k + 32 are counted at once, in the halves of one integer
        sums = np.add.reduceat((flat >> np.uint64(k)) & np.uint64(0x0000000100000001), begins)
        out[filled] |= ((sums & low) * np.uint64(2) > half).astype(np.uint64) << np.uint64(k)
        out[filled] |= ((sums >> np.uint64(32)) * np.uint64(2) > half).astype(np.uint64) << np.uint64(k + 32)
    return out.view(np.int64)


def simhash(docs: DataFrame, carry: list[str], text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``row`` (a struct of the ``carry`` columns) and the ``fingerprint`` of every document.

    The letters A to Z are lower-cased, others are left as they are.
    """
    return map_texts(docs, text, carry, lambda x: {"fingerprint": _fingerprints(x, shingle_words)}, "fingerprint long")


@cache
def _corrections() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each 12-bit half of a word, and the error (3 bits at most) behind each remainder."""

    def remainder(word: int) -> int:
        for k in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
            if word >> k & 1:
                word ^= GOLAY << (k - CHECK_BITS)
        return word

    halves = np.array([[remainder(x << s) if x << s < 1 << CODE_BITS else 0 for x in range(1 << 12)] for s in (0, 12)])
    errors = np.zeros(1 << CHECK_BITS, np.int64)
    for n in range(1, RADIUS + 1):
        for bits in combinations(range(CODE_BITS), n):
            word = sum(1 << b for b in bits)
            errors[remainder(word)] = word
    return halves, errors


def nearest_anchor(half: np.ndarray) -> np.ndarray:
    """The anchor closest to each 32-bit value."""
    halves, errors = _corrections()
    return half ^ errors[halves[0][half & 0xFFF] ^ halves[1][half >> 12 & 0x7FF]]


def _anchors(fingerprints: np.ndarray, flips: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors (numbered over both halves) within the radius plus ``flips`` bits, and the row of each."""
    masks = np.array([sum(1 << b for b in bits) for n in range(flips + 1) for bits in combinations(range(32), n)])
    at, rows = [], []
    for side in (0, 1):
        half = (fingerprints.view(np.uint64) >> np.uint64(32 * side)).astype(np.int64) & 0xFFFFFFFF
        near = np.sort(nearest_anchor(half[:, None] ^ masks[None, :]), axis=1)
        new = np.ones(near.shape, bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        at.append(near[new] | side << 32)
        rows.append(np.nonzero(new)[0])
    return np.concatenate(at), np.concatenate(rows)


def close_pairs(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of distinct 64-bit ``fingerprint`` values that differ in at most ``max_bits`` bits.

    A pair can appear twice, once for each half.  All pairs are found for any
    ``max_bits``; the number of anchors visited grows with it, so values above
    5 are refused.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must lie between 0 and 5")

    def place(flips: int):
        def run(batches):
            for batch in batches:
                values = np.asarray(batch.column(0))
                for a in range(0, len(values), 4096):
                    at, rows = _anchors(part := values[a : a + 4096], flips)
                    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(part[rows])], names=["anchor", "fingerprint"])

        return points.select("fingerprint").mapInArrow(run, "anchor long, fingerprint long")

    home, visits = place(0).alias("home"), place(max_bits // 2).alias("visit")
    near = (
        (F.col("home.anchor") == F.col("visit.anchor"))
        & (F.col("home.fingerprint") < F.col("visit.fingerprint"))
        & (F.bit_count(F.col("home.fingerprint").bitwiseXOR(F.col("visit.fingerprint"))) <= max_bits)
    )
    return home.join(visits, near).select(F.col("home.fingerprint").alias("a"), F.col("visit.fingerprint").alias("b"))


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id that can be reached over links.
    Null and empty texts have fingerprint zero.  Rows with a null id get the
    component of their fingerprint, null if no member has an id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = simhash(docs, [doc_id], text, shingle_words).select(F.col(f"row.`{doc_id}`").alias("doc_id"), "fingerprint").checkpoint()
    points = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = connected_components(close_pairs(points, max_bits))
    joined = points.join(linked, points.fingerprint == linked.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = joined.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document in ``<root>/documents``, the fingerprint as 16 hex digits."""
    found = near_duplicate_groups(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
