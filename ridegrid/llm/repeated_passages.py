"""Remove every passage that occurs more than once in a corpus, to the byte.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere
else.  Each such string has an anchor: of the short strings inside it, the one
with the smallest hash.  Equal strings have equal anchors at equal places, so
only strings whose anchor occurs twice need a closer look.

Neighbouring strings with one anchor form a stretch, and neighbouring stretches
whose anchors occur twice form a run.  Runs that occur twice as a whole, as those
of copied documents do, are repeated throughout.  One run of each kind is looked
at by stretches in the same way.  Only where an anchor stands in different
stretches, around the ends of a shared passage, are the strings compared one by one.

Texts are read in place for each of these steps.  What a step needs from the
one before it is a bitmap of fixed size, which can only let too many through;
the groupings behind it decide.  Strings are compared by 64-bit hashes.
"""
from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ridegrid.llm.row_numbers import number_rows
from ridegrid.llm.text_bytes import SpanHashes, Texts, joined, mixed, slices
from ridegrid.session import run_folder
from ridegrid.sources.tables import read_table

LENGTH = 200
ANCHOR_BYTES = 128
BITMAP_BITS = 27
# For the fewer whole runs and documents.
SMALL_BITS = 24
# Texts are searched this many bytes at once, longer ones in overlapping pieces.
PIECE = 1 << 20
ROW = "_row_number_"
PLACE = np.uint64((1 << 24) - 1)


def _stretches(texts: Texts, hashes: SpanHashes, length: int) -> tuple[np.ndarray, ...]:
    """Text number, first and last start, anchor hash and whole hash of every stretch."""
    size, span = min(ANCHOR_BYTES, length), length - min(ANCHOR_BYTES, length) + 1
    found, owner = [], np.repeat(np.arange(texts.n), np.diff(texts.bounds))
    for begin in range(0, max(len(texts.data) - length + 1, 0), PIECE):
        end = min(begin + PIECE + length - 1, len(texts.data))
        anchors = hashes.every(begin, end, size)
        # The hash with its low bits replaced by the place: the least value is the first of the smallest.
        keys = np.full(-(-len(anchors) // span) * span, np.iinfo(np.uint64).max, np.uint64)
        keys[: len(anchors)] = (anchors & ~PLACE) | np.arange(len(anchors), dtype=np.uint64)
        blocks = keys.reshape(-1, span)
        upto = np.minimum.accumulate(blocks, axis=1).ravel()
        since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        n = end - begin - length + 1
        least = (np.minimum(since[:n], upto[span - 1 : span - 1 + n]) & PLACE).astype(np.int64)
        starts, doc = np.arange(begin, begin + n), owner[begin : begin + n]
        inside = starts + length <= texts.bounds[doc + 1]
        starts, least, doc = starts[inside], least[inside], doc[inside]
        if len(starts):
            new = np.flatnonzero((np.diff(least) != 0) | (np.diff(doc) != 0)) + 1
            first, last = np.concatenate([[0], new]), np.concatenate([new, [len(starts)]]) - 1
            whole = joined(hashes.of(starts[first], starts[last] + length), (least[first] + begin - starts[first]).astype(np.uint64))
            found.append((doc[first], starts[first], starts[last], anchors[least[first]], whole))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2


def _bits(hashes: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Word and bit of each hash, for each of its two places in a bitmap of 2^``size`` bits."""
    places = [h >> np.uint64(64 - size) for h in (hashes, mixed(hashes))]
    return [((at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63))) for at in places]


def _bitmap(hashes: DataFrame, size: int = BITMAP_BITS) -> Broadcast:
    """A bitmap of the single column of 64-bit hashes, for all tasks; its size does not depend on their number."""

    def mark(batches):
        words = np.zeros(1 << (size - 6), np.uint64)
        for batch in batches:
            for at, bits in _bits(np.asarray(batch.column(0)).view(np.uint64), size):
                np.bitwise_or.at(words, at, bits)
        used = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(words[used].view(np.int64))], names=["at", "bits"])

    marks = hashes.mapInArrow(mark, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(1 << (size - 6), np.uint64)
    words[marks["at"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(words)


def _hashes(rows: DataFrame, hashed: Callable[..., np.ndarray]) -> DataFrame:
    """One 64-bit hash of the columns of each row."""

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(hashed(*(np.asarray(c) for c in batch.columns)).view(np.int64))], names=["hash"])

    return rows.mapInArrow(run, "hash long")


def _in(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    one, two = _bits(hashes, len(words).bit_length() + 5)
    return ((words[one[0]] & one[1]) != 0) & ((words[two[0]] & two[1]) != 0)


def _emit(docs: DataFrame, length: int, pick: Callable, schema: str) -> DataFrame:
    """Rows that ``pick`` makes of the row numbers, texts and stretches of each slice of ``docs``."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for a, b in slices(batch.column(1), PIECE):
                texts = Texts(batch.column(1).slice(a, b - a))
                hashes = SpanHashes(texts.data)
                columns = pick(np.asarray(batch.column(0))[a:b], texts, hashes, _stretches(texts, hashes, length))
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names=names)

    return docs.mapInArrow(run, schema)


def _suspect_runs(docs: DataFrame, length: int, wanted: Broadcast) -> DataFrame:
    """Unbroken runs of stretches whose anchors are in the bitmap ``wanted``.

    ``run`` is the hash of all of a run, so that copies of a document are one row each
    and not one for every stretch; the arrays describe the stretches inside.
    """

    def run(batches):
        for batch in batches:
            rows = np.asarray(batch.column(0))
            for a, b in slices(batch.column(1), PIECE):
                texts = Texts(batch.column(1).slice(a, b - a))
                hashes = SpanHashes(texts.data)
                stretches = _stretches(texts, hashes, length)
                doc, first, last, anchor, whole = (x[_in(wanted.value, stretches[3])] for x in stretches)
                new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (first[1:] != last[:-1] + 1)])[: len(doc)])
                bounds = np.append(new, len(doc))
                begin, end = first[new], last[bounds[1:] - 1]
                hashed = joined(hashes.of(begin, end + length), (end - begin).astype(np.uint64))
                offset = texts.bounds[doc]
                lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x.view(np.int64))) for x in (first - offset, last - offset, anchor, whole)]
                narrow = [pa.array(x.view(np.int64)) for x in (rows[a:b][doc[new]], begin - offset[new], end - offset[new], hashed)]
                yield pa.RecordBatch.from_arrays([*narrow, *lists], names=["row", "first", "last", "run", "begin", "end", "anchor", "whole"])

    return docs.mapInArrow(run, "row long, first long, last long, run long, begin array<long>, end array<long>, anchor array<long>, whole array<long>")


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the session's shared folder: compressed columns take half the room of a checkpoint."""
    path = run_folder(rows.sparkSession, "repeats")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``row, first, last``: starts of repeated strings in the texts of ``docs`` (columns ``row``, a unique number, and ``text``)."""

    def anchors(rows, texts, hashes, stretches):
        values, counts = np.unique(stretches[3], return_counts=True)
        return values, counts

    twice = _emit(docs, length, anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    wanted = _bitmap(twice.select("anchor"))

    runs = _stored(_suspect_runs(docs, length, wanted))
    same = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first")).alias("one"))
    same = _stored(same.select("run", "n", "one.*"))
    copied = runs.select("run", "row", "first", "last").join(same.where("n > 1").select("run"), "run", "left_semi").select("row", "first", "last")
    # One of each kind of run is looked at closer; a copy let through as well changes nothing, since all of it is repeated.
    place = lambda row, first: joined(np.asarray(row).astype(np.uint64), np.asarray(first).astype(np.uint64))
    chosen = _bitmap(_hashes(same.select("row", "first"), place), SMALL_BITS)
    single_run = F.pandas_udf(lambda row, first: pd.Series(_in(chosen.value, place(row, first))), "boolean")
    found = runs.where(single_run("row", "first")).select("row", F.inline(F.arrays_zip("begin", "end", "anchor", "whole"))).withColumnsRenamed({"begin": "first", "end": "last"})

    # The hash of a stretch covers where its anchor stands, so equal hashes have equal anchors.
    kinds = _stored(found.groupBy("whole").agg(F.count(F.lit(1)).alias("n"), F.min("anchor").alias("anchor"), F.min(F.struct("row", "first")).alias("one")))
    copies = found.select("whole", "row", "first", "last").join(kinds.where("n > 1").select("whole"), "whole", "left_semi").select("row", "first", "last")

    shared = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n_kinds")).where("n_kinds > 1")
    # One stretch of each kind stands for its copies.
    asked = kinds.join(shared, "anchor", "left_semi").select("one.row", "one.first")

    open_places = _bitmap(_hashes(asked, place))

    def strings(rows, texts, hashes, stretches):
        doc, first, last = stretches[:3]
        chosen = _in(open_places.value, place(rows[doc], first - texts.bounds[doc]))
        doc, first, n = doc[chosen], first[chosen], (last - first + 1)[chosen]
        starts = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        doc = np.repeat(doc, n)
        return hashes.of(starts, starts + length), rows[doc], starts - texts.bounds[doc]

    single = _emit(docs, length, strings, "string long, row long, first long")
    single = single.withColumn("n", F.count(F.lit(1)).over(W.partitionBy("string"))).where("n > 1")
    return copied.union(copies).union(single.select("row", "first", F.col("first").alias("last")))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: every document without its repeated passages.

    ``kept`` holds the remaining bytes, which may cut through a character.  Null
    texts are empty; texts shorter than ``length`` stay whole.  A repeated row
    is a copy like any other.
    """
    numbered = number_rows(docs, ROW).select(
        F.col(ROW).alias("row"), F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")
    )
    spans = repeated_spans(numbered.select("row", "text"), length).groupBy("row").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))
    spans = _stored(spans)
    kind = docs.schema[doc_id].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            for a, b in slices(batch.column(1), PIECE):
                part = batch.slice(a, b - a)
                out = []
                for said, first, last in zip(part.column(1), part.column(2), part.column(3)):
                    data = np.frombuffer(said.as_py().encode(), np.uint8)
                    edges = np.zeros(len(data) + 1, np.int32)
                    if first.is_valid:
                        np.add.at(edges, first.values.to_numpy(), 1)
                        np.add.at(edges, last.values.to_numpy() + length, -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                    out.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
                columns = [pa.array(x, k) for x, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    # Only texts that may hold repeats are moved to their spans.
    hashed = lambda rows: mixed(np.asarray(rows).astype(np.uint64))
    marked = _bitmap(_hashes(spans.select("row"), hashed), SMALL_BITS)
    suspect = F.pandas_udf(lambda rows: pd.Series(_in(marked.value, hashed(rows))), "boolean")
    none = F.lit(None).cast("array<long>")
    clean = numbered.where(~suspect("row")).select("doc_id", "text", none.alias("first"), none.alias("last"))
    moved = numbered.where(suspect("row")).join(spans, "row", "left").select("doc_id", "text", "first", "last")
    return clean.union(moved).mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document in ``<root>/documents`` without repeated passages, as counts and a digest."""
    found = remove_repeats(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
