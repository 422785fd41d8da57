"""Store token ids in compressed byte planes and read them back.

Documents are tokenized in ascending order of their ids.  A chunk holds whole
documents; its token ids are cut into blocks of fixed size, each block is
transposed so that the first bytes of all ids stand together, then the second
bytes and so on, and every plane is compressed by itself with Zstandard.  High
bytes vary little and shrink to almost nothing.

A stored set is a Parquet folder with one row for each chunk.  Its narrow
columns are the chunk index (documents, their token counts, place in the order)
and can be read without the planes; Spark's writer makes the chunks appear all
or none, also if an executor is lost.
"""
from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ridegrid.llm.text_bytes import SPACE as SPACES
from ridegrid.llm.text_bytes import Texts, distinct_spans, join_ids, slices
from ridegrid.operators.lookup import checked_broadcast
from ridegrid.session import run_folder
from ridegrid.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
# Parts of words whose ids a Python worker remembers at most, twice over, and their greatest length.
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 40
# Bytes of text whose parts are looked up together.
ENCODED_BYTES = 8 << 20
# How a byte-level vocabulary writes a space.
SPACE = "Ġ"

CHUNK = "shard int, chunk int, n_ids long, doc_ids array<long>, n_tokens array<int>, blocks array<array<binary>>"


def _kinds() -> np.ndarray:
    """A number for each byte: letter, digit, punctuation, line end, space; zero for others, apostrophes among them."""
    kinds = np.zeros(256, np.uint8)
    kinds[0x21:0x7F] = 3
    kinds[[*b"0123456789"]] = 2
    # Bytes 0xC3 to 0xC8 begin accented Latin letters, and any letter may go on with the bytes from 0x80.
    kinds[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0xC0), *range(0xC3, 0xC9)]] = 1
    kinds[[0x27, 0x0A, 0x20]] = 0, 4, 5
    return kinds


KINDS = _kinds()


def word_parts(texts: Texts) -> np.ndarray:
    """Where the parts of all texts begin, and the end of the last.

    A byte-level tokenizer never joins what stands before a space with a
    following word, nor letters with digits, punctuation or line ends.  Words
    with other characters stay whole.  The spaces before a word but the last
    belong to the word in front of them.
    """
    data, size = texts.data, len(texts.data)
    after = [np.append(data[k:], np.full(min(k, size), 0x20, np.uint8)) for k in (1, 2, 3)]
    ends = texts.bounds[1:][texts.bounds[1:] > texts.bounds[:-1]] - 1
    after[0][ends] = 0x20
    # Spaces outside ASCII: U+0085, U+00A0, U+1680, U+2000 to U+205F in part, U+3000.
    wide = (after[0] == 0xC2) & np.isin(after[1], [0x85, 0xA0]) | (after[0] == 0xE1) & (after[1] == 0x9A) | (after[0] == 0xE3) & (after[1] == 0x80)
    wide |= (after[0] == 0xE2) & ((after[1] == 0x81) | (after[1] == 0x80) & ((after[2] < 0x90) | (after[2] >= 0xA8)))
    opens = (data == 0x20) & ~SPACES[after[0]] & ~wide
    kinds = KINDS[data]
    other = (kinds == 0) | (kinds == 5) & ~opens | (kinds == 4) & (after[0] == 0x0A)
    other[1:] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))  # the signs for times and divided by
    begins = opens.copy()
    begins[texts.bounds[:-1][texts.bounds[:-1] < size]] = True
    word = np.cumsum(begins, dtype=np.int32)
    whole = np.zeros(size + 1, bool)
    whole[word[other]] = True
    begins[1:] |= (kinds[1:] != kinds[:-1]) & (kinds[:-1] != 5) & ~whole[word[1:]]
    return np.append(np.flatnonzero(begins), size)


class WordEncoder:
    """The ids of whole texts by the ``tokenizers`` library, asking it once for each part of a word.

    Ids are packed as little-endian 32-bit integers.  Many words share their
    parts, and new parts are encoded together.
    """

    simple = re.compile(r"[^\W\d_]+|[0-9]+|[!-&(-/:-@\[-`{-~]+")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        before = self.tokenizer.pre_tokenizer
        if not isinstance(before, tokenizers.pre_tokenizers.ByteLevel) or not before.use_regex or self.tokenizer.normalizer:
            raise ValueError("only byte-level tokenizers that split words and do not change texts are supported")
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self.line_end = self.by_library("\n")[0]
        # Packed ids by part, with the space before it.
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def by_library(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, parts: list[bytes]) -> None:
        """Encode new parts: those after a space in one text, whose first tokens alone start with a space, others on lines of their own."""
        spaced, lines, rest = [], [], []
        for part in parts:
            if part[0] == 0x20 and part.count(b" ") == 1 and len(part) > 1:
                spaced.append(part)
            else:
                (lines if self.simple.fullmatch(part.decode()) else rest).append(part)
        for group, mark in ((spaced, b""), (lines, b"\n")):
            if group:
                ids = self.by_library((mark + mark.join(group)).decode())
                raw, cuts = ids.tobytes(), (4 * np.flatnonzero(ids == self.line_end if mark else self.opens[ids])).tolist()
                self.known.update(zip(group, [raw[a + 4 * len(mark) : b] for a, b in zip(cuts, [*cuts[1:], len(raw)])], strict=True))
        self.known.update((p, self.by_library(p.decode()).tobytes()) for p in rest)

    def encode(self, column: pa.Array) -> list[bytes]:
        """The ids of each text."""
        texts = Texts(column)
        begins = word_parts(texts)
        distinct, codes = distinct_spans(texts, begins)
        missing = [p for p in distinct if p not in self.known]
        new = [p for p in missing if p not in self.older]
        self.known.update((p, self.older[p]) for p in missing if p in self.older)
        self.learn(new)
        packed = list(map(self.known.__getitem__, distinct))
        for part in new:
            if len(part) > REMEMBERED_LENGTH:
                del self.known[part]
        if len(self.known) > REMEMBERED_WORDS:  # parts in use come back from the older ones
            self.known, self.older = {}, self.known

        ids, bounds = join_ids(packed, codes, begins, texts.bounds)
        raw, cuts = ids.tobytes(), (4 * bounds).tolist()
        result = [raw[a:b] for a, b in zip(cuts, cuts[1:])]
        for token in self.added:
            for i in np.flatnonzero(pc.match_substring(column, token).fill_null(False)).tolist():
                result[i] = self.by_library(column[i].as_py()).tobytes()
        return result


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(path)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of one block, lowest byte first."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    pack = zstandard.ZstdCompressor(level=1)
    return [pack.compress(np.ascontiguousarray(p)) for p in planes]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids of one block."""
    unpack = zstandard.ZstdDecompressor()
    return np.ascontiguousarray(np.stack([np.frombuffer(unpack.decompress(p), np.uint8) for p in planes], axis=1)).view("<u4").ravel()


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text") -> None:
    """Tokenize every whole text, append ``end_id`` to each, and store the ids under ``path``, a new folder.

    Null texts are empty and hold the end id alone.  Null ids come first; rows
    with equal ids are ordered by text.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    # A hash of the text lets one id with very many rows spread over several shards.
    ordered = ordered.withColumn("_hash", F.xxhash64("text")).repartitionByRange(4 * parts, "doc_id", "_hash").sortWithinPartitions("doc_id", "_hash")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, chunk = word_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        keys, parts, size, end = [], [], 0, end_id.to_bytes(4, "little")

        def packed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            blocks = [to_planes(ids[a : a + BLOCK_IDS]) for a in range(0, len(ids), BLOCK_IDS)]
            row = {"shard": shard, "chunk": chunk, "n_ids": len(ids), "doc_ids": keys, "n_tokens": [len(p) // 4 for p in parts], "blocks": blocks}
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.list_(pa.binary())))
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], names=list(row))

        for batch in batches:
            for a, b in slices(batch.column(1), ENCODED_BYTES):
                for key, ids in zip(batch.column(0).slice(a, b - a).to_pylist(), encoder.encode(batch.column(1).slice(a, b - a))):
                    keys.append(key)
                    parts.append(ids + end)
                    size += len(parts[-1]) // 4
                    if size >= CHUNK_IDS:
                        yield packed()
                        keys, parts, size, chunk = [], [], 0, chunk + 1
        if keys:
            yield packed()

    ordered.select("doc_id", "text").mapInArrow(run, CHUNK).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """``doc_id, start, ids`` of every stored document; ``start`` counts the ids of all documents before it.

    ``ids`` is an array of integers or, if ``packed``, their bytes (little-endian, 32 bits each).
    """
    stored = spark.read.schema(CHUNK).parquet(path)
    # One row for each shard reaches the driver.
    sizes = stored.groupBy("shard").agg(F.sum("n_ids").alias("n")).orderBy("shard").collect()
    totals = np.cumsum([0, *[r.n for r in sizes]]).tolist()
    begins = spark.createDataFrame([(r.shard, a) for r, a in zip(sizes, totals)], "shard int, begin long")
    before = F.coalesce(F.sum("n_ids").over(W.partitionBy("shard").orderBy("chunk").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    index = stored.select("shard", "chunk", "n_ids").withColumn("before", before).join(F.broadcast(begins), "shard")
    starts = index.select("shard", "chunk", (F.col("begin") + F.col("before")).alias("start"))
    placed = stored.join(checked_broadcast(starts), ["shard", "chunk"])

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                start, keys, counts, blocks = (batch.column(k)[row].as_py() for k in range(4))
                ids = np.concatenate([from_planes(b) for b in blocks])
                ends = np.cumsum([0, *counts])
                if packed:
                    raw = ids.tobytes()
                    lists = pa.array([raw[4 * a : 4 * b] for a, b in zip(ends, ends[1:])], pa.binary())
                else:
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(start + ends[:-1]), lists], names=["doc_id", "start", "ids"])

    return placed.select("start", "doc_ids", "n_tokens", "blocks").mapInArrow(run, f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Store the token ids of ``<root>/documents``, read them back, and return place, number and checksum for each document.

    The tokenizer lies in the folder ``TOKENIZER_DIR`` names.
    """
    path = run_folder(spark, "tokens")
    write_tokens(read_table(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    length = (F.octet_length("ids") / 4).cast("long")
    return read_tokens(spark, path, packed=True).select("doc_id", "start", length.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
