"""SentencePiece encoding as joins and a fold, and decoding.

Every word spans a lattice: its substrings of bounded length are joined with
the table of pieces, the matching edges are grouped by word, and one fold over
the edges picks the path.  The scores of a byte-pair model are merge ranks.  The
path with the best total, which Viterbi's fold would find, is not what such a
model means; instead the fold takes the edges by rank and accepts one if it
covers exactly two symbols of the path so far.  That is the order in which the
merges happen, so the ids equal those of the sentencepiece library.

Common words are segmented once and handed to all tasks; their number is
bounded.  Documents that are read together form a bunch of bounded size.  A bunch
is shuffled once, as one compressed table and a list of its other words.  Their
lattices are built and folded where the bunch arrives, so neither words nor edges
are shuffled again.
"""
from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from ridegrid.llm.text_bytes import Texts, byte_strings, distinct_spans, join_ids, slices
from ridegrid.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# The common words are counted on about this many bytes of text; at most so
# many of them are handed to every task.  Both only save time: a word gets the
# same ids wherever it is segmented.
SAMPLE_BYTES = 40_000_000
COMMON_WORDS = 200_000
BUNCH_BYTES = 3_000_000
DECODED_ROWS = 1_000
# The fold keeps the borders of a word's symbols as the bits of one number.
# The sentencepiece library segments longer words (texts without spaces).
LONGEST_WORD = 60
# Symbols are ASCII characters but letters, U+0080 to U+00BF and U+2000 to U+207F.
SYMBOLS = r"\x00-\x1F!-@\[-`{-\u00BF\u2000-\u207F"
SIMPLE_WORD = rf" *(?:[^ {SYMBOLS}]+|[{SYMBOLS}]+)| +"
SYMBOL_BYTES = np.isin(np.arange(256), [*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80), 0xC2])


@dataclass(frozen=True)
class Pieces:
    """What encoding and decoding need of a model file; ``ids`` has the ordinary pieces, spaces written as such, by rank."""

    ids: dict[str, int]
    first_byte: int
    simple: bool

    def split(self, column: pa.Array) -> tuple[Texts, np.ndarray]:
        """The texts, each after the space that the model puts before it, and where their words begin; empty texts have none.

        A word is a run of other characters with the spaces before it.  If no
        piece mixes letters with symbols or digits, words also end where those
        meet: no merge crosses such a border, and far fewer words are distinct.
        """
        said = pc.replace_substring(column.cast(pa.large_string()).fill_null(""), SPACE, " ")
        space, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        texts = Texts(pc.if_else(pc.equal(said, none), none, pc.binary_join_element_wise(space, said, none)))
        data, size = texts.data, len(texts.data)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        first = data[at]
        space, symbol = first == 0x20, SYMBOL_BYTES[first]
        symbol |= (first == 0xE2) & (data[np.minimum(at + 1, size - 1)] <= 0x81) if size else False
        begins = np.ones(len(at), bool)
        begins[1:] = ~space[:-1] & (space[1:] | (self.simple & (symbol[1:] != symbol[:-1])))
        starts = texts.bounds[:-1][texts.bounds[:-1] < size]
        begins[np.searchsorted(at, starts)] = True
        return texts, np.append(at[begins], size)


@cache
def load_pieces(path: str) -> Pieces:
    """Read a byte-pair model file; it must have byte pieces, put a space before texts and not normalise them otherwise."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError("only models without text normalisation are supported")
    if model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback:
        raise ValueError("only byte-pair models with byte pieces are supported")
    kind = model.SentencePiece
    ordinary = sorted((-p.score, i) for i, p in enumerate(model.pieces) if p.type == kind.NORMAL)
    ids = {model.pieces[i].piece.replace(SPACE, " "): i for _, i in ordinary}
    whole = re.compile(SIMPLE_WORD)
    return Pieces(ids, [p.type for p in model.pieces].index(kind.BYTE), all(map(whole.fullmatch, ids)))


def lattice_edges(bunches: DataFrame, pieces: Pieces) -> DataFrame:
    """The edges of all words in the lists ``words``, each a row with its ``bunch``; one more row for each bunch keeps its ``documents``.

    An edge is one number: the word's place in its list, the piece's rank, start
    and end.  So edges sort by word, then by rank, then from the left.  Nothing
    is shuffled.
    """
    longest = max(map(len, pieces.ids))
    merges = [(rank, piece) for rank, piece in enumerate(pieces.ids) if len(piece) > 1]
    table = bunches.sparkSession.createDataFrame(merges, "rank long, piece string")
    # The documents stand beside an empty word, whose only span matches no piece.
    entries = bunches.selectExpr("bunch", """inline(concat(
        array(struct(-1 AS place, '' AS word, documents)),
        transform(words, (word, place) -> struct(place, word, CAST(NULL AS binary) AS documents))))""")
    starts = entries.selectExpr("*", "explode(sequence(0, greatest(length(word) - 2, 0))) AS start")
    spans = starts.selectExpr("*", f"explode(sequence(start + 2, greatest(start + 2, least(start + {longest}, length(word))))) AS end")
    matched = spans.withColumn("piece", F.expr("substr(word, start + 1, end - start)")).join(F.broadcast(table), "piece", "left")
    edge = "shiftleft(bigint(place), 32) + shiftleft(rank, 12) + start * 64 + end AS edge"
    return matched.where("rank IS NOT NULL OR place < 0").selectExpr("bunch", "documents", edge)


def fold_edges(edges: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where words of so many characters are cut: bit i is set if a piece starts at character i, or the word ends there.

    An edge is accepted if it joins exactly two symbols of the path so far.  All
    words take their first edge at once, then their second, and so on.
    """
    edges = np.sort(edges)
    word, start, end = edges >> 32, edges >> 6 & 63, edges & 63
    inside = (1 << end) - (2 << start)
    cuts = (2 << sizes) - 1
    _, first, count = np.unique(word, return_index=True, return_counts=True)
    for step in range(count.max(initial=0)):
        at = first[count > step] + step
        path = cuts[word[at]]
        border = path & inside[at]
        joins = (path >> start[at] & path >> end[at] & 1).astype(bool) & (border != 0) & (border & (border - 1) == 0)
        cuts[word[at[joins]]] ^= border[joins]
    return cuts


def piece_ids(word: str, cuts: int, pieces: Pieces) -> bytes:
    """The ids of a word cut into pieces , as packed integers; a character without a piece becomes its bytes."""
    ids, start = array("i"), 0
    for end in range(1, len(word) + 1):
        if cuts >> end & 1:
            known = pieces.ids.get(word[start:end])
            if known is None:
                ids.extend(pieces.first_byte + b for b in word[start:end].encode())
            else:
                ids.append(known)
            start = end
    return ids.tobytes()


def segment_words(words: list[bytes], edges: pa.ChunkedArray, pieces: Pieces) -> dict[bytes, bytes]:
    """The packed ids of each word, given the edges of all."""
    said = list(map(bytes.decode, words))
    cuts = fold_edges(edges.drop_null().to_numpy(), np.fromiter(map(len, said), np.int64, len(said)))
    return {w: piece_ids(s, c, pieces) for w, s, c in zip(words, said, cuts.tolist())}


def _library_ids(library: sentencepiece.SentencePieceProcessor, word: str) -> list[int]:
    """Ids of one word by the library, which puts a space before every text."""
    if word.startswith(" "):
        return library.encode(word[1:]) if len(word) > 1 else [library.piece_to_id(SPACE)]
    return library.encode("\n" + word)[len(library.encode("\n")) :]


@dataclass(frozen=True)
class CommonWords:
    """Words and their packed ids as two Arrow columns, a fraction of a dictionary's size."""

    words: pa.Array
    ids: pa.Array

    def among(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The packed ids of those words that are common."""
        at = pc.index_in(pa.array(words, pa.binary()), self.words).drop_null()
        return dict(zip(byte_strings(self.words.take(at)), byte_strings(self.ids.take(at))))


class WordIds(dict):
    """Packed ids by word; the sentencepiece library gives those of other words."""

    def __init__(self, known: dict[bytes, bytes], model_path: str):
        super().__init__(known)
        self.model_path = model_path

    @cached_property
    def library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_file=self.model_path)

    def __missing__(self, word: bytes) -> bytes:
        self[word] = ids = array("i", _library_ids(self.library, word.decode())).tobytes()
        return ids


def _common_words(texts: DataFrame, total: int, pieces: Pieces) -> DataFrame:
    """The most frequent words of a sample of bounded size."""

    def count_words(batches):
        for batch in batches:
            for a, b in slices(batch.column(0), BUNCH_BYTES):
                words, codes = distinct_spans(*pieces.split(batch.column(0).slice(a, b - a)))
                kept = [(w.decode(), n) for w, n in zip(words, np.bincount(codes, minlength=len(words)).tolist()) if len(w) <= LONGEST_WORD]
                yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], names=["word", "n"])

    sample = texts.select("text").sample(min(1.0, SAMPLE_BYTES / max(total, 1)), seed=7)
    counts = sample.mapInArrow(count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    return counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).select("word")


def encode_documents(docs: DataFrame, model_path: str, carry: list[str], text: str = "text") -> DataFrame:
    """``row`` (a struct of the ``carry`` columns) and ``ids``, the piece ids of every whole text.

    Null and empty texts have no ids.  The ids equal those of the sentencepiece
    library for the same model file.  ``docs`` is read several times.
    """
    pieces = load_pieces(model_path)
    spark = docs.sparkSession
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.col(f"`{text}`").cast("string").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + total // BUNCH_BYTES)

    common = [r.word.encode() for r in _common_words(texts, total, pieces).collect()]
    listed = spark.createDataFrame([(0, None, [w.decode() for w in common])], "bunch long, documents binary, words array<string>")
    found = segment_words(common, lattice_edges(listed, pieces).select("edge").toArrow()["edge"], pieces)
    held = spark.sparkContext.broadcast(CommonWords(pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.binary())))
    del found

    def other_words(distinct: list[bytes], common: dict[bytes, bytes]) -> list[bytes]:
        return [w for w in distinct if w not in common and len(w.decode()) <= LONGEST_WORD]

    def pack(batches):
        """Documents that are read together, a number for them, and their words that are not common."""
        numbers = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for a, b in slices(batch.column("text"), BUNCH_BYTES):
                rows = batch.slice(a, b - a)
                distinct, _ = distinct_spans(*pieces.split(rows.column("text")))
                words = [w.decode() for w in other_words(distinct, held.value.among(distinct))]
                packed = pa.BufferOutputStream()
                with pa.ipc.new_stream(packed, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(rows)
                columns = [pa.array([next(numbers)], pa.int64()), pa.array([packed.getvalue().to_pybytes()], pa.binary()), pa.array([words], pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, names=["bunch", "documents", "words"])

    result = T.StructType([T.StructField("row", texts.schema["row"].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def assemble(bunch: pa.Table) -> pa.Table:
        documents = pa.ipc.open_stream(bunch["documents"].drop_null()[0].as_buffer()).read_all()
        spoken, begins = pieces.split(documents["text"].combine_chunks())
        distinct, codes = distinct_spans(spoken, begins)
        common = held.value.among(distinct)
        known = WordIds(common | segment_words(other_words(distinct, common), bunch["edge"], pieces), model_path)
        ids, bounds = join_ids([known[w] for w in distinct], codes, begins, spoken.bounds)
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32)))
        return pa.table({"row": documents["row"], "ids": lists})

    packed = texts.mapInArrow(pack, "bunch long, documents binary, words array<string>").repartition(parts, "bunch")
    return lattice_edges(packed, pieces).groupBy("bunch").applyInArrow(assemble, result)


def decode_ids(encoded: DataFrame, model_path: str, carry: list[str], ids: str = "ids") -> DataFrame:
    """``row`` (a struct of the ``carry`` columns) and ``text``, the text behind piece ids; null ids give an empty text."""
    pieces = load_pieces(model_path)
    plain = defaultdict(bytes, {i: p.encode() for p, i in pieces.ids.items()} | {pieces.first_byte + b: bytes([b]) for b in range(256)})
    held, inside = F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), ids in carry
    narrow = encoded.select(held) if inside else encoded.select(held, F.col(f"`{ids}`").alias("ids"))
    result = T.StructType([narrow.schema["row"], T.StructField("text", T.StringType())])

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), DECODED_ROWS):
                rows = batch.column(0).slice(at, DECODED_ROWS)
                found = (rows.field(ids) if inside else batch.column(1).slice(at, DECODED_ROWS)).fill_null([])
                numbers, bounds = found.values.to_numpy(zero_copy_only=False), found.offsets.to_pylist()
                texts = [b"".join(map(plain.__getitem__, numbers[a:b].tolist())).decode("utf-8", "replace").removeprefix(" ") for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([rows, pa.array(texts, pa.string())], names=["row", "text"])

    return narrow.mapInArrow(run, result)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document in ``<root>/documents`` and the digest of the text decoded from them.

    The model is in the folder ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded = encode_documents(read_table(spark, root, "documents"), path, ["doc_id"]).select("row.doc_id", "ids")
    decoded = decode_ids(encoded, path, ["doc_id", "ids"], "ids")
    return decoded.select("row.doc_id", F.size("row.ids").cast("long").alias("n_pieces"), "row.ids", F.sha2("text", 256).alias("text_sha256"))
