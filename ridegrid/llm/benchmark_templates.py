"""Find benchmark items inside documents, also with other numbers, names or units.

Texts become templates: numbers, units after a number and capitalised words
inside a sentence turn into typed placeholders, other words are lower-cased and
punctuation goes.  Windows of template words are hash-joined with those of the
benchmark.  Windows on one diagonal (same distance between the position in the
document and in the item) belong to one copy of the item; in a true copy each
original value was replaced by one new value throughout, which is checked.

A capitalised word that begins a sentence may be a name or not.  Windows with
such words are therefore hashed in two readings, and a copy must hold in one.
Windows with many placeholders say little each; a copy found by them must have
enough literal words in all.  Windows without any literal word keep their values.

Documents pass through a bitmap of the benchmark's window hashes first, so only
the few windows that can match are shuffled.
"""
from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.text_bytes import SpanHashes, Texts, joined, slices
from ridegrid.session import ensure_checkpoint_dir
from ridegrid.sources.tables import read_table

WINDOW = 8
# A window with more placeholders says little on its own.
MAX_SLOTS = 3
# Literal words that a copy must share if too few of its windows say much; items with fewer need all of theirs.
MIN_LITERALS = 5
# Shorter items cannot be told from ordinary text and are never reported.
MIN_ITEM_WORDS = 5
# Windows on one diagonal that make a finding; shorter items need all of theirs.
MIN_WINDOWS = 3
BITMAP_BITS = 24

UNITS = (
    "mm cm m km inch inches ft feet yard yards mile miles g kg mg lb lbs oz pound pounds gram grams ton tons "
    "ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days "
    "week weeks month months year years dollar dollars euro euros cent cents usd eur percent degrees kmh mph"
).split()

LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
DIGIT = np.zeros(256, bool)
DIGIT[0x30:0x3A] = True
# Ends of sentences and lines; a capital after one of them is no sign of a name.
STOP = np.zeros(256, bool)
STOP[list(b".!?:\n\"'-|#*$%&>")] = True
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))
# The two readings of words that begin a sentence, as bits.
PLAIN, NAMED = 1, 2


def _lower(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes with Latin capitals (A to Z, and C3 80 to C3 9E in UTF-8) in lower case, and where those were."""
    upper = (data >= 0x41) & (data <= 0x5A)
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] < 0x9F)
    return data + (upper * np.uint8(32)), upper


def _unit_hashes() -> np.ndarray:
    texts = Texts(pa.array(UNITS))
    return np.sort(SpanHashes(texts.data).of(texts.bounds[:-1], texts.bounds[1:]))


def _member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def template_words(texts: Texts) -> tuple[np.ndarray, ...]:
    """Start, end, text number, template hash, placeholder flag, own hash and "may be a name" flag of each word."""
    data = texts.data
    digit = DIGIT[data]
    inner = np.zeros(len(data), bool)  # the point or comma inside a number
    if len(data) > 2:
        inner[1:-1] = digit[:-2] & digit[2:] & ((data[1:-1] == 0x2E) | (data[1:-1] == 0x2C))
    starts, ends, doc = texts.runs(LETTER[data] | digit | inner)
    lower, upper = _lower(data)
    codes = SpanHashes(lower).of(starts, ends)
    number = digit[starts]
    unit = np.zeros(len(starts), bool)
    unit[1:] = number[:-1] & (doc[1:] == doc[:-1])
    unit[unit] = _member(codes[unit], _unit_hashes())
    stops = np.concatenate([[0], np.cumsum(STOP[data])])
    capitals = np.concatenate([[0], np.cumsum(upper)])
    first = starts + (data[starts] == 0xC3)
    capital = upper[first] & (capitals[ends] - capitals[starts] == 1)  # words all in capitals are no names
    name = np.zeros(len(starts), bool)
    name[1:] = capital[1:] & (doc[1:] == doc[:-1]) & (stops[starts[1:]] == stops[ends[:-1]])
    slot = number | unit | name
    own = codes.copy()
    codes[name], codes[unit], codes[number] = NAME, UNIT, NUMBER
    return starts, ends, doc, codes, slot, own, capital & ~slot


def _windows(column: pa.Array, sizes: list[int], wanted: np.ndarray | None) -> tuple[list[np.ndarray], list[list[list]]]:
    """Text number, position, hash, readings and "says much" flag of each window; then the values at its placeholders and the places of its other words.

    ``wanted`` is a bitmap of hashes.
    """
    texts = Texts(column)
    starts, ends, doc, codes, slot, own, maybe = template_words(texts)
    first = np.searchsorted(doc, np.arange(texts.n))
    unsure = np.concatenate([[0], np.cumsum(maybe)])
    found, values, literals = [], [], []
    for size in sizes:
        if len(doc) < size:
            continue
        whole = np.flatnonzero(doc[size - 1 :] == doc[: len(doc) - size + 1])
        open_ = unsure[whole + size] > unsure[whole]
        readings = (
            (whole, np.where(open_, PLAIN, PLAIN | NAMED), codes, slot),
            (whole[open_], np.full(open_.sum(), NAMED), np.where(maybe, NAME, codes), slot | maybe),
        )
        for at, reading, words, gaps in readings:
            n_gaps = np.concatenate([[0], np.cumsum(gaps)])
            n_gaps = n_gaps[at + size] - n_gaps[at]
            hashes = joined(np.full(len(at), size, np.uint64), *[words[at + k] for k in range(size)])
            bare = np.flatnonzero(n_gaps == size)
            hashes[bare] = joined(np.full(len(bare), size, np.uint64), *[own[at[bare] + k] for k in range(size)])
            if wanted is not None:
                kept = np.flatnonzero(wanted[(hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)])
                at, reading, hashes, n_gaps = at[kept], reading[kept], hashes[kept], n_gaps[kept]
            found.append((doc[at], at - first[doc[at]], hashes.view(np.int64), reading, n_gaps <= min(MAX_SLOTS, size - 3)))
            for i, begin in zip(at.tolist(), first[doc[at]].tolist()):
                values.append([bytes(texts.data[starts[j] : ends[j]]).decode("utf-8", "replace").lower() for j in range(i, i + size) if gaps[j]])
                literals.append([j - begin for j in range(i, i + size) if not gaps[j]])
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, t) for t in (int, int, int, int, bool)], [values, literals]


def _window_rows(docs: DataFrame, key: str, text: str, sizes: list[int], wanted=None) -> DataFrame:
    """``key, at, window, reading, strong, slots, literals`` of the windows of every text; null texts have none."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches):
        bits = None if wanted is None else np.unpackbits(wanted.value).astype(bool)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                (doc, *numbers), (values, literals) = _windows(batch.column(1).slice(a, b - a), sizes, bits)
                keys = batch.column(0).slice(a, b - a).take(pa.array(doc))
                yield pa.RecordBatch.from_arrays(
                    [keys, *map(pa.array, numbers), pa.array(values, pa.list_(pa.string())), pa.array(literals, pa.list_(pa.int64()))],
                    names=["key", "at", "window", "reading", "strong", "slots", "literals"],
                )

    narrow = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    return narrow.mapInArrow(run, f"key {kind}, at long, window long, reading long, strong boolean, slots array<string>, literals array<long>")


def _readings(bits: Column) -> Column:
    return F.explode(F.filter(F.array(F.lit(PLAIN), F.lit(NAMED)), lambda x: bits.bitwiseAND(x) != 0)).alias("reading")


def _evidence(prefix: str) -> list[Column]:
    """Numbers of windows, of those that say much, and of literal words."""
    return [
        F.count_distinct("at").alias(f"{prefix}_windows"),
        F.count_distinct(F.when(F.col("strong"), F.col("at"))).alias(f"{prefix}_strong"),
        F.size(F.array_distinct(F.flatten(F.collect_set("literals")))).alias(f"{prefix}_literals"),
    ]


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``doc_id, item_id, n_windows, first_word, n_copies`` of each benchmark item found in a document.

    ``n_windows`` counts the windows matched by the best copy, ``first_word`` is
    where it starts.  Items are read whole; those shorter than the window are
    looked for at their own length.  Null ids stay null and never merge with
    other rows' ids.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    items = benchmark.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").alias("item_text"))
    items = items.where("item_id IS NOT NULL AND item_text IS NOT NULL").distinct()

    def lengths(batches):
        for batch in batches:
            texts = Texts(batch.column(0))
            words = np.bincount(template_words(texts)[2], minlength=texts.n)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(words))], names=["n"])

    short = items.select("item_text").mapInArrow(lengths, "n long").where(f"n >= {MIN_ITEM_WORDS} AND n < {WINDOW}").distinct().collect()
    sizes = [WINDOW, *sorted(r.n for r in short)]
    asked = _window_rows(items, "item_id", "item_text", sizes).checkpoint()

    def mark(batches):
        seen = np.zeros(1 << BITMAP_BITS, bool)
        for batch in batches:
            seen[(np.asarray(batch.column(0)).view(np.uint64) >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)] = True
        at = np.flatnonzero(bits := np.packbits(seen))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bits[at].astype(np.int32))], names=["at", "bits"])

    marks = asked.select("window").mapInArrow(mark, "at long, bits int").groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    bitmap = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    bitmap[marks["at"]] = marks["bits"]

    total = asked.select(F.col("key").alias("item_id"), _readings(F.col("reading")), "at", "strong", "literals").groupBy("item_id", "reading").agg(*_evidence("all"))
    asked = asked.select(F.col("key").alias("item_id"), F.col("at").alias("item_at"), "window", F.col("reading").alias("item_reading"), F.col("slots").alias("item_slots"))
    seen = _window_rows(docs, doc_id, text, sizes, spark.sparkContext.broadcast(bitmap)).withColumnRenamed("key", "doc_id")
    pairs = F.arrays_zip(F.col("item_slots").alias("old"), F.col("slots").alias("new"))
    copies = (
        seen.join(asked, "window")
        .select("doc_id", "item_id", "at", (F.col("at") - F.col("item_at")).alias("diagonal"), _readings(F.col("reading").bitwiseAND(F.col("item_reading"))), "strong", "literals", pairs.alias("pairs"))
        .groupBy("doc_id", "item_id", "diagonal", "reading")
        .agg(*_evidence("n"), F.min("at").alias("first_word"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
    )
    consistent = F.size(F.array_distinct("pairs.old")) == F.size("pairs")
    telling = (F.col("n_strong") > 0) & (F.col("n_strong") >= F.least(F.lit(MIN_WINDOWS), "all_strong"))
    wordy = (F.col("n_windows") >= F.least(F.lit(MIN_WINDOWS), "all_windows")) & (F.col("n_literals") >= F.least(F.lit(MIN_LITERALS), "all_literals"))
    return (
        copies.where(consistent)
        .join(total, ["item_id", "reading"])
        .where(telling | wordy)
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_windows").alias("n_windows"), F.min_by("first_word", -F.col("n_windows")).alias("first_word"), F.count_distinct("diagonal").alias("n_copies"))
    )


def document_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Items of ``<root>/benchmark`` found in the documents of ``<root>/documents``."""
    return find_benchmark_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
