"""Score texts for toxicity with a small convolutional network over words.

A word is a run of letters and digits, in lower case.  Its vector is the mean of
the vectors of its hashed beginnings, so inflected forms of one stem are alike.
Filters over one, two and three neighbouring words give activations; each filter
keeps its ``TOP`` largest maxima over blocks of words (one stray word is weaker
evidence than several), and a linear layer turns those into one number.

The network learns from every labelled text, whole.  Word counts over all of them give the
vectors to start from.  Then, in each of a few rounds, every task trains its own copy on its
share of the texts, and the changes of all copies are averaged.  All labelled texts are scored
once more to give every language its own threshold, and scores are shifted so that this
threshold is ``DECISION`` everywhere.  The language is told from the words of a
text, never from a column, so a score depends on the text alone.
"""
from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.deploy import ship_package
from ridegrid.llm.text_bytes import Texts, map_texts, mixed, slices
from ridegrid.operators.lookup import checked_broadcast
from ridegrid.sources.tables import read_table

# Labelled texts that one task learns from, about, and the bytes of them it holds at once.
SHARE = 6_000
HELD_BYTES = 8 << 20
# Times that the copies of the network are averaged.
ROUNDS = 2
# A score from here on means toxic.
DECISION = 0.7

BUCKETS = 1 << 16
BEGINNINGS = (3, 4, 5, 6, 12)
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
BLOCK = 16
TOP = 3
# Updates at least; few texts are gone through repeatedly.
STEPS = 300
BATCH = 128
RATE = 0.05
# Word vectors start from counts and change more slowly than the rest.
VECTOR_RATE = 0.02
STRONGEST = 6.0
# Toxic and clean texts of a language needed for a threshold of its own.
ENOUGH = 5

LETTER = np.zeros(256, bool)
LETTER[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True
PRIME = np.uint64(0x100000001B3)

CHANNELS = FILTERS * len(WIDTHS)
# Filter weights as columns: one for each filter and each word it spans.
COLUMNS = FILTERS * sum(WIDTHS)
COLUMN = np.zeros((CHANNELS, max(WIDTHS)), np.int64)
SPANS = np.zeros((CHANNELS, max(WIDTHS)), bool)
_at = 0
for _i, _width in enumerate(WIDTHS):
    for _offset in range(_width):
        _channels = np.arange(_i * FILTERS, (_i + 1) * FILTERS)
        COLUMN[_channels, _offset], SPANS[_channels, _offset] = _at + np.arange(FILTERS), True
        _at += FILTERS
PAD = max(WIDTHS) - 1
# The weights that training changes, and the pieces in which their changes are averaged.
LEARNED = ("vectors", "filters", "bias", "output", "base")
PIECES = 64


@dataclass(frozen=True)
class Words:
    """Texts as numbers of their distinct words; number 0 stands for no word and follows each text."""

    buckets: np.ndarray
    sequence: np.ndarray
    bounds: np.ndarray


@dataclass
class ToxicityModel:
    """The network, the word profile of each language and the threshold of each language."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    base: np.ndarray
    profiles: np.ndarray
    thresholds: np.ndarray
    steepness: float = 1.0


def split_words(column: pa.Array) -> Words:
    """The words of lower-case texts."""
    texts = Texts(column)
    starts, ends, doc = texts.runs(LETTER[texts.data])
    key, taken = np.full(len(starts), 0xCBF29CE484222325, np.uint64), []
    for step in range(max(BEGINNINGS)):
        inside = starts + step < ends
        byte = texts.data[np.minimum(starts + step, len(texts.data) - 1)].astype(np.uint64)
        key = np.where(inside, (key ^ byte) * PRIME, key)
        if step + 1 in BEGINNINGS:
            taken.append(key)
    _, first, number = np.unique(key, return_index=True, return_inverse=True)
    hashed = [mixed(k[first] + np.uint64(i)) >> np.uint64(48) for i, k in enumerate(taken)]
    buckets = np.vstack([np.zeros((1, len(BEGINNINGS)), np.int64), np.stack(hashed, 1).astype(np.int64)])
    bounds = np.searchsorted(doc, np.arange(texts.n + 1)) + PAD * np.arange(texts.n + 1)
    sequence = np.zeros(bounds[-1] + PAD, np.int64)
    sequence[np.arange(len(doc)) + PAD * doc] = number + 1
    return Words(buckets, sequence, bounds)


def _forward(model: ToxicityModel, words: Words):
    """The number given to each text, and what training needs to trace it back."""
    meaning = model.vectors[words.buckets].mean(1)
    meaning[0] = 0
    n = words.bounds[-1]
    found = np.empty((len(WIDTHS), n, FILTERS), np.float32)
    for i, width in enumerate(WIDTHS):
        for offset in range(width):
            at = COLUMN[i * FILTERS, offset]
            part = meaning @ model.filters[:, at : at + FILTERS]
            if offset == 0:
                np.take(part + model.bias[i * FILTERS : (i + 1) * FILTERS], words.sequence[:n], 0, found[i], "clip")
            else:
                found[i] += np.take(part, words.sequence[offset : offset + n], 0)
    counts = -(-np.diff(words.bounds) // BLOCK)
    begin = np.concatenate([[0], np.cumsum(counts)])
    doc = np.repeat(np.arange(len(counts)), counts)
    blocks = words.bounds[doc] + BLOCK * (np.arange(begin[-1]) - begin[doc])
    most = np.maximum(np.concatenate([np.maximum.reduceat(x, blocks, axis=0) for x in found], 1).T, 0)
    order = np.argsort(doc * 1e6 - np.minimum(most.astype(np.float64), 1e5), axis=1)
    rank = begin[:-1, None] + np.arange(TOP)
    valid = np.arange(TOP) < counts[:, None]
    chosen = order[:, np.minimum(rank, begin[-1] - 1)]
    pooled = np.take_along_axis(most, chosen.reshape(CHANNELS, -1), 1).reshape(chosen.shape) * valid
    pooled = pooled.transpose(1, 0, 2)
    return (pooled * model.output).sum((1, 2)) + model.base[0], meaning, found, blocks, chosen.transpose(1, 0, 2), pooled


def _language(model: ToxicityModel, words: Words) -> np.ndarray:
    """The most likely language of each text, as a row of the thresholds; the last one if there is none."""
    if model.profiles.shape[1] == 0:
        return np.zeros(len(words.bounds) - 1, np.int64)
    likely = model.profiles[words.buckets[:, 0]]
    likely[0] = 0
    sums = np.add.reduceat(likely[words.sequence[: words.bounds[-1]]], words.bounds[:-1], axis=0)
    return np.where(sums.any(1), sums.argmax(1), model.profiles.shape[1])


def score_texts(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """A score from 0 to 1 for each lower-case text; 0 for a text without words."""
    words = split_words(column)
    if not len(column):
        return np.zeros(0)
    raw = _forward(model, words)[0].astype(np.float64)
    shifted = model.steepness * (raw - model.thresholds[_language(model, words)]) + np.log(DECISION / (1 - DECISION))
    return np.where(np.diff(words.bounds) > PAD, 1 / (1 + np.exp(-np.clip(shifted, -30, 30))), 0.0)


def _pick(words: Words, docs: np.ndarray) -> Words:
    """Some of the texts, with only the words they hold."""
    sizes = words.bounds[docs + 1] - words.bounds[docs]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(bounds[-1]) + np.repeat(words.bounds[docs] - bounds[:-1], sizes)
    held, sequence = np.unique(np.concatenate([words.sequence[places], np.zeros(PAD, np.int64)]), return_inverse=True)
    return Words(words.buckets[held], sequence, bounds)


def _step(model: ToxicityModel, seen: dict[str, np.ndarray], words: Words, toxic: np.ndarray) -> None:
    """One update on a batch (Adagrad: each weight has its own falling rate)."""
    raw, meaning, found, blocks, chosen, pooled = _forward(model, words)
    error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30)))) - toxic).astype(np.float32) / len(toxic)
    back = error[:, None, None] * model.output
    doc, channel, rank = np.nonzero(pooled > 0)
    value, block = back[doc, channel, rank], blocks[chosen[doc, channel, rank]]
    ends = np.minimum(block + BLOCK, words.bounds[doc + 1])
    reach = np.minimum(block[:, None] + np.arange(BLOCK), ends[:, None] - 1)
    place = reach[np.arange(len(reach)), found[channel[:, None] // FILTERS, reach, channel[:, None] % FILTERS].argmax(1)]
    parts = np.zeros(len(meaning) * COLUMNS)
    for offset in range(max(WIDTHS)):
        used = SPANS[channel, offset]
        cells = words.sequence[place[used] + offset] * COLUMNS + COLUMN[channel[used], offset]
        parts += np.bincount(cells, value[used], len(parts))
    parts = parts.reshape(-1, COLUMNS).astype(np.float32)
    parts[0] = 0
    touched = np.flatnonzero(parts.any(1))
    rows, slot = np.unique(words.buckets[touched], return_inverse=True)
    vectors = np.zeros((len(rows), SIZE), np.float32)
    np.add.at(vectors, slot.reshape(-1), np.repeat(parts[touched] @ model.filters.T / len(BEGINNINGS), len(BEGINNINGS), 0))
    changes = {
        "filters": (slice(None), meaning.T @ parts),
        "bias": (slice(None), np.bincount(channel, value, CHANNELS)),
        "output": (slice(None), (error[:, None, None] * pooled).sum(0)),
        "base": (slice(None), error.sum()),
        "vectors": (rows, vectors),
    }
    for name, (where, change) in changes.items():
        seen[name][where] += change**2
        getattr(model, name)[where] -= (VECTOR_RATE if name == "vectors" else RATE) * change / np.sqrt(seen[name][where] + 1e-8)


def _threshold(raw: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The value that separates toxic from clean with the fewest errors; the middle of the widest such gap.

    ``toxic`` and ``clean`` are the numbers of texts with each value.
    """
    order = np.argsort(raw)
    raw, toxic, clean = raw[order], toxic[order], clean[order]
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
    edges = np.concatenate([[raw[0] - 1], raw, [raw[-1] + 1]])
    gaps = np.where(errors == errors.min(), np.diff(edges), -1)
    best = int(gaps.argmax())
    return float(edges[best] + edges[best + 1]) / 2


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task, in tables of a bounded size of text; a longer text stands whole."""
    held, size = [], 0
    for batch in batches:
        texts = batch.column("text")
        for a, b in slices(texts):
            held.append(batch.slice(a, b - a))
            size += held[-1].column("text").nbytes
            if size >= HELD_BYTES:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _words_of(portion: pa.Table) -> Words:
    return split_words(portion.column("text").cast(pa.large_string()).combine_chunks())


def _count_words(labelled: DataFrame) -> pa.Table:
    """``language, bucket, words, toxic, clean``: words by their first beginning, and texts that hold a bucket, by label."""

    def count(batches):
        for portion in _portions(batches):
            words, toxic = _words_of(portion), portion.column("toxic").to_numpy() == 1
            language = portion.column("language").combine_chunks().dictionary_encode()
            names, number = language.dictionary, language.indices.fill_null(len(language.dictionary)).to_numpy()
            doc = np.repeat(np.arange(len(toxic)), np.diff(words.bounds))
            sequence = words.sequence[: words.bounds[-1]]
            doc, sequence = doc[sequence > 0], sequence[sequence > 0]
            size = (len(names) + 1) * BUCKETS
            spoken = np.bincount(number[doc] * BUCKETS + words.buckets[sequence, 0], minlength=size)
            pairs = np.unique(doc * len(words.buckets) + sequence)
            doc, word = np.divmod(pairs, len(words.buckets))
            doc, bucket = np.divmod(np.unique(doc[:, None] * BUCKETS + words.buckets[word]), BUCKETS)
            held = [np.bincount((number[doc] * BUCKETS + bucket)[toxic[doc] == kind], minlength=size) for kind in (True, False)]
            cells = np.flatnonzero(spoken + held[0] + held[1])
            named = names.take(pa.array(cells // BUCKETS, mask=cells // BUCKETS == len(names)))
            columns = [named.cast(pa.string()), pa.array(cells % BUCKETS), *[pa.array(x[cells]) for x in (spoken, *held)]]
            yield pa.RecordBatch.from_arrays(columns, names=["language", "bucket", "words", "toxic", "clean"])

    counted = labelled.mapInArrow(count, "language string, bucket long, words long, toxic long, clean long")
    return counted.groupBy("language", "bucket").agg(*[F.sum(c).alias(c) for c in ("words", "toxic", "clean")]).toArrow()


def _first_model(counts: pa.Table, toxic_share: float, seed: int = 7) -> ToxicityModel:
    """The network before training.

    Its vectors tell how far a bucket's number of toxic texts lies above chance, in one
    direction.  A word seen in a single text is close to chance, so few labelled texts are
    enough to tell words that mark toxic texts from words that happen to stand in them.
    """
    random = np.random.default_rng(seed)
    language, bucket = counts.column("language").to_pylist(), counts.column("bucket").to_numpy()
    words, toxic, clean = (counts.column(c).to_numpy() for c in ("words", "toxic", "clean"))
    place = {name: i for i, name in enumerate(sorted({*language} - {None}))}
    number = np.array([place.get(name, -1) for name in language], np.int64)
    profiles = np.full((BUCKETS, len(place)), 0.01)
    profiles[bucket[number >= 0], number[number >= 0]] += words[number >= 0]
    above = np.bincount(bucket, toxic, BUCKETS)
    chance = (above + np.bincount(bucket, clean, BUCKETS)) * toxic_share
    surplus = np.clip((above - chance) / np.sqrt(chance + 1), -STRONGEST, STRONGEST)
    direction = random.normal(0, 1, SIZE)
    noise = random.normal(0, 0.05, (BUCKETS, SIZE))
    return ToxicityModel(
        vectors=(np.outer(surplus, direction / np.linalg.norm(direction)) + noise).astype(np.float32),
        filters=random.normal(0, 0.3, (SIZE, COLUMNS)).astype(np.float32),
        bias=np.zeros(CHANNELS, np.float32),
        output=random.normal(0, 0.1, (CHANNELS, TOP)).astype(np.float32),
        base=np.zeros(1, np.float32),
        profiles=np.log(profiles / profiles.sum(0)).astype(np.float32),
        thresholds=np.zeros(len(place) + 1),
    )


def _flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[name].ravel() for name in LEARNED])


def _shaped(flat: np.ndarray, model: ToxicityModel) -> dict[str, np.ndarray]:
    """The parts of a flat array, in the shapes of the model's weights."""
    shapes = [getattr(model, name).shape for name in LEARNED]
    cuts = np.cumsum([int(np.prod(shape)) for shape in shapes])[:-1]
    return {name: part.reshape(shape) for name, part, shape in zip(LEARNED, np.split(flat, cuts), shapes, strict=True)}


def _train_round(labelled: DataFrame, model: ToxicityModel, seen: np.ndarray, repeats: int) -> tuple[ToxicityModel, np.ndarray]:
    """Train a copy of the network in each task, on all its texts, and average what the copies changed.

    A weight counts only the copies that changed it, so words that few tasks meet are learned
    as fast as others.  ``seen`` holds the squared changes so far, which slow down later ones.
    """
    shared = labelled.sparkSession.sparkContext.broadcast((model, seen))

    def learn(batches):
        start, before = shared.value
        weights = _flat(vars(start))
        copy, squares = replace(start, **_shaped(weights.copy(), start)), before.copy()
        share, random = TaskContext.get().partitionId(), np.random.default_rng(TaskContext.get().partitionId())
        met = False
        for portion in _portions(batches):
            words, toxic, met = _words_of(portion), portion.column("toxic").to_numpy() == 1, True
            for _ in range(repeats):
                order = random.permutation(len(toxic))
                for docs in np.array_split(order, -(-len(order) // BATCH)):
                    _step(copy, _shaped(squares, start), _pick(words, docs), toxic[docs])
        if met:
            changes = np.stack([_flat(vars(copy)) - weights, squares - before])
            pieces = [np.ascontiguousarray(piece).tobytes() for piece in np.array_split(changes, PIECES, axis=1)]
            yield pa.RecordBatch.from_pydict({"piece": np.arange(PIECES), "share": np.full(PIECES, share), "change": pieces})

    def average(table: pa.Table) -> pa.Table:
        # In the order of the tasks, so that sums do not depend on which ended first.
        changes = table.sort_by("share").column("change")
        total, copies = 0.0, 0
        for change in changes:
            change = np.frombuffer(change.as_py(), np.float32)
            total, copies = total + change.astype(np.float64), copies + (change != 0)
        mean = (total / np.maximum(copies, 1)).astype(np.float32)
        return pa.table({"piece": table.column("piece")[:1], "change": pa.array([mean.tobytes()], pa.binary())})

    changed = labelled.mapInArrow(learn, "piece long, share long, change binary")
    pieces = changed.groupBy("piece").applyInArrow(average, "piece long, change binary").toArrow().sort_by("piece")
    change = np.concatenate([np.frombuffer(c.as_py(), np.float32).reshape(2, -1) for c in pieces.column("change")], axis=1)
    shared.unpersist()
    return replace(model, **_shaped(_flat(vars(model)) + change[0], model)), seen + change[1]


def _set_thresholds(labelled: DataFrame, model: ToxicityModel) -> None:
    """Choose the thresholds by the numbers of toxic and clean texts at each value, in hundredths."""
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def value(batches):
        for portion in _portions(batches):
            words = _words_of(portion)
            raw = np.rint(100 * np.clip(_forward(shared.value, words)[0].astype(np.float64), -100, 100)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"spoken": _language(shared.value, words), "raw": raw, "toxic": portion.column("toxic").to_numpy()})

    valued = labelled.mapInArrow(value, "spoken long, raw long, toxic long").groupBy("spoken", "raw")
    found = valued.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toArrow()
    shared.unpersist()
    spoken, raw, toxic, clean = (found.column(c).to_numpy() for c in ("spoken", "raw", "toxic", "clean"))
    values, place = np.unique(raw, return_inverse=True)
    model.thresholds[:] = _threshold(values / 100, np.bincount(place, toxic), np.bincount(place, clean))
    for i in range(len(model.thresholds) - 1):
        own = spoken == i
        if toxic[own].sum() >= ENOUGH and clean[own].sum() >= ENOUGH:
            model.thresholds[i] = _threshold(raw[own] / 100, toxic[own], clean[own])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", language: str = "lang") -> ToxicityModel | None:
    """Learn from all texts that ``labels`` (``doc_id, toxic``) covers.

    An id labelled both ways counts as toxic.  Returns None unless both kinds are labelled.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic")).where("toxic in (0, 1)")
    given = docs.where(F.octet_length(F.col(f"`{text}`")) > 0).select(
        F.col(f"`{doc_id}`").alias("doc_id"), F.lower(F.col(f"`{text}`")).alias("text"), F.col(f"`{language}`").cast("string").alias("language")
    )
    ship_package(docs.sparkSession)
    # Hashes mix the texts, so that every task learns from all kinds of them.
    mixture = F.xxhash64("doc_id", "text")
    shares = -(-known.count() // SHARE) or 1
    labelled = given.join(checked_broadcast(known), "doc_id").withColumn("mixture", mixture).repartition(shares, "mixture")
    labelled = labelled.sortWithinPartitions("mixture").select("text", "toxic", "language").persist(StorageLevel.DISK_ONLY)
    try:
        texts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
        if len(texts) < 2:
            return None
        total = sum(texts.values())
        model = _first_model(_count_words(labelled), texts[1] / total)
        seen = np.zeros_like(_flat(vars(model)))
        for _ in range(ROUNDS):
            model, seen = _train_round(labelled, model, seen, -(-STEPS * BATCH // (ROUNDS * total)))
        _set_thresholds(labelled, model)
        return model
    finally:
        labelled.unpersist()


def score_documents(docs: DataFrame, model: ToxicityModel | None, carry: Sequence[str], text: str = "text") -> DataFrame:
    """``row, score``: the ``carry`` columns of every row and its score, computed in place (no shuffle).

    Null and empty texts, and all texts if ``model`` is None, score 0.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.lower(F.col(f"`{text}`")).alias("text"))

    def score(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"score": np.zeros(len(texts)) if shared.value is None else score_texts(shared.value, texts)}

    return map_texts(held, "text", ["row"], score, "score double").select("row.row", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document in ``<root>/documents``, learned from ``<root>/labels``.

    A third of all ids, by their checksum, is held out: their labels are never read,
    so results on them show how well the scores hold for new texts.
    """
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_toxicity_model(docs, read_table(spark, root, "labels").where(~held_out))
    scored = score_documents(docs, model, ["doc_id"]).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))
