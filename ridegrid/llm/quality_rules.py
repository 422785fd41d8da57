"""Keep the documents that read more like trusted text than like the raw corpus.

Words and word pairs are hashed into a fixed number of buckets.  Two
multinomials over the buckets are counted: one on trusted documents, one on the
whole corpus.  A document's score is the mean over its n-grams of
``log(trusted / raw)``, so long and short documents compare.  Every document
scoring at or above one threshold is kept; nothing is sampled.

The threshold is not chosen by hand: half of the trusted documents are left out
of the count, and the threshold is set so low that nearly all of that half
would be kept.
"""
from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.text_bytes import CONTINUATION, SPACE, SpanHashes, Texts, joined, map_texts
from ridegrid.sources.tables import read_table

BUCKETS = 1 << 16
# Trusted documents used at most, those with the smallest hash of their id.
MAX_TRUSTED = 40_000
# Weight of the raw corpus, in n-grams, within the trusted multinomial.
PRIOR = 20_000.0
# Share of held-out trusted documents that may score below the threshold, and
# the extra room below it in units of that half's spread.
TAIL = 0.005
SLACK = 1.0
# Documents with fewer words than this, or with more than this percentage of
# their words in repeated three-word windows, fail whatever they score.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
SPACE_OR_CONTINUATION = SPACE | CONTINUATION


@dataclass(frozen=True)
class QualityModel:
    """``weights``: log(trusted / raw) of each bucket; documents need a mean of ``threshold``."""

    weights: np.ndarray
    threshold: float


def _ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every word and every pair of adjacent words."""
    starts, ends, doc = texts.words()
    words = SpanHashes(texts.data).of(starts, ends)
    pair = doc[1:] == doc[:-1]
    pairs = joined(words[:-1][pair], words[1:][pair])
    buckets = np.concatenate([words, pairs]) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate([doc, doc[1:][pair]])


def _score(texts: Texts, weights: np.ndarray) -> np.ndarray:
    buckets, doc = _ngrams(texts)
    n = np.bincount(doc, minlength=texts.n)
    return np.bincount(doc, weights[buckets], minlength=texts.n) / np.maximum(n, 1)


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", max_trusted: int = MAX_TRUSTED
) -> QualityModel:
    """Count both multinomials over ``docs`` and set the threshold.

    ``trusted`` has one column of ids, of which the ``max_trusted`` with the
    smallest hash are used; null ids never match.  Without any trusted document
    all weights are zero and every document passes.  Only one row of counts for
    each bucket and one score for each held-out document reach the driver.
    """
    ids = trusted.select(F.col(trusted.columns[0]).alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id").limit(max_trusted)
    part = F.when(F.col("_id").isNull(), 0).otherwise(1 + F.abs(F.hash("_id")) % 2)
    marked = docs.select(F.col(f"`{doc_id}`").alias("_doc"), F.col(f"`{text}`").alias("_text")).join(
        F.broadcast(ids), F.col("_doc") == F.col("_id"), "left"
    ).select("_text", part.alias("_part"))

    def count(batches):
        sums = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            fit = np.asarray(batch.column(1)) == 1
            for a in range(0, batch.num_rows, 500):
                texts = Texts(batch.column(0).slice(a, 500))
                buckets, doc = _ngrams(texts)
                sums[0] += np.bincount(buckets, minlength=BUCKETS)
                sums[1] += np.bincount(buckets[fit[a : a + 500][doc]], minlength=BUCKETS)
        used = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, sums[0][used], sums[1][used])], names=["bucket", "raw", "good"])

    counts = (
        marked.mapInArrow(count, "bucket long, raw long, good long")
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toPandas()
    )
    raw, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts.bucket], good[counts.bucket] = counts.raw, counts.good
    if not good.sum():
        return QualityModel(np.zeros(BUCKETS), 0.0)
    raw = (raw + 0.5) / (raw.sum() + 0.5 * BUCKETS)
    weights = np.log((good + PRIOR * raw) / (good.sum() + PRIOR) / raw)
    held_out = map_texts(
        marked.where("_part = 2"), "_text", ["_part"], lambda x: {"score": _score(Texts(x), weights)}, "score double"
    )
    scores = np.sort(held_out.select("score").toPandas().score.to_numpy())
    if not len(scores):
        return QualityModel(weights, -np.inf)
    return QualityModel(weights, float(np.quantile(scores, TAIL) - SLACK * scores.std()))


def _measures(column: pa.Array, model: QualityModel) -> dict[str, np.ndarray]:
    texts = Texts(column)
    hashes = SpanHashes(texts.data)
    starts, ends, doc = texts.words()
    words = hashes.of(starts, ends)
    n_words = np.bincount(doc, minlength=texts.n)

    line_starts, line_ends, line_doc = texts.runs(texts.data != 0x0A)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_doc = line_doc[with_word]
    lines = joined(line_doc.astype(np.uint64), hashes.of(line_starts[with_word], line_ends[with_word]))
    firsts = np.unique(lines, return_index=True)[1]
    n_dup_lines = np.bincount(line_doc, minlength=texts.n) - np.bincount(line_doc[firsts], minlength=texts.n)

    whole = np.flatnonzero(doc[2:] == doc[:-2])
    windows = joined(doc[whole].astype(np.uint64), words[whole], words[whole + 1], words[whole + 2])
    ordered = np.sort(windows)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    repeated = np.zeros(len(doc), bool)
    if len(twice):
        found = whole[twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows]
        for k in range(3):
            repeated[found + k] = True
    n_repeat_words = np.bincount(doc[repeated], minlength=texts.n)

    failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)
    score = _score(texts, model.weights)
    return {
        "n_words": n_words,
        "word_chars": texts.totals(~SPACE_OR_CONTINUATION[texts.data]),
        "n_symbols": texts.totals(SYMBOLS[texts.data]),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": failed,
        "kept": ~failed & (score >= model.threshold),
        "score": score,
    }


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, score double"


def rate_documents(docs: DataFrame, model: QualityModel, carry: list[str], text: str = "text") -> DataFrame:
    """Measure every document and decide whether it is kept.

    Returns ``row`` (a struct of the ``carry`` columns) and the columns of
    ``MEASURES``.  A null or empty text has no words and fails.  Repeated rows
    get equal results; an empty table gives an empty result.
    """
    return map_texts(docs, text, carry, lambda x: _measures(x, model), MEASURES)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids labelled as good and not toxic."""
    return labels.where((F.col("quality") == 1) & (F.col("toxic") == 0)).select("doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document in ``<root>/documents``, trained on ``<root>/labels``."""
    docs = read_table(spark, root, "documents")
    model = fit_quality_model(docs, trusted_ids(read_table(spark, root, "labels")))
    return rate_documents(docs, model, ["doc_id"]).select("row.doc_id", *[x.split()[0] for x in MEASURES.split(", ")])
