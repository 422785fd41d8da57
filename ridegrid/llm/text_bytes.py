"""Words, lines and hashes of many texts at once, on their UTF-8 bytes.

The Python steps of this package receive Arrow batches.  Instead of looping
over words, they look at a whole batch of texts as one byte array: numpy finds
the word borders, and prefix sums of a polynomial give the 64-bit hash of any
span in constant time.  A word is a maximal run of bytes other than space and
the control characters 0x09 to 0x0D, so multi-byte characters never split.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes of text handled at once; bounds the arrays that numpy builds.  A longer
# text is still handled whole, on its own.
SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
CONTINUATION = (np.arange(256) & 0xC0) == 0x80

BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)


class Texts:
    """Some texts as one byte array; a null text counts as empty."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.data = data[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]
        self.n = len(column)

    def totals(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each maximal run of flagged bytes; runs end with their text."""
        if not len(inside):
            none = np.zeros(0, np.int64)
            return none, none, none
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = self.bounds[:-1] < self.bounds[1:]
        begins, ends = self.bounds[:-1][filled], self.bounds[1:][filled] - 1
        first[begins], last[ends] = inside[begins], inside[ends]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(self.bounds, starts, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each word."""
        return self.runs(~SPACE[self.data])


class SpanHashes:
    """64-bit hashes of byte spans; equal spans have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self.powers, self.inverse = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each span, with its bits mixed."""
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def every(self, begin: int, end: int, size: int) -> np.ndarray:
        """The hash of each span of ``size`` bytes between two places."""
        return mixed((self.sums[begin + size : end + 1] - self.sums[begin : end - size + 1]) * self.inverse[begin : end - size + 1])


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, kept for the next batch unless very many."""
    if len(_POWERS[0]) >= n:
        return _POWERS[0], _POWERS[1]
    made = []
    for base in (BASE, BASE_INVERSE):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps))
    if n <= 2 * SLICE_BYTES:
        _POWERS[:] = made
    return made[0], made[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * MIX
    return values ^ (values >> np.uint64(32))


def joined(*parts: np.ndarray) -> np.ndarray:
    """One hash of several hashes in order."""
    total = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        total = total * np.uint64(BASE) + part
    return mixed(total)


def byte_strings(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text."""
    texts = Texts(column)
    raw, bounds = texts.data.tobytes(), texts.bounds.tolist()
    return [raw[a:b] for a, b in zip(bounds, bounds[1:])]


def distinct_spans(texts: Texts, begins: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Different strings among spans that follow each other, and the number of its string for every span; the last of ``begins`` is the end."""
    spans = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins) - 1, [None, pa.py_buffer(begins), pa.py_buffer(texts.data)])
    coded = spans.dictionary_encode()
    return byte_strings(coded.dictionary), coded.indices.to_numpy()


def join_ids(packed: list[bytes], codes: np.ndarray, begins: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit ids of all spans in a row, and where those of each text begin, given the packed ids of the distinct strings."""
    sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    counts = sizes[codes]
    stops = np.append(0, np.cumsum(counts))
    places = np.repeat((np.cumsum(sizes) - sizes)[codes] - stops[:-1], counts) + np.arange(stops[-1])
    return np.frombuffer(b"".join(packed), "<u4")[places], stops[np.searchsorted(begins, bounds)]


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold at most ``most`` bytes, one row at least."""
    sizes = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
        yield at, min(end, len(column))
        at = end


def map_texts(
    docs: DataFrame,
    text: str,
    carry: Sequence[str],
    compute: Callable[[pa.Array], dict[str, pa.Array | np.ndarray]],
    schema: str,
) -> DataFrame:
    """Compute columns from a text column, in place (no shuffle).

    Returns ``row``, a struct of the ``carry`` columns, and the columns of
    ``schema``; names in ``docs`` therefore never clash with the computed ones.
    ``compute`` gets the texts of some rows and returns one value for each.
    """
    held = F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row")
    inside = text in carry
    narrow = docs.select(held) if inside else docs.select(held, F.col(f"`{text}`").cast("string").alias("text"))
    result = T.StructType([T.StructField("row", narrow.schema["row"].dataType), *T._parse_datatype_string(schema).fields])
    names = result.names[1:]

    def run(batches):
        for batch in batches:
            rows = batch.column(0)
            texts = rows.field(text) if inside else batch.column(1)
            for a, b in slices(texts):
                got = compute(texts.slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [rows.slice(a, b - a), *[v if isinstance(v := got[n], pa.Array) else pa.array(v) for n in names]],
                    names=["row", *names],
                )

    return narrow.mapInArrow(run, result)
