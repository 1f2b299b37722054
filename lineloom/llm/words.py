"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

Operators that compare word sequences need only the identity of each word. Here a whole
column of texts is cut into words and hashed without a Python step per word: the sum of
one random number per byte, weighted by its position in the word, mixed to 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: ASCII characters that are neither letters nor digits, and control characters.
ASCII_PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

# Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240131)).integers(1, 1 << 63, 256, dtype=np.uint64)
_BLOCK = 1 << 18


def _powers(base: int, length: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``length``."""
    steps = np.full(length, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits; distinct values stay distinct."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass
class Words:
    """Words of consecutive texts. ``rows[i]:rows[i + 1]`` are the words of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)


class WordSplitter:
    """Cuts texts at the given separator bytes; with ``fold_case`` A-Z count as a-z."""

    def __init__(self, separators: bytes, fold_case: bool = False):
        self.made_with = separators, fold_case
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)
        self.in_word = np.ones(256, dtype=bool)
        self.in_word[np.frombuffer(separators, dtype=np.uint8)] = False
        self.values = np.array(_BYTE_VALUES)
        if fold_case:
            self.in_word[65:91] = self.in_word[97:123]
            self.values[65:91] = self.values[97:123]
        self.values[~self.in_word] = 0

    def __reduce__(self):
        # Tasks build the tables themselves instead of receiving them.
        return WordSplitter, self.made_with

    def split(self, texts: pa.Array) -> Words:
        data, offsets = text_bytes(texts)
        in_word = self.in_word[data]
        before = np.empty_like(in_word)
        before[1:] = in_word[:-1]
        before[:1] = False
        # A word never runs on from one text into the next.
        edges = offsets[:-1][offsets[:-1] < len(data)]
        before[edges] = False
        starts = np.flatnonzero(in_word & ~before)
        after = np.empty_like(in_word)
        after[:-1] = in_word[1:]
        after[-1:] = False
        edges = offsets[1:-1]
        after[edges[edges > 0] - 1] = False
        ends = np.flatnonzero(in_word & ~after) + 1
        return Words(data, starts, ends, self._hashes(data, starts, ends), np.searchsorted(starts, offsets))

    def _hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.empty(len(starts), dtype=np.uint64)
        first = 0
        while first < len(starts):
            base = starts[first]
            last = max(first + 1, int(np.searchsorted(ends, base + _BLOCK, side="right")))
            length = int(ends[last - 1] - base)
            if length > len(self.powers):
                self.powers = _powers(_BASE, max(length, _BLOCK))
                self.inverses = _powers(_BASE_INVERSE, max(length, _BLOCK))
            weighted = self.values[data[base : base + length]] * self.powers[:length]
            begins = starts[first:last] - base
            hashes[first:last] = np.add.reduceat(weighted, begins) * self.inverses[begins]
            first = last
        return mix(hashes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array and the offset of each text in them; NULL is empty."""
    if texts.null_count:
        texts = texts.fill_null(pa.scalar(b"").cast(texts.type))
    width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if len(texts) == 0:
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8, count=size, offset=int(offsets[0])), offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` in each; a longer text stands alone."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def sequence_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``length`` words from each word on, and whether they lie in one text."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=bool)
    total = np.array(words.hashes[:n])
    for k in range(1, length):
        total *= np.uint64(_BASE)
        total += words.hashes[k : n + k]
    inside = np.ones(n, dtype=bool)
    for k in range(1, length):
        crossing = words.rows[1:-1] - k
        inside[crossing[(crossing >= 0) & (crossing < n)]] = False
    return mix(total), inside


def covered_words(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a run of ``length`` words from one of ``starts``."""
    change = np.zeros(n_words + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0


def sums_by_row(flags: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Number of set ``flags`` in each text, given the texts' word offsets."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[rows[1:]] - total[rows[:-1]]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` bears it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_texts(
    df: DataFrame,
    column: str,
    name: str,
    result: DataType,
    prepare: Callable[[], Callable[[pa.Array], pa.Array]],
    keep: list[str] | None = None,
) -> DataFrame:
    """Add column ``name``, computed from whole texts in slices of bounded size.

    ``prepare`` runs once in each task and returns the function that maps an array of texts
    to as many results. ``keep`` names the columns to return beside it; by default all.
    """
    keep = df.columns if keep is None else keep
    schema = StructType([*(df.schema[c] for c in keep), StructField(name, result)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for part in slices(batches, column):
            arrays = [part.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays([*arrays, work(part.column(column))], names=[*keep, name])

    return df.select(*dict.fromkeys([*keep, column])).mapInArrow(run, schema)
