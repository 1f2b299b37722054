"""Benchmark decontamination by winnowed fingerprints.

A window is 13 consecutive words of a benchmark item (a shorter item is one window). Of the
5-word sequences in each window only the one with the smallest hash is kept as its
fingerprint. Equal windows have equal fingerprints, so every shared window shows up as a
shared fingerprint; those hits are then extended to whole windows and compared in full.

The index of a benchmark of bounded size travels to the documents. Windows of a larger one stay
a table: documents only get a bit map of its fingerprints, and the windows that pass it are
joined with that table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from lineloom.llm.components import join_on_hot_key
from lineloom.llm.words import (
    ASCII_PUNCTUATION,
    Words,
    WordSplitter,
    covered_words,
    free_name,
    map_texts,
    sequence_hashes,
    slices,
)
from lineloom.session import materialize
from lineloom.sources.tables import read_table

WINDOW = 13
GRAM = 5
#: The largest benchmark whose index is sent to the executors.
BLOCK_BYTES = 16 << 20
#: Bits of the map of fingerprints that stands for a larger one (16 MB), and of one row of it.
MAP_BITS, ROW_BITS = 27, 1 << 15

CANDIDATE = StructType([StructField("start", IntegerType()), StructField("length", IntegerType()), StructField("hash", LongType())])
CANDIDATES = StructType([StructField("n_words", LongType()), StructField("windows", ArrayType(CANDIDATE))])
RESULT = StructType(
    [
        StructField("n_words", LongType()),
        StructField("hit_words", ArrayType(IntegerType())),
        StructField("item_ids", ArrayType(StringType())),
    ]
)


def fingerprints(words: Words, window: int) -> np.ndarray:
    """For each window, the smallest hash of the ``GRAM``-word sequences in it."""
    grams, _ = sequence_hashes(words, GRAM)
    n = len(words) - window + 1
    smallest = np.array(grams[:n])
    for k in range(1, window - GRAM + 1):
        np.minimum(smallest, grams[k : n + k], out=smallest)
    return smallest


@dataclass
class Windows:
    """The distinct windows of one length in a block of items, and the items that hold each."""

    length: int
    hashes: np.ndarray  # sorted
    first: np.ndarray  # items[first[i]:first[i + 1]] hold window i
    items: np.ndarray
    prints: np.ndarray  # sorted fingerprints; empty for windows shorter than WINDOW

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``words`` where a window starts, and which window it is."""
        hashes, inside = sequence_hashes(words, self.length)
        if len(self.prints) and len(hashes):
            prints = fingerprints(words, self.length)
            # Neighbouring windows mostly share a fingerprint: look each run of equals up once.
            runs = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
            shared = _positions(self.prints, prints[runs]) >= 0
            inside &= np.repeat(shared, np.diff(np.append(runs, len(prints))))
        starts = np.flatnonzero(inside)
        which = _positions(self.hashes, hashes[starts])
        return starts[which >= 0], which[which >= 0]


def _positions(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Index of each value in the sorted ``table``, or -1."""
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def item_windows(texts: pa.Array, window: int = WINDOW) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per window length of some items: the item, hash and fingerprint of each window.

    An item shorter than a full window counts only as a whole, and is its own fingerprint.
    """
    words = WordSplitter(ASCII_PUNCTUATION, fold_case=True).split(texts)
    counts, row_of = words.counts, words.row_of()
    for length in sorted({min(int(c), window) for c in counts if c}):
        hashes, inside = sequence_hashes(words, length)
        own = row_of[: len(hashes)]
        starts = np.flatnonzero(inside & (counts[own] == length) if length < window else inside)
        prints = fingerprints(words, length) if length == window else hashes
        yield length, own[starts], hashes[starts], prints[starts]


def index_items(items: pa.Table, window: int = WINDOW) -> list[Windows]:
    """Index the windows of items (``item_id`` as text, ``text``), one entry per window length."""
    index = []
    for length, own, hashes, prints in item_windows(pa.concat_arrays(items["text"].chunks) if items.num_rows else pa.array([], pa.string()), window):
        pairs = np.unique(np.rec.fromarrays([hashes, own], names="hash,item"))
        distinct, first = np.unique(pairs["hash"], return_index=True)
        prints = np.unique(prints) if length == window else np.empty(0, np.uint64)
        index.append(Windows(length, distinct, np.append(first, len(pairs)), pairs["item"], prints))
    return index


def _probe(index: list[Windows], ids: np.ndarray) -> Callable[[], Callable[[pa.Array], pa.Array]]:
    def prepare():
        splitter = WordSplitter(ASCII_PUNCTUATION, fold_case=True)

        def work(texts: pa.Array) -> pa.Array:
            words = splitter.split(texts)
            row_of = words.row_of()
            hit = np.zeros(len(words), dtype=bool)
            found = [set() for _ in range(len(texts))]
            for windows in index:
                starts, which = windows.find(words)
                if len(starts):
                    hit |= covered_words(starts, windows.length, len(words))
                for row, i in set(zip(row_of[starts].tolist(), which.tolist())):
                    found[row].update(windows.items[windows.first[i] : windows.first[i + 1]].tolist())
            at = np.flatnonzero(hit)
            hits = pa.ListArray.from_arrays(
                np.searchsorted(at, words.rows).astype(np.int32), (at - words.rows[row_of[at]]).astype(np.int32)
            )
            items = pa.array([sorted({ids[i] for i in row}) for row in found], pa.list_(pa.string()))
            return pa.StructArray.from_arrays([pa.array(words.counts), hits, items], names=RESULT.names)

        return work

    return prepare


def _window_table(items: DataFrame) -> DataFrame:
    """``length, hash, print, item_id`` of every different window of each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            for length, own, hashes, prints in item_windows(part.column("text")):
                columns = [pa.array(np.full(len(own), length, np.int32)), *(pa.array(x.view(np.int64)) for x in (hashes, prints))]
                yield pa.RecordBatch.from_arrays([*columns, part.column("item_id").take(pa.array(own))], names=["length", "hash", "print", "item_id"])

    return items.mapInArrow(run, "length int, hash long, print long, item_id string").distinct()


def _bit_map(windows: DataFrame) -> np.ndarray:
    """A map with the bits of all fingerprints set. Others may share a bit, so it says "maybe" or "no"."""
    place = F.shiftrightunsigned("print", 64 - MAP_BITS)
    rows = windows.groupBy(F.floor(place / ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(place % ROW_BITS).alias("bits"))
    bits = np.zeros(((1 << MAP_BITS) // ROW_BITS, ROW_BITS // 8), dtype=np.uint8)
    for row in rows.collect():
        bits[row.row] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits.reshape(-1)


def _candidates(lengths: Iterable[int], bits: np.ndarray) -> Callable[[], Callable[[pa.Array], pa.Array]]:
    """Finds the windows of documents whose fingerprint may be one of the benchmark's."""

    def prepare():
        splitter = WordSplitter(ASCII_PUNCTUATION, fold_case=True)

        def work(texts: pa.Array) -> pa.Array:
            words, found = splitter.split(texts), []
            for length in lengths:
                hashes, inside = sequence_hashes(words, length)
                if not len(hashes):
                    continue
                place = (fingerprints(words, length) if length == WINDOW else hashes) >> np.uint64(64 - MAP_BITS)
                inside &= (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                starts = np.flatnonzero(inside)
                found.append((starts, np.full(len(starts), length), hashes[starts].view(np.int64)))
            starts, of_length, hashes = (np.concatenate(x) for x in zip(*found)) if found else [np.empty(0, np.int64)] * 3
            order = np.argsort(starts, kind="stable")
            starts = starts[order]
            within = (starts - words.rows[words.row_of()[starts]]).astype(np.int32)
            columns = [pa.array(within), pa.array(of_length[order].astype(np.int32)), pa.array(hashes[order])]
            windows = pa.ListArray.from_arrays(
                np.searchsorted(starts, words.rows).astype(np.int32), pa.StructArray.from_arrays(columns, names=CANDIDATE.names)
            )
            return pa.StructArray.from_arrays([pa.array(words.counts), windows], names=CANDIDATES.names)

        return work

    return prepare


def _find_by_join(docs: DataFrame, items: DataFrame, into: str, columns: list[str]) -> DataFrame:
    """``find_contamination`` for a benchmark of any size."""
    windows = materialize(_window_table(items))
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())
    found, row = free_name(docs, "found"), free_name(docs, "row")
    probed = map_texts(docs, "text", found, CANDIDATES, _candidates(lengths, _bit_map(windows)), columns)
    # Stored, so that each row keeps its number.
    probed = materialize(probed.withColumn(row, F.monotonically_increasing_id()))
    candidates = probed.select(F.col(row).alias("at"), F.explode(F.col(found).windows).alias("window")).select("at", "window.*")
    hits = materialize(join_on_hot_key(candidates, windows.select("hash").distinct(), "hash"))
    covered = F.flatten(F.collect_list(F.sequence("start", F.col("start") + F.col("length") - 1)))
    words = hits.groupBy("at").agg(F.array_sort(F.array_distinct(covered)).alias("hit_words"))
    named = join_on_hot_key(hits.select("at", "hash").distinct(), windows.select("hash", "item_id").distinct(), "hash")
    ids = named.groupBy("at").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    both = words.join(ids, "at").select(F.col("at").alias(row), F.struct("hit_words", "item_ids").alias(free_name(probed, "hit")))
    hit = F.col(both.columns[1])
    result = F.struct(
        F.col(found).n_words.alias("n_words"),
        F.coalesce(hit.hit_words, F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce(hit.item_ids, F.array().cast("array<string>")).alias("item_ids"),
    )
    return probed.join(both, row, "left").select(*columns, result.alias(into))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    into: str = "contamination",
    keep: list[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add to each document what it shares with the benchmark ``items``.

    Column ``into`` holds ``n_words``, ``hit_words`` (positions of the words inside any
    occurrence of an item's window, ascending) and ``item_ids`` (of the items with such
    windows, as text, sorted). Words are runs of letters, digits and non-ASCII characters,
    with A-Z read as a-z.

    The index of a benchmark of up to ``block_bytes`` is sent to the executors and the
    documents are not shuffled. Windows of a larger one are joined with those of the documents
    that may match. Either way documents are read once, and the results are the same.

    A NULL or empty text has no words and no hits; an item without an id or words is left
    out; repeated items count once, repeated documents each get their row. ``keep`` names
    the columns of ``docs`` to return (default: all).
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.dropna()
    if (items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0) > block_bytes:
        return _find_by_join(docs, items, into, docs.columns if keep is None else keep)
    block = items.toArrow()
    return map_texts(docs, "text", into, RESULT, _probe(index_items(block), np.array(block["item_id"].to_pylist(), dtype=object)), keep)


def is_contaminated(found: str = "contamination"):
    """Condition: at least one word in twenty lies in a benchmark window."""
    n_hit = F.size(F.col(found).hit_words)
    return (n_hit > 0) & (20 * n_hit >= F.col(found).n_words)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it repeats passages of the benchmark."""
    docs, items = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    found = F.col("contamination")
    return find_contamination(docs, items, keep=["doc_id"]).select(
        "doc_id",
        found.n_words.alias("n_words"),
        F.size(found.hit_words).cast("long").alias("n_hit"),
        F.size(found.item_ids).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", found.item_ids).cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
