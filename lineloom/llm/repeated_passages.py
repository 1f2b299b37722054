"""Removal of passages that an earlier document already has, found by fixed-block anchors.

A passage of 13 words repeats if an earlier document has the same 13 words in a row. Each
document is indexed by its blocks of 7 words that don't overlap. Wherever a passage of 13
words begins, it contains one such block whole, so probing the index with every 7 words in a
row of every document meets all repeats. Around those hits the exact windows of 13 words are
compared, and runs of them make up the maximal repeats.

Documents are dealt into parts of a few megabytes. A part asks for hashes in sorted, packed
lists, one per range of hashes, and gets back those that others share. A passage that many
documents have thus counts once per part, however many copies there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.llm.words import WHITE_SPACE, Words, WordSplitter, covered_words, sequence_hashes, sums_by_row
from lineloom.sources.tables import read_table

WINDOW = 13
#: The longest block that every window contains whole: 2 * BLOCK - 1 <= WINDOW.
BLOCK = (WINDOW + 1) // 2
#: Bytes of text in a part.
PART_BYTES = 4 << 20

#: Anchor hashes keep 48 bits; chance matches are sorted out by the complete windows.
_ANCHOR_SHIFT = np.uint64(16)


def pack(values: np.ndarray) -> bytes:
    """Ascending 64-bit values as differences, byte by byte, so that compression finds the zeros."""
    steps = np.diff(values, prepend=np.uint64(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(steps.T).view(np.uint64).ravel(), dtype=np.uint64)


def _lists(part: int, values: np.ndarray, n_ranges: int, bits: int, **more: np.ndarray) -> pa.Table:
    """Ascending ``values`` cut into equal ranges, one row each, with arrays of equal length beside them."""
    ranges = ((values >> np.uint64(bits - 32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(np.int64)
    full, starts = np.unique(ranges, return_index=True)
    edges = [*starts.tolist(), len(values)]
    cut = lambda array, write: pa.array([write(array[a:b]) for a, b in zip(edges, edges[1:])], pa.binary())
    columns = {"range": pa.array(full), "part": pa.array([part] * len(full), pa.int64()), "hashes": cut(values, pack)}
    return pa.table(columns | {name: cut(array, lambda a: a.tobytes()) for name, array in more.items()})


def _split(part: pa.Table) -> tuple[np.ndarray, Words]:
    part = part.combine_chunks()
    texts = part["text"].combine_chunks() if part.num_rows else pa.array([], pa.string())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return part["doc_id"].to_numpy(), WordSplitter(WHITE_SPACE).split(texts)


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every ``BLOCK`` words in a row, whether they lie in one text, and which are its blocks."""
    hashes, inside = sequence_hashes(words, BLOCK)
    place = np.arange(len(hashes)) - words.rows[:-1][words.row_of()[: len(hashes)]]
    return hashes >> _ANCHOR_SHIFT, inside, inside & (place % BLOCK == 0)


def _first_documents(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, the smallest document that has each, and whether several have it."""
    order = np.lexsort([ids, hashes])
    hashes, ids = hashes[order], ids[order]
    start = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.empty(0, int)
    end = np.append(start[1:], len(hashes)) - 1 if len(start) else start
    return hashes[start], ids[start], ids[start] != ids[end]


def _contains(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Index of each value in the ascending ``table``, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def remove_repeated_passages(docs: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words, joined by one space.

    A word goes if it lies in 13 words in a row that also stand in a document with a smaller
    id. Windows are judged on the input, not on what is left, so the first document of each
    passage keeps it. Words are cut at ASCII white space and compared exactly. NULL and empty
    texts have no words, and an empty table gives no rows. Other columns are left out. Rows with one id are compared with other ids only; rows without an id
    count as one document before all others.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.col("doc_id").isNull().alias("no_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    n_parts = max(1, -(-(size or 0) // part_bytes))
    # As many ranges as parts: what one task gets stays the same however large the corpus is.
    n_ranges = n_parts
    # Ids in a row are spread by their hash; rows of one id meet in one part.
    docs = docs.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(n_parts)))

    def ask(key: tuple, part: pa.Table) -> pa.Table:
        _, words = _split(part)
        anchors, inside, blocks = _anchors(words)
        probes = np.unique(anchors[inside])
        indexed = np.zeros(len(probes), dtype=bool)
        indexed[_contains(probes, np.unique(anchors[blocks]))] = True
        return _lists(key[0].as_py(), probes, n_ranges, 48, blocks=indexed)

    def shared_anchors(asked: pa.Table) -> pa.Table:
        lists = [unpack(data) for data in asked["hashes"].to_pylist()]
        hashes = np.concatenate(lists)
        blocks = np.frombuffer(b"".join(asked["blocks"].to_pylist()), dtype=bool)
        distinct, index, count = np.unique(hashes, return_inverse=True, return_counts=True)
        wanted = (np.bincount(index, blocks, len(distinct)) > 0) & (count > 1)
        wanted = np.split(wanted[index], np.cumsum([len(x) for x in lists])[:-1])
        return pa.table({"part": asked["part"], "hashes": pa.array([pack(x[w]) for x, w in zip(lists, wanted)], pa.binary())})

    def extend(key: tuple, part: pa.Table, answers: pa.Table) -> pa.Table:
        ids, words = _split(part)
        anchors, inside, _ = _anchors(words)
        shared = np.sort(np.concatenate([np.empty(0, np.uint64), *(unpack(x) for x in answers["hashes"].to_pylist())]))
        hit = np.flatnonzero(inside & (_contains(shared, anchors) >= 0))
        hashes, whole = sequence_hashes(words, WINDOW)
        near = np.zeros(len(words) + 1, dtype=bool)
        for k in range(WINDOW - BLOCK + 1):
            near[hit[hit >= k] - k] = True
        starts = np.flatnonzero(whole & near[: len(whole)])
        distinct, first, _ = _first_documents(hashes[starts], ids[words.row_of()[starts]])
        return _lists(key[0].as_py(), distinct, n_ranges, 64, first=first)

    def earlier_documents(found: pa.Table) -> pa.Table:
        lists = [unpack(data) for data in found["hashes"].to_pylist()]
        firsts = [np.frombuffer(data, dtype=np.int64) for data in found["first"].to_pylist()]
        distinct, first, _ = _first_documents(np.concatenate(lists), np.concatenate(firsts))
        out = []
        for part, hashes, own in zip(found["part"].to_pylist(), lists, firsts):
            smallest = first[_contains(distinct, hashes)]
            earlier = smallest < own
            if earlier.any():
                out.append({"part": part, "hashes": pack(hashes[earlier]), "first": smallest[earlier].tobytes()})
        return pa.Table.from_pylist(out, pa.schema([("part", pa.int64()), ("hashes", pa.binary()), ("first", pa.binary())]))

    def remove(part: pa.Table, answers: pa.Table) -> pa.Table:
        ids, words = _split(part)
        hashes, whole = sequence_hashes(words, WINDOW)
        starts = np.flatnonzero(whole)
        own = ids[words.row_of()[starts]]
        known = np.concatenate([hashes[starts], *(unpack(x) for x in answers["hashes"].to_pylist())])
        by = np.concatenate([own, *(np.frombuffer(x, dtype=np.int64) for x in answers["first"].to_pylist())])
        distinct, first, _ = _first_documents(known, by)
        repeated = starts[first[_contains(distinct, hashes[starts])] < own]
        gone = covered_words(repeated, WINDOW, len(words))
        data, kept = words.data.tobytes(), []
        for a, b in zip(words.rows[:-1], words.rows[1:]):
            stay = a + np.flatnonzero(~gone[a:b])
            kept.append(b" ".join([data[i:j] for i, j in zip(words.starts[stay].tolist(), words.ends[stay].tolist())]).decode())
        no_id = part["no_id"].to_numpy()
        return pa.table(
            {
                "doc_id": pa.array(ids, mask=no_id),
                "n_words": pa.array(words.counts),
                "n_removed": pa.array(sums_by_row(gone, words.rows)),
                "kept": pa.array(kept, pa.string()),
            }
        )

    parts = docs.groupBy("part")
    asked = parts.applyInArrow(ask, "range long, part long, hashes binary, blocks binary")
    anchors = asked.groupBy("range").applyInArrow(shared_anchors, "part long, hashes binary")
    found = parts.cogroup(anchors.groupBy("part")).applyInArrow(extend, "range long, part long, hashes binary, first binary")
    firsts = found.groupBy("range").applyInArrow(earlier_documents, "part long, hashes binary, first binary")
    return parts.cogroup(firsts.groupBy("part")).applyInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")


def kept_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words repeat an earlier document, and a digest of the others."""
    left = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
