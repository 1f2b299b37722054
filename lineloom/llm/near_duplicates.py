"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its word sequences of a given length. Its sketch deals the hashes of the set over
buckets and keeps the smallest of each, not in full but as its number of leading zeros and
the bits after them. Documents that agree in a band of buckets, or short ones in a few hashes
that follow each other, are compared: first by the
similarity their sketches suggest, corrected for registers that agree by chance, then by
their complete sets.

Groups of copies never meet as pairs. Documents with equal sets are one class; in a band
shared by many classes each is compared with one of them. Where that leaves a band in more
than one component, the complete sets of all its members are compared, many at once as a
product of matrices, and only the pairs of components that belong together are passed on. So
no link between sets that share a band is missed.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from lineloom.llm.components import connected_components, join_on_hot_key
from lineloom.llm.words import WHITE_SPACE, Words, WordSplitter, map_texts, mix, sequence_hashes, text_bytes
from lineloom.session import materialize
from lineloom.sources.tables import read_table

#: Documents are linked from this percentage of common word sequences on.
SIMILARITY = 80
#: Words in a sequence, unless the caller asks for another length.
SHINGLE = 2

#: 2 ** 7 buckets; 10 bits are kept after the leading one.
BUCKET_BITS, FRACTION_BITS = 7, 10
BUCKETS = 1 << BUCKET_BITS
#: Numbers of bands that the buckets are cut into. Two sets of up to s shingles that are 80 %
#: alike differ in at most s / 4 of them, so of s // 4 + 1 bands one is equal. Larger sets get
#: 32 bands of 4 buckets, which miss a pair once in 20 million times.
BANDS = (11, 16, 23, 32)
#: Up to this size the equal band is too often an empty one, so sets are found by windows: each
#: run of 4 hashes in their cyclic order. Of c common hashes, c / 4 others at most lie between,
#: and each breaks 3 of the c common windows, so one is always left.
WINDOWED, WINDOW = 40, 4
#: Size of the bitmap that tells which texts are needed: 64 bits each, 2 MB in all.
BITMAP_WORDS = 1 << 17
#: Standard errors below the threshold at which a sketch rules a pair out.
MARGIN = 6.0
#: Members of a band that are compared in one place. A larger band is dealt into blocks of half
#: this size, and every two blocks meet.
CELL_MEMBERS = 2048
#: Shingles that are counted at once when sets are compared, which bounds the memory.
COLUMNS = 1024

SKETCH = StructType(
    [
        StructField("size", LongType()),
        StructField("set_id", BinaryType()),
        StructField("registers", BinaryType()),
        StructField("windows", BinaryType()),
    ]
)


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and the offsets of the texts in them.

    A text of fewer words than a shingle is one shingle as a whole; one without words has none.
    """
    hashes, inside = sequence_hashes(words, length)
    row_of = words.row_of()
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    whole = words.hashes[words.rows[short]]
    for k in range(1, length - 1):
        longer = words.counts[short] > k
        whole[longer] = mix(whole[longer] + np.uint64(1)) + words.hashes[words.rows[short[longer]] + k]
    hashes = np.concatenate([hashes[inside], whole])
    rows = np.concatenate([row_of[: len(inside)][inside], short])
    order = np.lexsort([hashes, rows])
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(words.counts) + 1))


def registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of each set; 0 marks an empty bucket."""
    out = np.zeros((len(offsets) - 1, BUCKETS), dtype=np.uint16)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = (buckets[1:] != buckets[:-1]) | (rows[1:] != rows[:-1])
    fraction, exponent = np.frexp((hashes[first] << np.uint64(BUCKET_BITS)).astype(np.float64) + 1)
    kept = ((2 * fraction - 1) * (1 << FRACTION_BITS)).astype(np.int64)
    out[rows[first], buckets[first]] = ((64 - np.minimum(exponent, 64)) << FRACTION_BITS) + kept + 1
    return out


def windows(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Keys of the windows of each small set; none for a set that can only be linked with its equals."""
    sizes = np.diff(offsets)
    sizes = np.where((sizes >= WINDOW) & (sizes <= WINDOWED * 100 // SIMILARITY), sizes, 0)
    # All windows of a set of 4 are the same.
    counts = np.where(sizes == WINDOW, 1, sizes)
    ends = np.cumsum(counts)
    place = np.arange(counts.sum()) - np.repeat(ends - counts, counts)
    first, size = np.repeat(offsets[:-1], counts), np.repeat(sizes, counts)
    keys = np.zeros(len(place), dtype=np.uint64)
    for k in range(WINDOW):
        keys += mix(hashes[first + (place + k) % size])
    return np.split(mix(keys), ends[:-1])


def sketch(docs: DataFrame, shingle: int, into: str = "sketch", keep: list[str] | None = None) -> DataFrame:
    """Add the size, an identifier, the registers and the windows of each whole text's shingle set."""

    def prepare() -> Callable[[pa.Array], pa.Array]:
        splitter = WordSplitter(WHITE_SPACE, fold_case=True)

        def work(texts: pa.Array) -> pa.Array:
            hashes, offsets = shingle_sets(splitter.split(texts), shingle)
            ids = np.zeros((len(texts), 2), dtype=np.uint64)
            filled = np.flatnonzero(np.diff(offsets))
            for k in range(2 if len(filled) else 0):
                ids[filled, k] = np.add.reduceat(mix(hashes + np.uint64(k + 1)), offsets[filled])
            binary = lambda rows: pa.array([row.tobytes() for row in rows], pa.binary())
            return pa.StructArray.from_arrays(
                [pa.array(np.diff(offsets)), binary(ids), binary(registers(hashes, offsets)), binary(windows(hashes, offsets))],
                names=SKETCH.names,
            )

        return work

    return map_texts(docs, "text", into, SKETCH, prepare, keep)


def _register_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(len(column), BUCKETS)


def bands(classes: DataFrame) -> DataFrame:
    """Rows ``band, id, size`` for every window of a small set, and every band of registers of a larger one that is not empty.

    Sets of sizes that can be linked with both a small and a larger one have both. How many bands a pair needs depends on the larger of its sets, so a set is cut for its own
    size and for that of the largest set it can be linked with.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mix(np.arange(1, BUCKETS + 1, dtype=np.uint64))
        for batch in batches:
            values = _register_rows(batch.column("registers")).astype(np.uint64)
            values = np.where(values, mix(values + weights), 0)
            ids, sizes = batch.column("id").to_numpy(), batch.column("size").to_numpy()
            own, largest = (
                np.minimum(np.searchsorted(BANDS, size // 4 + 1), len(BANDS) - 1) for size in (sizes, sizes * 100 // SIMILARITY)
            )
            keys, counts = text_bytes(batch.column("windows"))
            members = [pa.array(np.repeat(column, np.diff(counts) // 8)) for column in (ids, sizes)]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *members], names=["band", "id", "size"])
            for level, n in enumerate(BANDS):
                rows = np.flatnonzero((own <= level) & (level <= largest) & (sizes > WINDOWED))
                keys = np.add.reduceat(values[rows], np.arange(n) * BUCKETS // n, axis=1)
                filled = keys != 0
                keys = mix(keys + mix(np.arange(n, dtype=np.uint64) + np.uint64(64 * n))).view(np.int64)
                members = [pa.array(np.repeat(column[rows], filled.sum(axis=1))) for column in (ids, sizes)]
                yield pa.RecordBatch.from_arrays([pa.array(keys[filled]), *members], names=["band", "id", "size"])

    return classes.select("id", "size", "registers", "windows").mapInArrow(run, "band long, id long, size long")


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Similarity of sets by their registers, and the number of registers it rests on.

    The expected number of registers that agree by chance follows the approximation that was
    published with the sketch; 0.1699 is its constant.
    """
    used = np.count_nonzero(a | b, axis=1)
    equal = np.count_nonzero((a == b) & (a != 0), axis=1)
    larger, smaller = np.maximum(size_a, size_b), np.minimum(size_a, size_b)
    ratio = smaller / larger
    chance = 0.1699 * 2.0 ** (BUCKET_BITS - FRACTION_BITS) * 4 * ratio / (1 + ratio) ** 2
    return np.maximum(equal - chance, 0) / np.maximum(used, 1), used


def possible(similarity: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Whether sets of this estimated similarity can be linked."""
    least = SIMILARITY / 100
    return similarity >= least - MARGIN * np.sqrt(least * (1 - least) / np.maximum(used, 1))


def promising(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that their sketches don't rule out."""
    columns = [F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("registers").alias("registers_a")]
    pairs = join_on_hot_key(pairs, classes.select(*columns), "a")
    pairs = join_on_hot_key(pairs, classes.select("size", "registers", F.col("id").alias("b")), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            get = lambda name: batch.column(name).to_numpy()
            rows = (_register_rows(batch.column(name)) for name in ("registers_a", "registers"))
            kept = possible(*estimated_similarity(*rows, get("size_a"), get("size")))
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    return pairs.mapInArrow(run, "a long, b long")


def only_needed(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``texts`` without most of those whose id is not among ``ids``, so that few are shuffled.

    A bitmap of the needed ids' hashes, of ``BITMAP_WORDS`` numbers however many ids there
    are, goes to every executor. It lets some others pass, which the joins then drop.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(64 * BITMAP_WORDS))
    bit, word = (place % 64).cast("int"), F.floor(place / 64)
    ids = ids.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"))
    bitmap = F.broadcast(ids.groupBy("word").agg(F.bit_or("bits").alias("bits")))
    found = texts.withColumn("word", word).join(bitmap, "word")
    return found.where(F.getbit("bits", bit) == 1).select("id", "text")


def confirmed(pairs: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """Pairs ``a, b`` whose complete shingle sets are similar enough; ``texts`` has ``id, text``."""
    pairs = materialize(pairs)
    texts = only_needed(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    pairs = join_on_hot_key(pairs.select("a", "b"), texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    pairs = join_on_hot_key(pairs, texts.select(F.col("id").alias("b"), "text"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(WHITE_SPACE, fold_case=True)
        for batch in batches:
            similar = np.zeros(batch.num_rows, dtype=bool)
            for i in range(batch.num_rows):
                both = pa.concat_arrays([batch.column("text_a").slice(i, 1), batch.column("text").slice(i, 1)])
                hashes, offsets = shingle_sets(splitter.split(both), shingle)
                union = len(np.unique(hashes))
                similar[i] = 100 * (len(hashes) - union) >= SIMILARITY * union
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    return pairs.mapInArrow(run, "a long, b long")


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """Components (``id, component``) after adding links between them."""
    for end in ("a", "b"):
        labels = components.select(F.col("id").alias(end), F.col("component").alias(f"of_{end}"))
        links = join_on_hot_key(links, labels, end)
    merged = connected_components(links.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
    merged = merged.select(F.col("node").alias("component"), F.col("component").alias("whole"))
    joined = join_on_hot_key(components, merged, "component", "left")
    return materialize(joined.select("id", F.coalesce("whole", "component").alias("component")))


def _linked(data: np.ndarray, sizes: np.ndarray, components: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of components that have linked members, from the sets of one cell, one after the other in ``data``."""
    names, of = np.unique(components, return_inverse=True)
    # Members of one component need no comparison, so the largest component only meets the others.
    others = np.flatnonzero(of != np.bincount(of).argmax())
    _, column, counts = np.unique(data, return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    column, member = (np.cumsum(counts > 1) - 1)[column[shared]], np.repeat(np.arange(len(sizes)), sizes)[shared]
    order = np.argsort(column, kind="stable")
    column, member = column[order], member[order]
    common = np.zeros((len(others), len(sizes)), dtype=np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        present = np.zeros((len(sizes), column[part][-1] + 1 - first), dtype=np.float32)
        present[member[part], column[part] - first] = 1
        common += present[others] @ present.T
    common = common.astype(np.int64)
    a, b = np.nonzero(100 * common >= SIMILARITY * (sizes[others][:, None] + sizes - common))
    pairs = np.unique(np.stack([of[others[a]], of[b]]), axis=1)
    a, b = names[pairs[:, pairs[0] != pairs[1]]]
    return a, b


def links_between_components(members: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """Distinct pairs ``a, b`` of components with linked members in a common band.

    All members of a band are compared by their complete sets, but for those already in one component.
    """
    counts = members.groupBy("band").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    # Two members have been compared already, as one of them is the first of the band.
    members = materialize(join_on_hot_key(members, counts.where("n > 2 and low < high").select("band", "n"), "band"))

    blocks = F.when(F.col("n") <= CELL_MEMBERS, 1).otherwise(F.ceil(2 * F.col("n") / CELL_MEMBERS))
    own = F.pmod(F.xxhash64("id", "band"), blocks)
    cells = members.select("band", "id", "component", blocks.alias("blocks"), own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    cells = cells.where("own != other or blocks = 1").select("band", "id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def prepare() -> Callable[[pa.Array], pa.Array]:
        splitter = WordSplitter(WHITE_SPACE, fold_case=True)

        def work(texts: pa.Array) -> pa.Array:
            hashes, offsets = shingle_sets(splitter.split(texts), shingle)
            return pa.array([hashes[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())

        return work

    needed = only_needed(texts, members.select("id"))
    cells = join_on_hot_key(cells, map_texts(needed, "text", "set", BinaryType(), prepare, ["id"]), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in itertools.chain(batches, [None]):
            rows = [*(waiting.to_batches() if waiting else ()), *([batch] if batch else ())]
            if not rows:
                continue
            rows = pa.Table.from_batches(rows)
            keys = np.stack([rows.column(c).to_numpy() for c in ("band", "low", "high")])
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), rows.num_rows]
            if batch:  # the last cell may go on in the next batch
                waiting = rows.slice(edges[-2])
                edges.pop()
            data, offsets = text_bytes(rows.column("set").combine_chunks())
            components = rows.column("component").to_numpy()
            for first, last in zip(edges, edges[1:]):
                if (components[first:last] != components[first]).any():
                    hashes = data[offsets[first] : offsets[last]].view(np.uint64)
                    a, b = _linked(hashes, np.diff(offsets[first : last + 1]) // 8, components[first:last])
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    dealt = cells.select("band", "low", "high", "component", "set").repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
    return dealt.mapInArrow(run, "a long, b long").distinct()


def classes_by_similarity(classes: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """The component (``id, component``) of every class of equal sets; ``texts`` has ``id, text``."""
    members = materialize(bands(classes))
    first = members.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    # Only bands with several members matter from here on.
    shared = materialize(join_on_hot_key(members, first.select("band", "b"), "band"))
    pairs = shared.where("id != b").select(F.col("id").alias("a"), "b").distinct()
    links = confirmed(promising(pairs, classes), texts, shingle)
    components = _merged(classes.select("id", F.col("id").alias("component")), links)

    links = materialize(links_between_components(join_on_hot_key(shared.drop("b"), components, "id"), texts, shingle))
    return components if links.isEmpty() else _merged(components, links)


def link_near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked if their sets of sequences of ``shingle`` words (A-Z read as a-z, words cut at
    ASCII white space) are at least 80 % alike; ``component_id`` is the smallest id reachable
    over links. A NULL text, or one without words, has an empty set and is linked with nothing.
    A row without an id is linked with nothing and has no component. Rows with the same id are
    one document with several texts.
    """
    sketches = materialize(sketch(docs, shingle, keep=["doc_id"]).select("doc_id", "sketch.*"))
    filled = sketches.where("size > 0 and doc_id is not null")
    classes = materialize(
        filled.groupBy("set_id").agg(F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("size", "registers", "windows")))
    )
    components = classes_by_similarity(classes, docs.select(F.col("doc_id").alias("id"), "text"), shingle)
    labelled = join_on_hot_key(classes.select("set_id", "id"), components, "id").select("set_id", "component")
    joined = join_on_hot_key(sketches.drop("registers", "windows"), labelled, "set_id", "left")
    in_set = F.when(F.col("size") > 0, F.col("component"))
    return joined.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce(in_set, "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its group of near copies and whether it is the one that stays."""
    linked = link_near_duplicates(read_table(spark, tables_dir, "documents"))
    return linked.withColumn("kept", F.col("doc_id") == F.col("component_id"))
