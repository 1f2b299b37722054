"""Fill-in-the-middle training examples: the middle of a text moves behind its end.

A text is cut into prefix, middle and suffix. Each part gets a mark, and the parts are put
in one of two orders that both end with the middle, so a model learns to write it from what
surrounds it.

A whole batch of texts is rearranged at once. Every part moves as one piece, so its bytes
share one displacement. The change of displacement is noted where a part begins, the running
sum over the batch gives that of every byte, and a single scatter writes all outputs.
Restoring finds the marks, derives the same displacements and gathers the bytes back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lineloom.llm.words import free_name, slices, text_bytes
from lineloom.sources.tables import read_table

#: Marks of prefix, suffix and middle: one letter in angle brackets.
LETTERS = np.frombuffer(b"PSM", dtype=np.uint8)
MARK_BYTES = 3
#: Percentage of texts left as they are, and of the others that start with their suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

EXAMPLE = StructType(
    [
        StructField("form", StringType()),
        StructField("n_chars", LongType()),
        StructField("prefix_chars", LongType()),
        StructField("middle_chars", LongType()),
        StructField("output", StringType()),
    ]
)

# Displacements are computed for so many bytes at a time, however long a text is.
_BLOCK = 1 << 20


def draws(seed: int, doc_id: str = "doc_id") -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the document's id alone."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    digest = F.sha2(key.cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def displacements(starts: np.ndarray, moves: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """How far each of ``size`` bytes moves, where ``moves[i]`` holds from byte ``starts[i]`` on.

    Of parts that start at one byte all but the last are empty, and the last one's move counts.
    """
    changes, carried = np.diff(moves, prepend=0), 0
    for first in range(0, size, _BLOCK):
        last = min(first + _BLOCK, size)
        a, b = np.searchsorted(starts, [first, last])
        steps = np.zeros(last - first, dtype=np.int64)
        np.add.at(steps, starts[a:b] - first, changes[a:b])
        steps[0] += carried
        moved = np.cumsum(steps)
        carried = moved[-1]
        yield slice(first, last), moved + np.arange(first, last)


def find_marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where marks begin, and the text that each lies in."""
    at = np.flatnonzero(data == ord("<"))
    at = at[at + MARK_BYTES <= len(data)]
    at = at[(data[at + 2] == ord(">")) & np.isin(data[at + 1], LETTERS)]
    row = np.searchsorted(offsets, at, side="right") - 1
    inside = at + MARK_BYTES <= offsets[row + 1]
    return at[inside], row[inside]


def character_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Code points of each text."""
    counts, filled = np.zeros(len(offsets) - 1, dtype=np.int64), np.flatnonzero(np.diff(offsets))
    if len(filled):
        counts[filled] = np.add.reduceat((data & 0xC0) != 0x80, offsets[filled], dtype=np.int64)
    return counts


def byte_positions(data: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """First byte of each of the given code points, which are ascending and counted over all texts."""
    found, before = np.full(len(characters), len(data), dtype=np.int64), 0
    for first in range(0, len(data), _BLOCK):
        begins = np.flatnonzero((data[first : first + _BLOCK] & 0xC0) != 0x80)
        a, b = np.searchsorted(characters, [before, before + len(begins)])
        found[a:b] = first + begins[characters[a:b] - before]
        before += len(begins)
    return found


def _texts(data: np.ndarray, lengths: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    valid = None if missing is None else pa.array(~missing).buffers()[1]
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(data), valid)


def rearrange(texts: pa.Array, drawn: list[np.ndarray], plain_percent: int, suffix_first_percent: int) -> pa.Array:
    """An ``EXAMPLE`` per text, cut and ordered by its four drawn numbers."""
    data, offsets = text_bytes(texts)
    n = character_counts(data, offsets)
    plain = (n == 0) | (drawn[2] % 100 >= 100 - plain_percent)
    plain[find_marks(data, offsets)[1]] = True
    suffix_first = ~plain & (drawn[3] % 100 < suffix_first_percent)

    cuts = np.sort([drawn[0] % (n + 1), drawn[1] % (n + 1)], axis=0)
    at = byte_positions(data, (cuts + np.cumsum(n) - n).T.reshape(-1)).reshape(-1, 2).T
    # A cut behind a text's last code point is where the next text's bytes begin.
    first, second = np.where(cuts == n, offsets[1:], at)
    begin, end = offsets[:-1], offsets[1:]
    prefix, middle, suffix = first - begin, second - first, end - second

    lengths = end - begin + np.where(plain, 0, 3 * MARK_BYTES)
    out = np.cumsum(lengths) - lengths
    to_prefix = out + MARK_BYTES + np.where(suffix_first, suffix + MARK_BYTES, 0)
    to_suffix = out + MARK_BYTES + np.where(suffix_first, 0, prefix + MARK_BYTES)
    to_middle = out + 3 * MARK_BYTES + prefix + suffix
    moves = np.stack([to_prefix - begin, to_middle - first, to_suffix - second], axis=1)
    moves[plain] = (out - begin)[plain, None]

    output = np.empty(int(lengths.sum()), dtype=np.uint8)
    for part, target in displacements(np.stack([begin, first, second], axis=1).reshape(-1), moves.reshape(-1), len(data)):
        output[target] = data[part]
    for letter, starts in zip(LETTERS, (to_prefix, to_suffix, to_middle)):
        mark = starts[~plain] - MARK_BYTES
        output[mark], output[mark + 1], output[mark + 2] = ord("<"), letter, ord(">")
    form = np.select([plain, suffix_first], [PLAIN, SUFFIX_FIRST], PREFIX_FIRST)
    return pa.StructArray.from_arrays(
        [
            pa.array(form.tolist(), pa.string()),
            pa.array(n),
            pa.array(cuts[0], mask=plain),
            pa.array(cuts[1] - cuts[0], mask=plain),
            _texts(output, lengths),
        ],
        names=EXAMPLE.names,
    )


def put_back(outputs: pa.Array, plain: np.ndarray) -> pa.Array:
    """The texts that examples were made from; NULL where an example lacks its three marks."""
    data, offsets = text_bytes(outputs)
    at, row = find_marks(data, offsets)
    at, row = at[~plain[row]], row[~plain[row]]
    # Each mark's part ends with the next mark or with its text.
    ends = offsets[row + 1]
    ends[:-1] = np.where(row[1:] == row[:-1], at[1:], ends[:-1])
    found, sizes = np.zeros((len(outputs), 3), dtype=np.int64), np.zeros((len(outputs), 3), dtype=np.int64)
    for part, letter in enumerate((b"P", b"M", b"S")):
        own = data[at + 1] == letter[0]
        found[row[own], part] = at[own] + MARK_BYTES
        sizes[row[own], part] = (ends - at)[own] - MARK_BYTES
    broken = ~plain & ((np.bincount(row, minlength=len(outputs)) != 3) | (found == 0).any(axis=1))
    found[plain], sizes[plain] = offsets[:-1][plain, None], 0
    sizes[plain, 2] = np.diff(offsets)[plain]
    sizes[broken] = 0

    lengths = sizes.sum(axis=1)
    starts = np.cumsum(sizes.reshape(-1)) - sizes.reshape(-1)
    texts = np.empty(int(lengths.sum()), dtype=np.uint8)
    for part, source in displacements(starts, found.reshape(-1) - starts, len(texts)):
        texts[part] = data[source]
    return _texts(texts, lengths, broken)


def _map_slices(
    df: DataFrame, column: str, keep: list[str], name: str, result: StructType | StringType, work: Callable[[pa.RecordBatch], pa.Array]
) -> DataFrame:
    schema = StructType([*(df.schema[c] for c in keep), StructField(name, result)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), work(part)], names=[*keep, name])

    return df.mapInArrow(run, schema)


def fill_in_middle(
    docs: DataFrame,
    into: str = "example",
    seed: int = 1,
    plain_percent: int = PLAIN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add each whole text's training example as struct ``into`` (see ``EXAMPLE``).

    ``form`` is ``psm`` for ``<P>prefix<S>suffix<M>middle``, ``spm`` for
    ``<S>suffix<P>prefix<M>middle`` and ``plain`` for the text as it is. A NULL text counts as
    empty. Empty texts and those that hold a mark stay plain and have no cuts. Rows with the
    same id and text get the same example; a NULL id counts as an empty one. ``keep`` names
    the columns to return (default: all).
    """
    keep = docs.columns if keep is None else keep
    names = [free_name(docs, f"draw_{i}") for i in range(4)]
    drawn = docs.select(*dict.fromkeys([*keep, "text"]), *(d.alias(n) for d, n in zip(draws(seed), names)))

    def work(part: pa.RecordBatch) -> pa.Array:
        numbers = [part.column(n).to_numpy() for n in names]
        return rearrange(part.column("text"), numbers, plain_percent, suffix_first_percent)

    return _map_slices(drawn, "text", keep, into, EXAMPLE, work)


def restore(examples: DataFrame, example: str = "example", into: str = "restored") -> DataFrame:
    """Add the text that each example was made from, rebuilt from its ``output`` and ``form``.

    An output that lacks the marks its form asks for gives NULL.
    """
    form, output = free_name(examples, "form"), free_name(examples, "output")
    flat = examples.withColumns({form: F.col(f"{example}.form"), output: F.col(f"{example}.output")})

    def work(part: pa.RecordBatch) -> pa.Array:
        return put_back(part.column(output), np.array(part.column(form).to_pylist()) == PLAIN)

    return _map_slices(flat, output, examples.columns, into, StringType(), work)


def middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how its example was cut, and digests of the example and the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return restore(made).select(
        "doc_id",
        F.col("example.n_chars").alias("n"),
        "example.form",
        "example.prefix_chars",
        "example.middle_chars",
        F.sha2(F.col("example.output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"),
    )
