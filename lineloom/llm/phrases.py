"""Collocations: phrases of two to five words that occur together far more often than by chance.

Only the longest windows are counted: each word and up to four that follow it in its piece of
a sentence, padded where the piece ends. A ROLLUP over the columns of a window sums the
counts of ever shorter beginnings, and each beginning is a phrase with all its occurrences.
So no phrase length needs a pass of its own.

Most windows are unique, but a frequent phrase holds only frequent words, pairs and triples.
Their hashes are counted first, and a bit map of fixed size tells which may be frequent.
Windows end before the first word that makes them surely rare, which changes no frequent
phrase's count and leaves few distinct windows to shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineloom.llm.words import Words, WordSplitter, mix, slices
from lineloom.session import materialize
from lineloom.sources.tables import read_table

#: Characters that end a piece; no phrase reaches across them. Blanks and tabs part words.
BREAKS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
LONGEST = 5
#: Occurrences that a phrase needs, and phrases returned per language.
LEAST_COUNT, TOP = 100, 2000
#: A phrase goes if a longer one around it has at least this percentage of its occurrences.
ABSORBED_PERCENT = 100
#: Language of documents that name none.
UNKNOWN_LANGUAGE = "und"

# The filter has 2 ** FILTER_BITS bits (8 MB), built from rows of CHUNK_BITS bits.
FILTER_BITS, CHUNK_BITS = 26, 1 << 15
# Windows turned into text at a time, which bounds a task's memory on long texts.
_WINDOWS = 1 << 18
# Parts that the phrases of one language are dealt into.
PARTS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class PhraseWords:
    """The words of a slice of documents, with keys that tell languages apart."""

    def __init__(self, splitter: WordSplitter, texts: pa.Array, languages: pa.Array):
        self.words: Words = splitter.split(texts)
        self.in_word = splitter.in_word
        codes = languages.dictionary_encode()
        self.languages, self.language_of = codes.dictionary, codes.indices.to_numpy()[self.words.row_of()]
        seeds = [hashlib.blake2b(name.encode(), digest_size=8).digest() for name in self.languages.to_pylist()]
        self.keys = self.words.hashes
        if len(self.words):
            self.keys = mix(self.keys ^ np.frombuffer(b"".join(seeds), dtype=np.uint64)[self.language_of])
        # Whether a word and the next one lie in the same piece.
        breaks = np.flatnonzero(np.isin(self.words.data, np.frombuffer(BREAKS, dtype=np.uint8)))
        piece = np.searchsorted(breaks, self.words.starts)
        self.joined = piece[1:] == piece[:-1]
        edges = self.words.rows[1:-1]
        self.joined[edges[(edges > 0) & (edges < len(self.words))] - 1] = False

    def longer_keys(self, keys: np.ndarray) -> np.ndarray:
        """Keys of stretches that are one word longer than those of ``keys``."""
        following = self.keys[len(self.keys) - len(keys) + 1 :]
        return mix(keys[: len(following)] * np.uint64(0x9E3779B97F4A7C15) + following)

    def __len__(self) -> int:
        return len(self.words)


def _map_words(docs: DataFrame, schema: str, work) -> DataFrame:
    """Apply ``work`` to the words of each slice of documents; it yields record batches."""
    narrow = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(BREAKS + BLANKS, fold_case=True)
        for part in slices(batches, "text"):
            yield from work(PhraseWords(splitter, part.column("text"), part.column("lang")))

    return narrow.mapInArrow(run, schema)


def frequent_bits(docs: DataFrame, least: int, keys_of: Callable[[PhraseWords], np.ndarray]) -> np.ndarray:
    """A bit map of the keys that occur at least ``least`` times in all documents.

    Other keys may share a bit, so a set bit says "maybe" and a clear one "no".
    """

    def count(words: PhraseWords) -> Iterator[pa.RecordBatch]:
        keys, n = np.unique(keys_of(words), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    counted = _map_words(docs, "key long, n long", count).groupBy("key").agg(F.sum("n").alias("n"))
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    chunks = (
        counted.where(F.col("n") >= least)
        .groupBy(F.floor(slot / CHUNK_BITS).alias("chunk"))
        .agg(F.bitmap_construct_agg(slot % CHUNK_BITS).alias("bits"))
    )
    bits = np.zeros(((1 << FILTER_BITS) // CHUNK_BITS, CHUNK_BITS // 8), dtype=np.uint8)
    for row in chunks.collect():
        bits[row.chunk] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits.reshape(-1)


def _maybe_frequent(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def maybe_frequent_stretches(words: PhraseWords, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each word, and each pair from it on, may be frequent, and the keys of all triples."""
    pairs = words.longer_keys(words.keys)
    one, two = _maybe_frequent(bits, words.keys), words.joined & _maybe_frequent(bits, pairs)
    return one, two, words.longer_keys(pairs)


def longest_windows(docs: DataFrame, least: int) -> DataFrame:
    """Counts of padded windows: ``lang``, ``window`` (words joined by a blank) and ``n``.

    A window has up to ``LONGEST`` words and ends before what is surely rare. Words that are
    themselves rare begin an empty window, so the counts of a language add up to its words.
    """
    short = frequent_bits(docs, least, lambda w: np.concatenate([w.keys, w.longer_keys(w.keys)[w.joined]]))

    def triples_of_pairs(words: PhraseWords) -> np.ndarray:
        _, two, triples = maybe_frequent_stretches(words, short)
        return triples[two[1:] & two[:-1]]

    long = frequent_bits(docs, least, triples_of_pairs)

    def windows(words: PhraseWords) -> Iterator[pa.RecordBatch]:
        if not len(words):
            return
        within, two, triples = maybe_frequent_stretches(words, short)
        three = two[1:] & two[:-1] & _maybe_frequent(long, triples)
        length = within.astype(np.int64)
        for k in range(1, LONGEST):
            # The next word joins if the last two or three words may be frequent.
            goes_on = two if k == 1 else three[k - 2 :]
            within = within & np.append(goes_on, np.zeros(len(words), dtype=bool))[: len(words)]
            length += within
        # The words again in lower case, each followed by one blank: a window is a stretch of this text.
        found = words.words
        sizes = found.ends - found.starts
        begins = np.cumsum(sizes + 1) - sizes - 1
        line = np.full(int(sizes.sum() + len(sizes)), ord(" "), dtype=np.uint8)
        letters = np.ones(len(line), dtype=bool)
        letters[begins + sizes] = False
        line[letters] = _LOWER[found.data[words.in_word[found.data]]]
        last = np.arange(len(words)) + np.maximum(length, 1) - 1
        stretch = np.where(length > 0, begins[last] + sizes[last] - begins, 0)
        for a in range(0, len(words), _WINDOWS):
            cut = stretch[a : a + _WINDOWS]
            offsets = np.concatenate([[0], np.cumsum(cut)])
            source = np.repeat(begins[a : a + _WINDOWS] - offsets[:-1], cut) + np.arange(offsets[-1])
            text = pa.LargeStringArray.from_buffers(len(cut), pa.py_buffer(offsets), pa.py_buffer(line[source]))
            table = pa.table({"lang": pa.array(words.language_of[a : a + _WINDOWS]), "window": text})
            counted = table.group_by(["lang", "window"]).aggregate([([], "count_all")]).combine_chunks()
            lang = words.languages.take(counted["lang"].chunk(0))
            yield pa.RecordBatch.from_arrays(
                [lang, counted["window"].chunk(0).cast(pa.string()), counted["count_all"].chunk(0)], names=["lang", "window", "n"]
            )

    return _map_words(docs, "lang string, window string, n long", windows).groupBy("lang", "window").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Occurrences ``f`` of all phrases of 1 to ``LONGEST`` words with at least ``least``.

    Columns ``lang, phrase, size, f``; ``size`` is the number of words. The row of size 0 holds
    the number of words of the language.
    """
    columns = [f"w{i + 1}" for i in range(LONGEST)]
    parts = F.split("window", " ", -1)
    windows = longest_windows(docs, least).select(
        "lang", "n", *(F.nullif(F.get(parts, F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(columns))
    )
    # Summed out columns are NULL, and so is the padding; the grouping id tells them apart.
    rolled = windows.rollup("lang", *columns).agg(F.sum("n").alias("f"), F.grouping_id().alias("summed_out"))
    size = LONGEST - F.bit_count("summed_out")
    filled = reduce(lambda a, b: a + b, (F.col(c).isNotNull().cast("int") for c in columns))
    return rolled.where((size == filled) & ((F.col("f") >= least) | (size == 0))).select(
        "lang", F.concat_ws(" ", *columns).alias("phrase"), size.cast("int").alias("size"), "f"
    )


def collocations(
    docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, absorbed_percent: int = ABSORBED_PERCENT
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. A phrase with ``a``
    occurrences is cut into two parts with ``l`` and ``r``. Its score is how many times more
    often the parts meet than by chance, in thousandths: ``floor(1000 * a * n / (l * r))``, with
    ``n`` words in the language. The cut with the lowest score counts, the earliest of equal
    ones. Phrases that a longer one absorbs are left out. Ties in rank go to the more frequent
    phrase, then to the first in byte order.

    A NULL text has no words, a NULL language is ``und``, repeated rows count each, and an
    empty table gives no rows.
    """
    counts = materialize(phrase_counts(docs, least))
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS)).cast("int")
    phrases = counts.where("size >= 2").withColumnRenamed("f", "a").withColumn("part", part)
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "*",
        F.expr("substring_index(phrase, ' ', cut)").alias("first"),
        F.expr("substring_index(phrase, ' ', cut - size)").alias("rest"),
    )
    # A language may hold most phrases, so they are dealt into parts; each part gets the language's total.
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    total = counts.where("size = 0").select("lang", F.col("f").alias("n"), parts)
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    exact = lambda name: F.col(name).cast("decimal(38,0)")
    scored = (
        cuts.join(first, ["lang", "first"])
        .join(rest, ["lang", "rest"])
        .join(total, ["lang", "part"])
        .withColumns({"chance": exact("l") * exact("r"), "met": exact("a") * exact("n") * 1000})
        .groupBy("lang", "part", "phrase", "a", "n")
        .agg(F.min(F.struct(F.expr("met div chance").alias("score"), "cut", "l", "r")).alias("best"))
    )
    # One word more is enough: what a still longer phrase absorbs, the phrase between them does too.
    around = (
        phrases.where("size >= 3")
        .select(
            "lang",
            F.col("a").alias("longer"),
            F.explode(F.expr("array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))")).alias("phrase"),
        )
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    left = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a"))
    )
    order = [F.desc("best.score"), F.desc("a"), F.asc("phrase")]
    # The best of each part are ranked together, which are at most ``PARTS * top`` rows.
    best = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    ranked = best.where(F.col("rank") <= top).withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
