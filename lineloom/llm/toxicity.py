"""Toxic spans and document scores from a linear-chain conditional random field.

Each word is either plain or toxic. A word's features (the word and its beginnings) and the
state of its neighbours in the sentence decide how likely it is toxic; forward-backward
gives that probability exactly. A document scores as high as its most certainly toxic word,
and runs of words over one half are its offending spans.

Labels come per document. Words that many toxic and practically no clean documents use are
taken as the toxic words of the labelled documents, and the field is trained on those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from lineloom.llm.words import ASCII_PUNCTUATION, Words, WordSplitter, map_texts, mix, sequence_hashes
from lineloom.sources.tables import read_table

#: Labelled toxic and clean documents that the model is fitted on, and their largest size.
SAMPLE_TOXIC, SAMPLE_CLEAN = 1000, 2500
SAMPLE_TEXT_BYTES = 16 << 10
#: A chain ends with its sentence, or after this many words.
CHAIN_WORDS = 64
#: Lengths of the word beginnings used as features; inflected forms share them.
BEGINNINGS = (4, 5, 6, 7, 8)
#: A feature marks a word as toxic if this share of toxic documents has it, and at least so
#: many times the share of clean ones. By chance, so many toxic documents and no clean one
#: would have it with at most the given probability.
MARKER_SHARE, MARKER_RATIO, MARKER_CHANCE = 0.02, 20.0, 1e-3
#: Features of fewer documents than this are ignored.
LEAST_DOCUMENTS = 3

TABLE_BITS = 18
SENTENCE_ENDS = b".!?\n"

RESULT = StructType(
    [
        StructField("score", DoubleType()),
        StructField(
            "spans", ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))
        ),
    ]
)


def word_features(words: Words, values: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of each word's features, one array per feature."""
    yield words.hashes
    start, begun = words.starts, np.zeros(len(words), dtype=np.uint64)
    for k in range(max(BEGINNINGS)):
        at = start + k
        inside = at < words.ends
        byte = words.data[np.where(inside, at, start)]
        begun = np.where(inside, begun * np.uint64(0x100000001B3) + values[byte], begun)
        if k + 1 in BEGINNINGS:
            yield mix(begun + np.uint64(k))


def chains(words: Words, longest: int = CHAIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """First word of each chain, longest chain first, and how many chains have over t words."""
    ends = np.zeros(256, dtype=bool)
    ends[np.frombuffer(SENTENCE_ENDS, dtype=np.uint8)] = True
    sentence = np.cumsum(ends[words.data], dtype=np.int32)[words.starts]
    begins = np.ones(len(words), dtype=bool)
    begins[1:] = sentence[1:] != sentence[:-1]
    begins[words.rows[:-1][words.rows[:-1] < len(words)]] = True
    first = np.flatnonzero(begins)
    within = np.arange(len(words)) - np.repeat(first, np.diff(np.append(first, len(words))))
    starts = np.flatnonzero(within % longest == 0)
    lengths = np.diff(np.append(starts, len(words)))
    order = np.argsort(-lengths, kind="stable")
    return starts[order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")


@dataclass
class ToxicityModel:
    """Feature weights in a hash table, and the potentials of neighbouring states.

    ``follow[i, j]`` is the potential of state j after state i; 0 is plain, 1 toxic.
    """

    keys: np.ndarray = field(default_factory=lambda: np.zeros(1 << TABLE_BITS, dtype=np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << TABLE_BITS, dtype=np.float32))
    bias: float = -12.0
    follow: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))

    def evidence(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """How many times likelier each word's features are in the toxic state."""
        total = self.bias
        for row in features:
            slot = row >> np.uint64(64 - TABLE_BITS)
            total = total + np.where(self.keys[slot] == row, self.weights[slot], 0)
        return np.exp(np.clip(total, -30, 30))

    def odds(self, evidence: np.ndarray, starts: np.ndarray, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward odds of the toxic state; their product is the marginal odds.

        All chains advance together; ``alive[t]`` of them have over t words.
        """
        (pp, pt), (tp, tt) = self.follow
        forward, backward = np.array(evidence), np.ones_like(evidence)
        for t, n in enumerate(alive[1:], 1):
            at = starts[:n] + t
            before = forward[at - 1]
            forward[at] *= (pt + tt * before) / (pp + tp * before)
        for t in range(len(alive) - 2, -1, -1):
            at = starts[: alive[t + 1]] + t
            after = evidence[at + 1] * backward[at + 1]
            backward[at] = (tp + tt * after) / (pp + pt * after)
        return forward, backward

    def probabilities(self, words: Words, values: np.ndarray) -> np.ndarray:
        forward, backward = self.odds(self.evidence(word_features(words, values)), *chains(words))
        odds = forward * backward
        return odds / (1 + odds)


def _document_counts(
    features: Iterable[np.ndarray], row_of: np.ndarray, toxic: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Distinct features, each word's indexes into them, and the clean and toxic documents that have each.

    One feature of the words is worked on at a time, which bounds the memory this takes.
    """
    hashes, indexes, clean_with, toxic_with, before = [], [], [], [], 0
    for values in features:
        distinct, index = np.unique(values, return_inverse=True)
        pairs = np.unique(index * len(toxic) + row_of)
        found, by = pairs // len(toxic), toxic[pairs % len(toxic)]
        hashes.append(distinct)
        indexes.append((index + before).astype(np.int32))
        clean_with.append(np.bincount(found[~by], minlength=len(distinct)))
        toxic_with.append(np.bincount(found[by], minlength=len(distinct)))
        before += len(distinct)
    return np.concatenate(hashes), indexes, np.concatenate(clean_with), np.concatenate(toxic_with)


def without_copies(words: Words) -> np.ndarray:
    """Texts to keep so that a group of near copies counts about once, not once per copy.

    Of texts with the same smallest hash of three words in a row, the first is kept.
    """
    hashes, inside = sequence_hashes(words, 3)
    smallest = np.arange(len(words.counts), dtype=np.uint64)
    long = np.flatnonzero(words.counts >= 3)
    if len(long):
        hashes = np.append(np.where(inside, hashes, np.iinfo(np.uint64).max), [np.iinfo(np.uint64).max] * 2)
        smallest[long] = np.minimum.reduceat(hashes.astype(np.uint64), words.rows[long])
    return np.sort(np.unique(smallest, return_index=True)[1])


def train(texts: pa.Array, toxic: np.ndarray, steps: int = 25) -> ToxicityModel:
    """Fit the field to documents with one label each, by gradient ascent on its likelihood."""
    model = ToxicityModel()
    splitter = WordSplitter(ASCII_PUNCTUATION, fold_case=True)
    words = splitter.split(texts)
    single = without_copies(words)
    words, toxic = splitter.split(texts.take(pa.array(single))), toxic[single]
    if not len(words) or not toxic.any() or toxic.all():
        return model
    row_of = words.row_of()
    distinct, index, clean_with, toxic_with = _document_counts(word_features(words, splitter.values), row_of, toxic)
    toxic_share, clean_share = toxic_with / toxic.sum(), (clean_with + 0.5) / (~toxic).sum()
    marker = (toxic_share >= MARKER_SHARE) & (toxic_share >= MARKER_RATIO * clean_share) & (toxic.mean() ** toxic_with <= MARKER_CHANCE)
    label = np.logical_or.reduce([marker[row] for row in index]) & toxic[row_of]
    usable = clean_with + toxic_with >= LEAST_DOCUMENTS

    starts, alive = chains(words)
    linked = np.ones(len(words), dtype=bool)
    linked[starts] = False
    later = np.flatnonzero(linked)
    seen = np.bincount(2 * label[later - 1] + label[later], minlength=4)
    weights, bias, log_follow = np.zeros(len(distinct)), -4.0, np.zeros((2, 2))
    moment = np.zeros(len(distinct) + 5)
    for _ in range(steps):
        evidence = np.exp(np.clip(sum(weights[row] for row in index) + bias, -30, 30))
        model.follow = np.exp(log_follow)
        forward, backward = model.odds(evidence, starts, alive)
        odds = forward * backward
        error = label - odds / (1 + odds)
        before, after = forward[later - 1], evidence[later] * backward[later]
        (pp, pt), (tp, tt) = model.follow
        share = 1 / (pp + pt * after + before * (tp + tt * after))
        expected = np.array([pp * share.sum(), pt * (after @ share), tp * (before @ share), tt * ((before * after) @ share)])
        slope = np.concatenate(
            [
                sum(np.bincount(row, error, len(distinct)) for row in index) * usable - 0.01 * weights,
                [error.sum()],
                seen - expected,
            ]
        )
        # Each parameter's step shrinks with the slopes it has seen so far.
        moment += slope**2
        step = slope / np.sqrt(moment + 1e-9)
        weights += step[:-5]
        bias += step[-5]
        log_follow += 0.3 * step[-4:].reshape(2, 2)
        log_follow -= log_follow[0, 0]
    model.bias, model.follow = float(bias), np.exp(log_follow)
    # The strongest weight of a slot wins it.
    kept = np.flatnonzero(usable & (np.abs(weights) > 1e-3))
    kept = kept[np.argsort(np.abs(weights[kept]))]
    slots = distinct[kept] >> np.uint64(64 - TABLE_BITS)
    model.keys[slots], model.weights[slots] = distinct[kept], weights[kept]
    return model


def fit(docs: DataFrame, labels: DataFrame, n_toxic: int = SAMPLE_TOXIC, n_clean: int = SAMPLE_CLEAN) -> ToxicityModel:
    """Fit on at most ``n_toxic`` toxic and ``n_clean`` clean documents, drawn by the hash of their id.

    Only texts up to ``SAMPLE_TEXT_BYTES`` are drawn. A document labelled more than once
    counts as toxic if any label says so. Without labels of both classes the model finds
    nothing toxic.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    texts = docs.select("doc_id", "text").where(F.octet_length("text").between(1, SAMPLE_TEXT_BYTES))
    ids = texts.select("doc_id").join(labels, "doc_id")
    draw = lambda which, n: ids.where(which).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    drawn = draw("toxic", n_toxic).unionByName(draw("not toxic", n_clean)).distinct()
    sample = texts.join(F.broadcast(drawn), "doc_id").select("text", "toxic")
    # Copies of one text count once.
    sample = sample.toArrow().group_by("text").aggregate([("toxic", "max")]).sort_by("text").combine_chunks()
    if not sample.num_rows:
        return ToxicityModel()
    return train(sample["text"].chunk(0), sample["toxic_max"].to_numpy())


def score(docs: DataFrame, model: ToxicityModel, into: str = "toxicity", keep: list[str] | None = None) -> DataFrame:
    """Add each whole text's ``score`` (0 to 1) and toxic ``spans`` (character offsets, end exclusive).

    A NULL or empty text scores 0. ``keep`` names the columns to return (default: all).
    """

    def prepare() -> Callable[[pa.Array], pa.Array]:
        splitter = WordSplitter(ASCII_PUNCTUATION, fold_case=True)

        def work(texts: pa.Array) -> pa.Array:
            words = splitter.split(texts)
            likely = model.probabilities(words, splitter.values)
            best = np.zeros(len(texts))
            filled = np.flatnonzero(words.counts)
            if len(filled):
                best[filled] = np.maximum.reduceat(likely, words.rows[filled])
            return pa.StructArray.from_arrays([pa.array(best), _spans(texts, words, likely >= 0.5)], names=RESULT.names)

        return work

    return map_texts(docs, "text", into, RESULT, prepare, keep)


def _spans(texts: pa.Array, words: Words, toxic: np.ndarray) -> pa.Array:
    """Runs of toxic words as character offsets in their text."""
    row_of = words.row_of()
    joined = toxic[1:] & toxic[:-1] & (row_of[1:] == row_of[:-1])
    first = np.flatnonzero(toxic & ~np.concatenate([[False], joined])[: len(toxic)])
    last = np.flatnonzero(toxic & ~np.concatenate([joined, [False]])[: len(toxic)])
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    if len(first):
        # Characters before each byte: every byte but the continuation bytes of UTF-8 begins one.
        before = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        row_start = before[np.concatenate([[0], np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy())])]
        for row, a, b in zip(row_of[first], before[words.starts[first]], before[words.ends[last]]):
            spans[row].append({"start": a - row_start[row], "end": b - row_start[row]})
    return pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def fold(doc_id: str = "doc_id") -> Column:
    """One of five parts that a document belongs to, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four parts in five."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = fit(docs, labels.where(fold() != 0))
    return score(docs, model, keep=["doc_id"]).select(
        "doc_id",
        (fold() == 0).alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.spans").alias("spans"),
    )
