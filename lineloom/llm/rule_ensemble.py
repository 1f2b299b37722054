"""Quality scores from a sparse ensemble of readable rules.

Small decision trees are grown on statistics of labelled texts. Each path from a root to a
node is a rule: a conjunction of limits such as ``symbols > 0.08 AND words <= 400``. A
logistic regression with a lasso penalty weighs the rules and drops most of them, and what
is left compiles into one Spark column expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lineloom.llm.words import WHITE_SPACE, Words, WordSplitter, map_texts, mix, sequence_hashes
from lineloom.sources.tables import read_table

#: Labelled documents that the rules are learnt from, drawn by the hash of their id.
SAMPLE = 10_000
#: Trees, their depth, and the share of documents and statistics that each one sees.
TREES, DEPTH, SHARE = 40, 3, 0.5
#: Documents that a rule must hold for, and must not hold for.
LEAST_SUPPORT = 10
#: Weight of the lasso penalty against the mean loss of a document.
PENALTY = 0.002
#: Score from which on a document counts as good.
GOOD = 0.7

#: Statistics of a text; all but ``words`` are shares or means and 0 for a text without words.
STATISTICS = (
    "words",
    "word_bytes",
    "symbols",
    "capitals",
    "digits",
    "punctuation",
    "non_ascii",
    "words_per_line",
    "repeated_lines",
    "distinct_words",
    "repeated_triples",
    "doubled_words",
)
RESULT = StructType([StructField(name, DoubleType()) for name in STATISTICS])

_CLASSES = {
    "symbols": b"#*$%&|<>=~^_{}[]\\/@+",
    "capitals": bytes(range(65, 91)),
    "digits": bytes(range(48, 58)),
    "punctuation": b".,;:!?\"'()-",
    "non_ascii": bytes(range(128, 256)),
}
_BINS = 32


def _repeats(keys: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """In each text, how many of its keys equal an earlier one."""
    order = np.argsort(mix(keys ^ mix(rows.astype(np.uint64) + np.uint64(1))))
    same = (keys[order][1:] == keys[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    return np.bincount(rows[order][1:][same], minlength=n_rows)


def measure(texts: pa.Array, words: Words, lines: Words) -> pa.Array:
    """The ``STATISTICS`` of each text."""
    n, rows = words.counts, words.row_of()
    letters = np.bincount(rows, words.ends - words.starts, len(n))
    share = lambda part, whole: part / np.maximum(whole, 1)
    found = {"words": n, "word_bytes": share(letters, n)}
    # Bytes before each text, to count those of a class with one sum over all texts.
    edges = np.concatenate([[0], np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy())]).astype(np.int64)
    filled = np.flatnonzero(np.diff(edges))
    for name, members in _CLASSES.items():
        table = np.zeros(256, dtype=bool)
        table[np.frombuffer(members, dtype=np.uint8)] = True
        counts = np.zeros(len(n))
        if len(filled):
            counts[filled] = np.add.reduceat(table[words.data], edges[filled], dtype=np.int64)
        found[name] = share(counts, letters)
    triples, inside = sequence_hashes(words, 3)
    doubled = (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])
    found |= {
        "words_per_line": share(n, lines.counts),
        "repeated_lines": share(_repeats(lines.hashes, lines.row_of(), len(n)), lines.counts),
        "distinct_words": share(n - _repeats(words.hashes, rows, len(n)), n),
        "repeated_triples": share(_repeats(triples[inside], rows[: len(triples)][inside], len(n)), n),
        "doubled_words": share(np.bincount(rows[1:][doubled], minlength=len(n)), n),
    }
    return pa.StructArray.from_arrays([pa.array(found[s].astype(float)) for s in STATISTICS], names=list(STATISTICS))


def text_measures(docs: DataFrame, into: str = "measures", keep: list[str] | None = None) -> DataFrame:
    """Add the ``STATISTICS`` of each whole text as struct ``into``; a NULL text counts as empty."""

    def prepare() -> Callable[[pa.Array], pa.Array]:
        words, lines = WordSplitter(WHITE_SPACE), WordSplitter(b"\n")
        return lambda texts: measure(texts, words.split(texts), lines.split(texts))

    return map_texts(docs, "text", into, RESULT, prepare, keep)


@dataclass(frozen=True)
class Rule:
    """Limits of statistics, all of which must hold: ``over < value`` and ``value <= up_to``."""

    over: tuple[tuple[str, float], ...] = ()
    up_to: tuple[tuple[str, float], ...] = ()

    def narrowed(self, name: str, limit: float, above: bool) -> Rule:
        """This rule with one limit more; of two limits on one side the tighter one stays."""
        over, up_to = dict(self.over), dict(self.up_to)
        if above:
            over[name] = max(limit, over.get(name, -np.inf))
        else:
            up_to[name] = min(limit, up_to.get(name, np.inf))
        return Rule(tuple(sorted(over.items())), tuple(sorted(up_to.items())))

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        tests = [values[s] > x for s, x in self.over] + [values[s] <= x for s, x in self.up_to]
        return np.logical_and.reduce(tests)

    def sql(self, measures: str = "measures") -> str:
        """The rule as SQL text over the struct of statistics."""
        tests = [f"{measures}.{s} > {x!r}D" for s, x in self.over] + [f"{measures}.{s} <= {x!r}D" for s, x in self.up_to]
        return " AND ".join(tests)


@dataclass
class RuleEnsemble:
    """Rules with their weights; the score is the logistic function of their sum and ``bias``."""

    bias: float = 0.0
    weights: dict[Rule, float] = field(default_factory=dict)

    def score(self, measures: str = "measures") -> Column:
        total = F.lit(self.bias)
        for rule, weight in self.weights.items():
            total = total + F.when(F.expr(rule.sql(measures)), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def grow(
    bins: np.ndarray, limits: list[np.ndarray], good: np.ndarray, rows: np.ndarray, seen: np.ndarray, depth: int, path: Rule, rules: dict[Rule, None]
) -> None:
    """Split ``rows`` where it parts good from bad best, and collect the path to each new node.

    ``bins[i, s]`` is the number of ``limits[s]`` below statistic s of document i.
    """
    best = (1e-9, None, None)
    n, n_good = len(rows), good[rows].sum()
    if depth == 0 or n_good in (0, n):
        return
    for s in seen:
        below = np.cumsum(np.bincount(bins[rows, s], minlength=len(limits[s]) + 1))[:-1]
        good_below = np.cumsum(np.bincount(bins[rows, s], good[rows], len(limits[s]) + 1))[:-1]
        usable = (below >= LEAST_SUPPORT) & (n - below >= LEAST_SUPPORT)
        if usable.any():
            with np.errstate(divide="ignore", invalid="ignore"):
                pure = good_below**2 / below + (n_good - good_below) ** 2 / (n - below) - n_good**2 / n
            pure = np.where(usable, pure, 0)
            at = int(pure.argmax())
            best = max(best, (float(pure[at]), int(s), at), key=lambda found: found[0])
    _, s, at = best
    if s is None:
        return
    above = bins[rows, s] > at
    for side, part in ((False, rows[~above]), (True, rows[above])):
        node = path.narrowed(STATISTICS[s], float(limits[s][at]), side)
        rules[node] = None
        grow(bins, limits, good, part, seen, depth - 1, node, rules)


def lasso(holds: np.ndarray, good: np.ndarray, penalty: float, steps: int = 1500) -> tuple[float, np.ndarray]:
    """Bias and sparse weights of a logistic regression, by accelerated proximal gradient steps.

    Columns are centred and scaled, so that the penalty treats rare and common rules alike.
    """
    mean, scale = holds.mean(axis=0), holds.std(axis=0)
    x = (holds - mean) / scale
    step = 4 / (np.linalg.norm(x, 2) ** 2 / len(x) + 1)
    weights, bias = np.zeros(x.shape[1]), float(np.log((good.mean() + 1e-6) / (1 - good.mean() + 1e-6)))
    ahead, ahead_bias, pace = weights, bias, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead + ahead_bias, -30, 30))) - good
        moved = ahead - step * (x.T @ error) / len(x)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        moved_bias = ahead_bias - step * error.mean()
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, ahead_bias = moved + (pace - 1) / faster * (moved - weights), moved_bias + (pace - 1) / faster * (moved_bias - bias)
        weights, bias, pace = moved, moved_bias, faster
    return float(bias - (weights * mean / scale).sum()), weights / scale


def train(values: dict[str, np.ndarray], good: np.ndarray, seed: int = 7) -> RuleEnsemble:
    """Learn rules and weights; with labels of one kind only, every text gets their share."""
    good = good.astype(float)
    if not len(good):
        return RuleEnsemble()
    # One document more of each kind keeps the score of unseen texts off 0 and 1.
    share = (good.sum() + 1) / (len(good) + 2)
    constant = RuleEnsemble(float(np.log(share / (1 - share))))
    if good.all() or not good.any():
        return constant
    limits = [np.unique(np.quantile(values[s], np.linspace(0, 1, _BINS + 1)[1:-1], method="lower")) for s in STATISTICS]
    bins = np.stack([np.searchsorted(edges, values[s], side="left") for edges, s in zip(limits, STATISTICS)], axis=1)
    random, rules = np.random.default_rng(seed), {}
    for _ in range(TREES):
        rows = random.permutation(len(good))[: max(1, int(SHARE * len(good)))]
        seen = random.permutation(len(STATISTICS))[: max(1, int(SHARE * len(STATISTICS)))]
        grow(bins, limits, good, rows, seen, DEPTH, Rule(), rules)
    names = list(rules)
    if not names:
        return constant
    holds = np.stack([rule.holds(values) for rule in names], axis=1).astype(float)
    # Rules that hold for the same documents say the same; the first one stands for them.
    support = holds.sum(axis=0)
    usable = np.flatnonzero((support >= LEAST_SUPPORT) & (support <= len(good) - LEAST_SUPPORT))
    usable = usable[np.sort(np.unique(holds[:, usable], axis=1, return_index=True)[1])]
    if not len(usable):
        return constant
    bias, weights = lasso(holds[:, usable], good, PENALTY)
    return RuleEnsemble(bias, {names[i]: float(w) for i, w in zip(usable, weights) if abs(w) > 1e-6})


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> RuleEnsemble:
    """Learn from at most ``sample`` labelled documents, drawn by the hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). A document labelled more than
    once counts as good only if all labels say so. Only statistics reach the driver.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    ids = docs.select("doc_id").distinct().join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    drawn = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    rows = text_measures(drawn, keep=["doc_id", "good"]).select("doc_id", "good", "measures.*").orderBy("doc_id", *STATISTICS).toPandas()
    return train({s: rows[s].to_numpy() for s in STATISTICS}, rows["good"].to_numpy(dtype=bool))


def score(docs: DataFrame, model: RuleEnsemble, into: str = "quality", keep: list[str] | None = None) -> DataFrame:
    """Add the probability (0 to 1) that each whole text is good.

    It depends on the text alone, so equal texts score alike. A NULL text counts as empty.
    ``keep`` names the columns to return (default: all).
    """
    keep = docs.columns if keep is None else keep
    taken = {c.lower() for c in keep}
    measures = next(name for name in ("measures" + "_" * i for i in range(len(taken) + 1)) if name not in taken)
    return text_measures(docs, measures, keep).withColumn(into, model.score(measures)).drop(measures)


def fold(doc_id: str = "doc_id") -> Column:
    """One of four parts that a document belongs to, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of three parts in four."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = fit(docs, labels.where(fold() != 2))
    return score(docs, model, keep=["doc_id"]).select(
        "doc_id",
        (fold() == 2).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= GOOD).cast("int").alias("predicted"),
    )
