"""Quality filtering by weak supervision.

Each rule looks at one statistic of a document and votes good, bad, or abstains. No rule is
trusted beforehand: expectation-maximisation over the counts of vote patterns estimates how
often good and bad documents get each vote, and every document gets the probability that it
is good given all its votes. That replaces a filter in which every rule must pass.

Everything that touches documents is a built-in DataFrame function. Only the counts of vote
patterns, of which there are at most 3 ** rules, reach the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lineloom.llm.words import free_name
from lineloom.session import materialize
from lineloom.sources.tables import read_table

#: Documents with fewer words, or a larger percentage of repeated ones, are never kept.
LEAST_WORDS, MOST_REPEATED = 50, 50

#: Rules as (measure, good up to, bad above); in between the rule abstains. Several rules look at
#: each kind of fault: whether they agree is what tells reliable rules from unreliable ones.
RULES = {
    "word_length": ("word_chars / n_words", 9.0, 12.0),
    "symbols": ("n_symbols / n_words", 0.02, 0.1),
    "symbol_runs": ("n_symbol_runs / n_words", 0.02, 0.1),
    "other_characters": ("n_other / word_chars", 0.06, 0.1),
    "repeated_lines": ("n_dup_lines / n_lines", 0.1, 0.5),
    "repeated_words": ("n_repeat_words / n_words", 0.1, 0.5),
    "shouting": ("n_capitals / word_chars", 0.1, 0.4),
}

#: Shares of good and of bad documents that a rule objects to, before anything is known about it.
FIRST_GUESS = {True: 0.02, False: 0.4}


def text_statistics(docs: DataFrame, into: str = "statistics") -> DataFrame:
    """Add counts over each whole text as struct ``into``; a NULL text has no words.

    ``n_words`` and ``word_chars``: words (anything but ASCII white space) and the characters
    in them; ``n_symbols``: characters of ``#*$%&|<>``; ``n_symbol_runs``: stretches of them;
    ``n_other``: characters that are no letters, marks, digits or white space; ``n_capitals``: capital letters;
    ``n_lines`` and ``n_dup_lines``: lines with a word, and those equal to an earlier one;
    ``n_repeat_words``: words in sequences of three that occur more than once in the text.
    """
    words, lines, windows = (free_name(docs, n) for n in ("words", "lines", "windows"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    count = lambda pattern: F.char_length(F.regexp_replace(text, pattern, "")).cast("long")
    cut = docs.withColumns(
        {
            words: F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""),
            lines: F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    n = F.size(words)
    following = lambda k: F.slice(words, k, F.greatest(n, F.lit(1)))
    triples = F.slice(F.arrays_zip(following(1), following(2), following(3)), 1, F.greatest(n - 2, F.lit(0)))
    cut = cut.withColumn(windows, F.transform(triples, lambda triple: F.xxhash64(triple)))
    long = lambda c: c.cast("long")
    return cut.withColumn(
        into,
        F.struct(
            long(n).alias("n_words"),
            long(F.char_length(F.array_join(words, ""))).alias("word_chars"),
            count(r"[^#*$%&|<>]+").alias("n_symbols"),
            long(F.regexp_count(text, F.lit(r"[#*$%&|<>]+"))).alias("n_symbol_runs"),
            count(r"[\p{L}\p{M}\p{N}\x20\x09-\x0D]+").alias("n_other"),
            count(r"\P{Lu}+").alias("n_capitals"),
            long(F.size(lines)).alias("n_lines"),
            long(F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            # Most texts repeat nothing, which a set of their windows tells at once.
            F.when(F.size(F.array_distinct(windows)) < F.size(windows), long(_repeated_words(F.col(windows))))
            .otherwise(0)
            .alias("n_repeat_words"),
        ),
    ).drop(words, lines, windows)


def _repeated_words(windows: Column) -> Column:
    """Number of words in windows of three that occur more than once.

    Sorted with their positions, equal windows are neighbours.
    """
    placed = F.transform(windows, lambda window, place: F.struct(window.alias("window"), place.alias("place")))
    ordered = F.sort_array(placed)
    pairs = F.arrays_zip(ordered.alias("a"), F.slice(ordered, 2, F.size(windows)).alias("b"))
    equal = F.filter(pairs, lambda p: p["a"]["window"] == p["b"]["window"])
    starts = F.array_distinct(F.flatten(F.transform(equal, lambda p: F.array(p["a"]["place"], p["b"]["place"]))))
    return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda s: F.array(s, s + 1, s + 2)))))


def votes(statistics: str = "statistics") -> dict[str, Column]:
    """Each rule's vote; a rule abstains where its measure has no value."""
    named = lambda measure: reduce(lambda a, b: a / b, (F.col(f"{statistics}.{n}") for n in measure.split(" / ")))
    guarded = lambda measure: F.when(F.col(f"{statistics}.n_words") > 0, named(measure))
    return {
        rule: F.when(guarded(measure) <= good, "good").when(guarded(measure) > bad, "bad").otherwise("none")
        for rule, (measure, good, bad) in RULES.items()
    }


def estimate(patterns: list[Row], rounds: int = 100) -> tuple[float, dict[str, dict[str, float]]]:
    """Log-odds of a good document, before any vote and for each vote of each rule.

    ``patterns`` are rows of one vote per rule and a ``count``. Each round asks how likely the
    documents of each pattern are good, and then how often each rule objects to good and to bad
    ones. An abstention says nothing. Every count starts with a few documents that follow the
    first guess, so a rule that never votes, or a corpus without bad documents, leaves finite odds.
    """
    share, objects = 0.9, {rule: dict(FIRST_GUESS) for rule in RULES}

    def chance(rule: str, good: bool, vote: str) -> float:
        return {"bad": objects[rule][good], "good": 1 - objects[rule][good], "none": 1.0}[vote]

    for _ in range(rounds):
        total = {True: 9.0, False: 1.0}
        cast = {(rule, good): [10 * FIRST_GUESS[good], 10.0] for rule in RULES for good in FIRST_GUESS}
        for pattern in patterns:
            joint = {g: s * math.prod(chance(r, g, pattern[r]) for r in RULES) for g, s in ((True, share), (False, 1 - share))}
            for good in FIRST_GUESS:
                part = pattern["count"] * joint[good] / sum(joint.values())
                total[good] += part
                for rule in RULES:
                    cast[rule, good][0] += part * (pattern[rule] == "bad")
                    cast[rule, good][1] += part * (pattern[rule] != "none")
        share = total[True] / sum(total.values())
        objects = {rule: {good: cast[rule, good][0] / cast[rule, good][1] for good in FIRST_GUESS} for rule in RULES}
    return math.log(share / (1 - share)), {
        rule: {vote: math.log(chance(rule, True, vote) / chance(rule, False, vote)) for vote in ("good", "bad", "none")}
        for rule in RULES
    }


def judge(docs: DataFrame, statistics: str = "statistics", into: str = "p_good") -> DataFrame:
    """Add the probability that each document is good, given what its rules vote.

    ``docs`` is read twice: to count the vote patterns and to judge. Documents without words
    get no votes and so the overall share of good documents.
    """
    cast = votes(statistics)
    patterns = docs.select(*(v.alias(rule) for rule, v in cast.items())).groupBy(*cast).agg(F.count("*").alias("count"))
    prior, odds = estimate(patterns.collect())
    evidence = F.lit(prior)
    for rule, vote in cast.items():
        by_vote = F.create_map(*(F.lit(x) for pair in odds[rule].items() for x in pair))
        evidence = evidence + by_vote[vote]
    return docs.withColumn(into, 1 / (1 + F.exp(-evidence)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its statistics and whether it is kept."""
    counted = materialize(text_statistics(read_table(spark, tables_dir, "documents")).select("doc_id", "statistics"))
    s = F.col("statistics")
    failed = (s.n_words < LEAST_WORDS) | (100 * s.n_repeat_words > MOST_REPEATED * s.n_words)
    return judge(counted).select(
        "doc_id",
        *(s[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"),
        (~failed & (F.col("p_good") >= 0.5)).alias("kept"),
        "p_good",
    )
