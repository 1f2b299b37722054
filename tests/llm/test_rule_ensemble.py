"""Quality rules: statistics against plain counts, compiled rules, and accuracy on held-out documents."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lineloom.llm import rule_ensemble
from lineloom.llm.rule_ensemble import Rule

# Made up for these tests.
TEXTS = [None, "", " \n ", "one", "A b a. b a b\nA b a. b\n\nA b a. b\n", "SHOUT & 12 é%% no no no", "w x y z " * 60_000, "one"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept", 0.5) for i, t in enumerate(TEXTS)], "doc_id long, text string, measures string, good double")


def test_statistics_equal_plain_counts(docs):
    for row in rule_ensemble.text_measures(docs, "found").collect():
        text, found = TEXTS[row.doc_id] or "", row.found
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), re.findall(r"[^\n]+", text)
        size = max(1, sum(len(w.encode()) for w in words))
        triples = list(zip(words, words[1:], words[2:]))
        again = lambda items: len(items) - len(Counter(items))
        expected = {
            "words": len(words),
            "word_bytes": sum(len(w.encode()) for w in words) / max(1, len(words)),
            "symbols": len(re.findall(r"[#*$%&|<>=~^_{}\[\]\\/@+]", text)) / size,
            "capitals": len(re.findall("[A-Z]", text)) / size,
            "digits": len(re.findall("[0-9]", text)) / size,
            "non_ascii": sum(b > 127 for b in text.encode()) / size,
            "words_per_line": len(words) / max(1, len(lines)),
            "repeated_lines": again(lines) / max(1, len(lines)),
            "distinct_words": len(set(words)) / max(1, len(words)),
            "repeated_triples": again(triples) / max(1, len(words)),
            "doubled_words": sum(a == b for a, b in zip(words, words[1:])) / max(1, len(words)),
        }
        assert {name: found[name] for name in expected} == pytest.approx(expected)


def test_compiled_rules_equal_their_sum(docs):
    rules = {Rule((("words", 1.0),), (("symbols", 0.1),)): 1.5, Rule(up_to=(("words", 0.0),)): -2.0}
    model = rule_ensemble.RuleEnsemble(0.25, rules)
    for row in rule_ensemble.score(rule_ensemble.text_measures(docs, "found"), model).collect():
        total = 0.25 + 1.5 * (row.found.words > 1 and row.found.symbols <= 0.1) - 2.0 * (row.found.words <= 0)
        assert row.quality == pytest.approx(1 / (1 + np.exp(-total))) and row.measures == "kept"


def test_learns_a_conjunction_and_little_else():
    random = np.random.default_rng(3)
    values = {s: random.random(3000) for s in rule_ensemble.STATISTICS}
    good = ~((values["symbols"] > 0.6) & (values["words"] <= 0.5))
    model = rule_ensemble.train(values, good)
    total = model.bias + sum(w * rule.holds(values) for rule, w in model.weights.items())
    assert ((total > 0) == good).mean() > 0.95
    strongest = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {s for s, _ in strongest.over + strongest.up_to} >= {"symbols", "words"}
    assert len(model.weights) < 120


def test_labels_of_one_kind_or_none(spark, docs):
    labels = spark.createDataFrame([(i, 1) for i in range(5)] + [(None, 0), (6, None)], "doc_id long, quality int")
    for known, low, high in ((labels, 0.8, 0.99), (labels.limit(0), 0.5, 0.5)):
        scores = {r.quality for r in rule_ensemble.score(docs, rule_ensemble.fit(docs, known)).collect()}
        assert len(scores) == 1 and low <= scores.pop() <= high
    assert rule_ensemble.score(docs.limit(0), rule_ensemble.RuleEnsemble()).collect() == []


def test_accuracy_on_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = rule_ensemble.quality_scores(spark, tables)
    labelled = scores.where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    right = labelled.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")).alias("share"))
    assert all(r.share > 0.97 for r in right.collect())
    assert scores.where("score is null or score not between 0 and 1").isEmpty()
