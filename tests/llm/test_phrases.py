"""Collocations against a count of every phrase, on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from lineloom.llm import phrases


def expected(docs, least, top, absorbed=100):
    count, total = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    found = {}
    for (lang, *words), a in candidates.items():
        if any(
            longer[0] == lang and b * 100 >= absorbed * a and any(list(longer[i : i + len(words)]) == words for i in range(1, len(longer)))
            for longer, b in candidates.items()
            if len(longer) > len(words) + 1
        ):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = count[lang, *words[:k]], count[lang, *words[k:]]
            cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)
    }


def invented(seed, n=120):
    pick = random.Random(seed)
    words = ["a", "B", "b", "c", "New", "york", "é", "ÉÉ", "x-y", "😀"]
    joints = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\x0b", " ! ", " "]
    texts = ["".join(pick.choice(words) + pick.choice(joints) for _ in range(pick.randint(0, 60))) for _ in range(n)]
    return [(t, pick.choice(["en", "en", "de", None, "und", ""])) for t in texts] + [(None, "en"), ("", None), (" , ", "fr")] + [(texts[0], "en")] * 3


@pytest.mark.parametrize("seed, least, top, absorbed", [(1, 3, 1000, 100), (2, 5, 7, 100), (3, 4, 1000, 60)])
def test_collocations_equal_a_full_count(spark, monkeypatch, seed, least, top, absorbed):
    # Few windows at a time, so that texts are cut into several batches.
    monkeypatch.setattr(phrases, "_WINDOWS", 50)
    rows = invented(seed)
    docs = spark.createDataFrame([(t, lang, 1, "w") for t, lang in rows], "text string, lang string, n int, w1 string").repartition(3)
    found = phrases.collocations(docs, least, top, absorbed).collect()
    assert {tuple(r) for r in found} == expected(rows, least, top, absorbed) and len(found) == len(set(found)) > 0


def test_scores_beyond_64_bits(spark):
    counts = spark.sql("select cast(4e12 as decimal(38,0)) * cast(9e15 as decimal(38,0)) * 1000 as met, cast(7e12 as decimal(38,0)) * cast(5e12 as decimal(38,0)) as chance")
    assert counts.selectExpr("met div chance as score").first().score == 1000 * 4 * 10**12 * 9 * 10**15 // (35 * 10**24)


def test_empty_table_and_long_text(spark):
    schema = "text string, lang string"
    assert phrases.collocations(spark.createDataFrame([], schema)).collect() == []
    # A made-up text of about 4 MB.
    text = "one two three. " * 280_000
    found = phrases.collocations(spark.createDataFrame([(text, "en")], schema)).collect()
    assert [(r.phrase, r.a, r.n) for r in found] == [("one two three", 280_000, 840_000)]
