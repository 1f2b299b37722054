"""Operators on single texts, against plain re-computation on small invented documents."""

import os
import re
from collections import Counter

import numpy as np
import pytest
import regex
import tiktoken

from lineloom.llm import decontamination, main_text, personal_data, quality, tokens, toxicity

# Made up for these tests: NULL, empty, blank and very long texts, repeats, and numbers that
# look like personal data.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Mail a.b@mail.example.com or +1 (343) 555-6039; card 4111 1111 1111 1111, ip 10.0.0.1 and 10.0.0.999",
    "the same line\nthe same line\n###\nthe same line again",
    "é ü 😀 <|endoftext|>  two  spaces \x1c x\r\n",
    " ".join(f"w{i % 700}" for i in range(20_000)),
    "one",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, score long")


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_tokens_equal_those_of_the_reference_encoder(docs):
    pieces = tokens.default_ranks()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    expected = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={}
    )
    got = by_id(tokens.decode(tokens.encode(docs, pieces), pieces))
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == expected.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()


def test_ranks_must_count_up_from_zero(tmp_path):
    path = tmp_path / "ranks"
    path.write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="count up"):
        tokens.read_ranks(str(path))


def test_statistics_of_texts(docs):
    got = by_id(quality.text_statistics(docs))
    for i, text in enumerate(TEXTS):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {
            i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)
        }
        s = got[i].statistics
        assert (s.n_words, s.word_chars) == (len(words), sum(map(len, words)))
        assert s.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert s.n_symbol_runs == len(re.findall(r"[#*$%&|<>]+", text))
        assert s.n_other == len(regex.findall(r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]", text))
        assert (s.n_dup_lines, s.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))


def test_accuracies_of_rules_are_found_from_their_votes():
    # Made-up votes of 20,000 documents, one in five bad. The last rule objects at random.
    objects = {rule: (0.02, 0.6) for rule in quality.RULES} | {"word_length": (0.05, 0.9), "shouting": (0.3, 0.3)}
    random = np.random.default_rng(8)
    bad = random.random(20_000) < 0.2
    cast = {r: np.where(random.random(len(bad)) < np.where(bad, of_bad, of_good), "bad", "good") for r, (of_good, of_bad) in objects.items()}
    patterns = [dict(zip(cast, p)) | {"count": n} for p, n in Counter(zip(*cast.values())).items()]
    prior, odds = quality.estimate(patterns)
    assert prior == pytest.approx(np.log(4), abs=0.1)
    for rule, (of_good, of_bad) in objects.items():
        assert odds[rule]["bad"] == pytest.approx(np.log(of_good / of_bad), abs=0.2)
        assert odds[rule]["good"] == pytest.approx(np.log((1 - of_good) / (1 - of_bad)), abs=0.2)
    score = lambda *objecting: prior + sum(odds[r]["bad" if r in objecting else "good"] for r in odds)
    # One unreliable objection rejects nothing, several reliable ones do.
    assert score("shouting") > 0 and score("symbols") > 0 > score("word_length", "symbols", "symbol_runs", "repeated_words")


def test_rules_that_never_vote_leave_finite_odds():
    silent = {rule: "none" for rule in quality.RULES} | {"count": 1000}
    for patterns in ([], [silent]):
        prior, odds = quality.estimate(patterns)
        assert prior > 0 and all(np.isfinite(x) for votes in odds.values() for x in votes.values())


def test_personal_data_follows_the_patterns(docs):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    random = np.random.default_rng(5)
    invented = ["".join(random.choice(list("0123456789..  --+()@@ab"), 40)) for _ in range(3000)]
    for text in [*invented, *(t or "" for t in TEXTS)]:
        expected = {
            (kind, m.start(), m.end())
            for kind, pattern in patterns.items()
            for m in re.finditer(pattern, text)
            if kind == "email" or personal_data.is_valid(kind, m.group())
        }
        found = personal_data.find_mentions(text)
        assert {(personal_data.KINDS[m.kind], m.start, m.end) for m in found if m.kind != personal_data.NONE} == expected


def test_a_number_known_once_is_known_everywhere(spark):
    text = "call +1 (343) 555-6039 now, later 1 (343) 555-6039; order 12345678"
    model = personal_data.learn([text] * 5 + ["order 12345678 and 87654321"] * 50)
    docs = spark.createDataFrame([(text,), (None,)], "text string")
    assert [r.text for r in personal_data.redact(docs, model).collect()] == ["call [phone] now, later [phone]; order 12345678", None]


def test_a_number_known_once_is_known_in_a_long_document():
    # Made-up phone number.
    model = personal_data.SkipChain({"10 digits": np.array([0, 0, 0, 0.8, 0])})
    document = personal_data.find_mentions("+3435556039" + " and 3435556039" * 60)
    other = personal_data.find_mentions("3435556039, 3435556039")
    model.label([document, other])
    assert [m.kind for m in document] == [personal_data.KINDS.index("phone")] * 61
    assert [m.kind for m in other] == [personal_data.NONE] * 2


def test_a_card_number_is_known_with_other_separators():
    # Made-up text with a card number reserved for tests.
    document = personal_data.find_mentions("4111 1111 1111 1111, 4111.1111.1111.1111 or 4111  1111  1111  1111; 1)2.345.678.90")
    personal_data.SkipChain().label([document])
    assert [m.kind for m in document] == [personal_data.KINDS.index("card")] * 3 + [personal_data.NONE]


def test_contamination_by_small_and_large_benchmarks(spark):
    # Made-up benchmark items, one of them shorter than a window.
    passage = " ".join(f"p{i}" for i in range(20))
    items = spark.createDataFrame([(1, passage), (2, "short item"), (3, None), (2, "short item")], "item_id long, text string")
    rows = [(0, f"x {passage.upper()}, y"), (1, "a SHORT, item b"), (2, "short x item"), (3, None), (4, " ".join(passage.split()[:12]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (decontamination.BLOCK_BYTES, 80):
        got = by_id(decontamination.find_contamination(docs, items, block_bytes=size))
        assert [len(got[i].contamination.hit_words) for i in range(5)] == [20, 2, 0, 0, 0]
        assert [got[i].contamination.item_ids for i in range(3)] == [["1"], ["2"], []]
    assert decontamination.find_contamination(docs.limit(0), items, block_bytes=80).isEmpty()
    empty = by_id(decontamination.find_contamination(docs, items.limit(0)))
    assert empty[0].contamination.n_words == 22 and not empty[0].contamination.hit_words


def test_contamination_against_a_plain_search(spark):
    # Random made-up texts of few different words, with repeated rows, a NULL id and clashing columns.
    random = np.random.default_rng(9)
    text = lambda n: " ".join(random.choice(["a", "b", "C,"], n))
    items = [(i, text(n)) for i, n in enumerate([0, 1, 3, 6, 9, 12, 13, 14, 20, 40] * 3)]
    copied = [text(5) + " " + random.choice([t for _, t in items[5:10]]) + " " + text(5) for _ in range(30)]
    rows = [(i, t, "clash", "clash") for i, t in enumerate([None, "", *(text(n) for n in range(2, 60)), *copied])]
    rows += [rows[-1], (None, rows[-1][1], "clash", "clash")]
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {}
    for i, t in items:
        words = cut(t)
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(str(i))
    expected = Counter()
    for i, t, *_ in rows:
        words, hit, ids = cut(t), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    ids |= owners
        expected[i, len(words), tuple(sorted(hit)), tuple(sorted(ids))] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string, row string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (decontamination.BLOCK_BYTES, 100):
        got = decontamination.find_contamination(docs, benchmark, block_bytes=size)
        assert got.columns == ["doc_id", "text", "found", "row", "contamination"]
        found = ((r.doc_id, r.contamination) for r in got.collect())
        assert Counter((i, c.n_words, tuple(c.hit_words), tuple(c.item_ids)) for i, c in found) == expected


def test_toxicity_on_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = toxicity.toxicity_scores(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    held = scores.where("held_out").toPandas()
    # A few documents are labelled toxic without any toxic word, so 1 is out of reach.
    assert (held.predicted == held.toxic).mean() > 0.97
    assert held[held.toxic == 1].predicted.mean() > 0.9


def test_toxicity_of_odd_texts(docs):
    got = by_id(toxicity.score(docs, toxicity.ToxicityModel()))
    assert got[0].toxicity.score == got[1].toxicity.score == 0 and got[7].n_words == "clash"


def test_main_text_without_the_other_parts():
    # A made-up page with unclosed tags and every part that must go.
    page = """<body class="has-sidebar"><header><h1>Site</h1></header><div class="cookie-notice"><p>We use cookies.</p></div>
    <nav><ul><li>a</ul></nav><div><article><h1>T</h1><p>One &amp;\n two<br>three<aside>side</aside><ul><li>item <a href=x>one</a></ul>
    <div class=ad>Buy now</div><form><p>Mail</p></form><script>"</p>"</script><p>Last.</article>
    <section id="comments"><article><p>I liked it, a long comment with many words</p></article></section></div><footer>f</footer>"""
    scores = main_text.PageScores()
    assert main_text.main_text(page, scores) == "T\nOne & two three\nitem one\nLast."
    assert [main_text.main_text(p, scores) for p in ("", "plain", "<p></p>")] == ["", "plain", ""]


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>One<svg width='1'/><p>two", "One\ntwo"),
        ("<p>One<svg><title>x</title></svg> two", "One two"),
        ("<object-view><p>One</p></object-view><style-guide>two</style-guide>", "One\ntwo"),
        ('<p class="ad">Buy now<p>Article text', "Article text"),
        ("<ul><li class=ad>Buy now<li>One<ul><li>two</ul><li>three</ul>", "One\ntwo\nthree"),
        ("<table><tr><td class=menu>Home<td>One two<tr><td class=menu>Top</table>", "One two"),
        ('<p class="social-science">One<p class="cookie-notice">two', "One"),
    ],
)
def test_main_text_of_valid_but_unusual_pages(page, text):
    assert main_text.main_text(page, main_text.PageScores()) == text


def test_the_best_region_against_all_regions():
    # Random made-up pages.
    random, scores = np.random.default_rng(6), main_text.PageScores(word=1.5, tag=-2.0)
    pieces = ["word ", "two words ", "<b>", "</b>", "<p>", "<div>", "</div>", "<div class=ad>", "<br>", "many more words here "]
    for _ in range(300):
        runs = main_text.page_runs("".join(random.choice(pieces, 25)), scores)
        total = lambda a, b: sum(main_text.run_score(r, scores) for r in runs[a:b]) + scores.tag * sum(r.tags for r in runs[a + 1 : b])
        best = max((total(a, b) for a in range(len(runs)) for b in range(a + 1, len(runs) + 1)), default=0)
        region = main_text.best_region(runs, scores)
        assert total(region.start, region.stop) == pytest.approx(max(best, 0))


def test_scores_are_learnt_from_different_pages(spark):
    # Made-up pages, one of them repeated often.
    page = "<body><div class=teaser>{0} more to read here</div><article><p>{0} long text of the article</article>"
    rows = [(page.format(f"w{i}"),) for i in [*range(20), *[0] * 200]] + [(None,), ("",)]
    scores = main_text.fit(spark.createDataFrame(rows, "html string"), 10)
    assert scores.parts[".teaser"] < 0 < scores.parts["article"]
    assert main_text.fit(spark.createDataFrame([], "html string")) == main_text.PageScores()


def test_split_pattern_order_does_not_matter():
    assert regex.findall(tokens.SPLIT_PATTERN, "it's 'tis don't 's") == ["it", "'s", " '", "tis", " don", "'t", " '", "s"]
