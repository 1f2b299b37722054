"""Fill-in-the-middle examples against plain string slicing, and their way back to the text."""

import hashlib

import pytest
from pyspark.sql import functions as F

from lineloom.llm import fill_in_middle

# Made up for these tests: NULL and empty texts, marks inside a text, parts of marks at its
# ends, characters of one to four bytes, a repeated row and a text longer than a batch slice.
TEXTS = [None, "", "a", "plain words", "has <M> inside", "<", "ends with <P", "M> begins", "é😀ü" * 5, "<S<S<S", "P>P>P>"] + [
    f"text {i} é <" for i in range(150)
]
LONG = "lång text 😀 " * 400_000


def expected(doc_id, text, seed=1):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", len(text), None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", len(text), a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(text), a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id"), (900, LONG)]
    # Columns with the names that the operator uses itself.
    return spark.createDataFrame([(i, t, "kept", 1) for i, t in rows], "doc_id long, text string, draw_0 string, form int")


def test_examples_equal_sliced_texts(docs):
    made = fill_in_middle.restore(fill_in_middle.fill_in_middle(docs))
    found = made.select("doc_id", "text", "draw_0", "form", "example.*", "restored").toDF(
        "doc_id", "text", "draw_0", "clash", *fill_in_middle.EXAMPLE.names, "restored"
    )
    rows = found.collect()
    assert len(rows) == len(TEXTS) + 3 and {r.draw_0 for r in rows} == {"kept"}
    for r in rows:
        assert (r.form, r.n_chars, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_seed_and_shares_are_parameters(docs):
    made = fill_in_middle.fill_in_middle(docs, seed=2, plain_percent=0, suffix_first_percent=100, keep=["doc_id"])
    forms = {r.doc_id: r.example.form for r in made.collect()}
    assert forms[2] == "spm" and forms[0] == forms[1] == forms[4] == "plain"


def test_broken_examples_and_empty_tables(spark, docs):
    broken = spark.sql("select struct('psm' as form, '<P>a<S>b' as output) as example union all select struct('psm', '<P>a<S>b<M>c')")
    assert sorted(str(r.restored) for r in fill_in_middle.restore(broken).collect()) == ["None", "acb"]
    assert fill_in_middle.restore(fill_in_middle.fill_in_middle(docs.limit(0))).collect() == []


def test_digests_of_a_table(spark, tmp_path, docs):
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in fill_in_middle.middle_examples(spark, str(tmp_path)).where(F.col("doc_id").between(0, 160)).collect():
        form, n, prefix, middle, output = expected(r.doc_id, TEXTS[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert (r.output_sha256, r.restored_sha256) == (digest(output), digest(TEXTS[r.doc_id] or ""))
