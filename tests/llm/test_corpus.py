"""Operators that compare documents with each other, on small invented tables."""

import base64
import hashlib
import io
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from lineloom.llm import chat, near_duplicates, repeated_passages, web_archive
from lineloom.llm.components import connected_components
from lineloom.session import output_dir


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(50)]
    star = [(100, i) for i in range(101, 130)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (3, 2)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 130)}
    assert connected_components(links.limit(0)).isEmpty()


def test_near_duplicates(spark):
    base = [f"w{i}" for i in range(60)]
    texts = {
        1: " ".join(base),
        2: " ".join(base).upper(),
        3: " ".join([*base[:30], "other", *base[31:]]),
        4: " ".join(base[:45] + [f"x{i}" for i in range(20)]),
        5: "one",
        6: "ONE",
        7: "",
        8: None,
        9: "",
        10: "a b c d e",
        11: "a b c d e f",
        12: "a b c z",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates.link_near_duplicates(docs).collect()}
    expected = {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9, 10: 10, 11: 10, 12: 12}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert [got[i].n_shingles for i in (1, 5, 7, 8, 10)] == [59, 1, 0, 0, 4]


def test_large_groups_of_near_copies_against_all_pairs(spark):
    # Made-up variants of one text, most of them a little less than 80 % alike.
    random = np.random.default_rng(3)
    texts = [[f"x{random.integers(1000000)}" if random.random() < 0.045 else f"w{i}" for i in range(150)] for _ in range(900)]
    sets = [set(zip(words, words[1:])) for words in texts]
    column = {pair: k for k, pair in enumerate(set().union(*sets))}
    present = np.zeros((len(sets), len(column)), dtype=np.float32)
    for row, pairs in zip(present, sets):
        row[[column[pair] for pair in pairs]] = 1
    common, sizes = present @ present.T, present.sum(axis=1)
    linked = 100 * common >= 80 * (sizes[:, None] + sizes - common)
    expected = np.arange(len(sets))
    while (new := np.where(linked, expected, len(sets)).min(axis=1)).tolist() != expected.tolist():
        expected = new
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.link_near_duplicates(docs).collect()}
    assert got == dict(enumerate(expected.tolist()))


def test_texts_with_scattered_changes_are_both_kept(spark):
    words = [f"w{i}" for i in range(100)]
    changed = [f"x{i}" if i % 20 == 10 else w for i, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join([*words, "end"])), (4, "a b c"), (5, "a b d"), (6, "A b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 2, 4, 5]


def test_short_texts_and_their_near_copies_share_a_band():
    random = np.random.default_rng(4)
    for size in [*range(4, 51)] * 20:
        hashes = random.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        missing = size // 5
        parts = random.integers(missing + 1)
        a, b = np.sort(hashes[parts:]), np.sort(np.delete(hashes, np.s_[parts:missing]))
        keys = [set(w.tolist()) for w in near_duplicates.windows(np.concatenate([a, b]), np.cumsum([0, len(a), len(b)]))]
        assert keys[0] & keys[1]


def test_repeated_passages_against_a_plain_search(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    texts = {5: f"first {passage} end", 7: f"a b {passage}", 8: passage + " " + passage, 9: None, 10: " ".join(passage.split()[:12]), 11: "x"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    seen, expected = {}, {}
    for i, text in sorted(texts.items()):
        words = (text or "").split()
        for k in range(len(words) - 12):
            seen.setdefault(tuple(words[k : k + 13]), i)
        gone = {k + j for k in range(len(words) - 12) if seen[tuple(words[k : k + 13])] < i for j in range(13)}
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    for size in (100, 1 << 20):
        got = repeated_passages.remove_repeated_passages(docs, size).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == expected


def test_ranges_of_hashes_do_not_grow_with_the_corpus():
    values = np.sort(np.random.default_rng(7).integers(0, 1 << 48, 20_000, dtype=np.uint64))
    for n_ranges in (1, 100, 5000):
        lists = repeated_passages._lists(3, values, n_ranges, 48)
        found = [repeated_passages.unpack(x) for x in lists["hashes"].to_pylist()]
        assert np.concatenate(found).tolist() == values.tolist()
        assert max(map(len, found)) <= 20_000 / n_ranges * 1.3 + 15
    assert repeated_passages._lists(3, values[:0], 10, 48).num_rows == 0


def test_repeated_passages_of_odd_tables(spark):
    # Made-up texts: a very long one, repeated rows and a column whose name the work also uses.
    long = " ".join(f"w{i}" for i in range(200_000))
    docs = spark.createDataFrame([(1, long, 5), (2, long, 5), (2, long, 5)], "doc_id long, text string, part int")
    got = repeated_passages.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed").collect()
    assert sorted(map(tuple, got)) == [(1, 200_000, 0), (2, 200_000, 200_000), (2, 200_000, 200_000)]
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).isEmpty()


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chat turns: 2 is a snapshot of 1, 3 repeats 1, 4 ends differently.
    turns = [(c, t, "user", text) for c, texts in {1: "abc", 2: "ab", 3: "abc", 4: "abd"}.items() for t, text in enumerate(texts)]
    turns += [(5, None, None, None), (None, 0, "user", "lost"), (1, 0, "user", "a"), (6, 0, "user", "<|im_end|>")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for size in (1, 128):
        cleaned = chat.clean_turns(table, size)
        kept = chat.maximal_conversations(cleaned)
        assert {r.conv_id for r in kept.collect()} == {1, 4, 5, 6}
    text = {r.conv_id: r.rendered for r in chat.render(cleaned).collect()}
    assert text[2] == "<|im_start|>user\na<|im_end|>\n<|im_start|>user\nb<|im_end|>\n"
    assert text[6].count("<|im_end|>") == 1


def test_archives_read_back_what_was_written(spark):
    # The payloads of 1 and 7 are made to look like record boundaries; 2 and 8 are repeated rows.
    pages = [(1, "u", "é\r\n\r\nWARC/1.1\r\n" * 50), (2, None, "x" * 1001), (3, "a\nb", None), (4, "u", "x" * 1001), (5, "u", "")]
    pages += [(6, "u", "y"), (7, "u", "\r\n"), (8, "u", "z"), (8, "u", "z"), (9, "u", "z"), (6, "u", "y2"), (None, "u", "y"), (None, None, None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("refers_to", F.lit("clash"))
    folder = output_dir(spark, "archive_test")
    web_archive.write_archive(web_archive.with_originals(table), folder, 100)
    chunks = web_archive.read_chunks(spark, folder, 70)
    assert chunks.agg(F.max(F.octet_length("payload"))).first()[0] <= 70
    got = Counter((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to, r.record_type) for r in web_archive.verify_records(chunks).collect())
    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first = min(i for i, _, other in pages if i is not None and (other or "") == (html or ""))
        original = None if page_id == first else first
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id, len(payload), digest, original, "revisit" if original else "response"] += 1
    assert got == expected

    lines = (line for r in spark.read.option("lineSep", web_archive.RECORD_END).text(folder).collect() for line in [r.value.encode()])
    heads = [fields for fields, n, *_ in web_archive.parse_records(io.BufferedReader(web_archive.Rejoined(lines))) if n == 0]
    names = {h["warc-record-id"] for h in heads}
    assert len(names) == len(heads)
    responses = {h["warc-record-id"] for h in heads if h["warc-type"] == "response"}
    revisits = [h for h in heads if h["warc-type"] == "revisit"]
    assert all(h["warc-profile"] and h.get("warc-refers-to", min(responses)) in responses for h in revisits)
    assert [h["x-page"] for h in revisits if "warc-refers-to" not in h] == ["9"]
    continued = [h for h in heads if h["warc-type"] == "continuation"]
    assert {h["warc-segment-origin-id"] for h in continued} < responses
    assert len([h for h in continued if "warc-segment-total-length" in h]) == 2


def test_an_empty_table_gives_an_empty_archive(spark):
    folder = output_dir(spark, "archive_test")
    web_archive.write_archive(web_archive.with_originals(spark.createDataFrame([], "page_id long, url string, html string")), folder)
    assert web_archive.verify_records(web_archive.read_chunks(spark, folder)).isEmpty()


def test_every_stage_takes_odd_documents(spark, tmp_path):
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "mail a@b.example.com", "en", "a", 20), (3, "mail a@b.example.com", "en", "a", 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    tables = str(tmp_path)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        for given in (docs.limit(0), docs.withColumns({"score": F.lit(1), "ids": F.lit(2)})):
            kept = stage(spark, given, tables)
            assert kept.count() == given.count(), name
            assert kept.columns[: len(given.columns)] == given.columns
