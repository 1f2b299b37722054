"""Rendered conversations against a plain search for snapshots, on random made-up chats."""

import random

import pytest

from lineloom.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, part string, n int"


def conversations(spark, rows):
    # Columns named like the operator's own.
    return spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA).repartition(3)


def expected(rows):
    chats = {}
    for conv, turn, role, text in set(rows):
        if conv is not None:
            chats.setdefault(conv, set()).add((-1 if turn is None else turn, role or "unknown", text or ""))
    begun = {frozenset(t for t in turns if t[0] <= last) for turns in chats.values() for last in {t[0] for t in turns} - {max(turns)[0]}}
    kept = {}
    for conv in sorted(chats):
        if frozenset(chats[conv]) not in begun:
            kept.setdefault(frozenset(chats[conv]), conv)
    return {conv: "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in sorted(turns)) for turns, conv in kept.items()}


@pytest.mark.parametrize("seed, step", [(1, 1), (2, 50), (3, 1000)])
def test_random_conversations(spark, tmp_path, seed, step):
    pick, rows = random.Random(seed), []
    for conv in range(120):
        if conv % 3 and rows:
            # A snapshot of an earlier chat, sometimes with another ending.
            source = pick.randrange(conv)
            copied = [r for r in rows if r[0] == source]
            copied = copied[: pick.randint(1, len(copied))]
            rows += [(conv, *r[1:]) for r in copied]
            if pick.random() < 0.3:
                rows.append((conv, 10**6, "user", pick.choice("xy")))
        else:
            first = pick.choice([0, 120])
            rows += [(conv, first + i * step, pick.choice(["user", None]), pick.choice(["a", "b", "", None])) for i in range(pick.randint(1, 9))]
    rows += [(None, 1, "user", "lost"), (500, None, None, None)] + rows[:10]
    conversations(spark, rows).write.parquet(f"{tmp_path}/conversations.parquet")
    found = chat.rendered_conversations(spark, str(tmp_path)).collect()
    assert {r.conv_id: r.rendered for r in found} == expected(rows) and {(r.part, r.n_parts) for r in found} == {(0, 1)}
    assert len(found) == len(expected(rows))


def test_long_conversations_and_an_empty_table(spark):
    rows = [(1, 7 * i, "user", str(i)) for i in range(2500)]
    found = sorted(chat.render(chat.clean_turns(conversations(spark, rows))).collect(), key=lambda r: r.part)
    assert [(r.part, r.n_parts, r.n_turns) for r in found] == [(0, 3, 1024), (1, 3, 1024), (2, 3, 452)]
    assert "".join(r.rendered for r in found) == expected(rows)[1]
    turns = chat.clean_turns(conversations(spark, rows).limit(0))
    assert chat.render(turns.join(chat.maximal_conversations(turns), "conv_id", "left_semi")).collect() == []
