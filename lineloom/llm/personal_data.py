"""Personal data found by patterns and completed by a skip-chain conditional random field.

Patterns find e-mail and IP addresses, card and phone numbers. Numbers that no pattern accepts
but that could be a card or phone number are candidates, such as a phone number written without
its ``+`` or a card number with dots. The field
labels all mentions of a document together: neighbouring mentions are linked, and so are
distant ones with the same digits or letters, so a number recognised once is recognised
wherever it recurs. Loopy message passing gives each candidate's most likely kind. Spans
found by a pattern always stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from lineloom.llm.words import free_name, map_texts
from lineloom.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)

#: Documents that the field's potentials are counted on, and their largest size.
SAMPLE_DOCUMENTS, SAMPLE_TEXT_BYTES = 2000, 16 << 10
#: A document's messages have settled once a round changes none of them by more than this.
SETTLED = 1e-4
#: Messages that still swing after this many rounds are damped more in each further one.
FREE_ROUNDS = 100

SPANS = ArrayType(
    StructType(
        [
            StructField("kind", StringType()),
            StructField("start", IntegerType()),
            StructField("end", IntegerType()),
            StructField("by_pattern", BooleanType()),
        ]
    )
)

# Each pattern reads a text in linear time. Every match of the number patterns lies in one
# stretch of the characters they allow, which starts with a digit or a plus sign.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_STRETCH = re.compile(r"[0-9+][0-9\x20().+-]+")
_NUMBERS = (
    ("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")),
    ("card", re.compile(r"[0-9](?:[\x20-]?[0-9])++")),
    ("phone", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")),
)
_CANDIDATE = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9])++")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Whether a number of the right form can be of this kind."""
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(p.isdecimal() and len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)
    digits = _NOT_DIGITS.sub("", text)
    return 16 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


@dataclass
class Mention:
    start: int
    end: int
    kind: int  # NONE for a candidate
    text: str

    def features(self) -> tuple[str, str]:
        """How its last characters look, and how long it is; a leading plus sign plays no part."""
        digits = _NOT_DIGITS.sub("", self.text)
        return re.sub("[0-9]", "9", self.text[-8:]), f"{len(digits)} digits"

    def same_as(self) -> str:
        """Mentions that agree in this are taken for the same: its last digits or its letters."""
        if "@" in self.text:
            return self.text.lower()
        return _NOT_DIGITS.sub("", self.text)[-8:]


def find_mentions(text: str) -> list[Mention]:
    """Pattern matches and candidates of a text, in order of their start."""
    found = []
    end = 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            end = match.end()
            found.append(Mention(start, end, KINDS.index("email"), text[start:end]))
    for stretch in _STRETCH.finditer(text):
        part, offset = stretch.group(), stretch.start()
        spans = []
        for kind, pattern in _NUMBERS:
            for match in pattern.finditer(part):
                if is_valid(kind, match.group()):
                    spans.append(match.span())
                    found.append(Mention(offset + match.start(), offset + match.end(), KINDS.index(kind), match.group()))
        spans.sort()
        at = 0
        for match in _CANDIDATE.finditer(part):
            while at < len(spans) and spans[at][1] <= match.start():
                at += 1
            if (at == len(spans) or spans[at][0] >= match.end()) and any(is_valid(kind, match.group()) for kind in ("card", "phone")):
                found.append(Mention(offset + match.start(), offset + match.end(), NONE, match.group()))
    found.sort(key=lambda m: (m.start, m.kind))
    return found


@dataclass
class SkipChain:
    """Potentials of the field, as logarithms: features for a kind, and agreement of linked mentions."""

    features: dict[str, np.ndarray] = field(default_factory=dict)
    neighbours: np.ndarray = field(default_factory=lambda: np.zeros((NONE + 1, NONE + 1)))
    #: Mentions of the same number are of the same kind, but for one pair in a thousand.
    same: np.ndarray = field(default_factory=lambda: np.log(np.where(np.eye(NONE + 1), 0.999, 0.001 / NONE)))

    def alone(self, mention: Mention) -> np.ndarray:
        """Potentials of a mention by itself; a kind whose rule it breaks is ruled out."""
        if mention.kind != NONE:
            return np.where(np.arange(NONE + 1) == mention.kind, 0.0, -50.0)
        out = np.zeros(NONE + 1)
        for name in mention.features():
            out = out + self.features.get(name, 0.0)
        out[:NONE] -= 1.0
        possible = ["@" in mention.text, *(is_valid(kind, mention.text) for kind in KINDS[1:]), True]
        return np.where(possible, out, -50.0)

    def label(self, documents: list[list[Mention]]) -> None:
        """Set the kind of every candidate, by sum-product message passing over all documents at once."""
        mentions, alone, chain, skips, ends = [], [], [], [], []
        for document in documents:
            if all(m.kind != NONE for m in document):
                continue
            first, same = len(alone), {}
            mentions += zip(range(first, first + len(document)), document)
            alone += map(self.alone, document)
            for i, mention in enumerate(document, first):
                same.setdefault(mention.same_as(), []).append(i)
                if i > first and mention.same_as() != document[i - first - 1].same_as():
                    chain.append((i - 1, i))
            for members in same.values():
                if len(members) > 1:
                    # The number itself is a node that all its mentions are linked to. It is known if one of them is.
                    known = [alone[i] for i in members if document[i - first].kind != NONE]
                    skips += [(i, len(alone)) for i in members]
                    alone.append(np.max(known, axis=0) if known else np.zeros(NONE + 1))
            ends.append(len(alone))
        if not mentions:
            return
        links = np.array(chain + skips, dtype=np.int64).reshape(-1, 2)
        pairs = np.concatenate([np.tile(self.neighbours, (len(chain), 1, 1)), np.tile(self.same, (len(skips), 1, 1))])
        source, target = np.concatenate([links, links[:, ::-1]]).T
        pairs = np.concatenate([pairs, pairs.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(links))
        document_of = np.searchsorted(ends, source, side="right")
        messages = np.zeros((len(source), NONE + 1))
        belief = np.stack(alone)
        active, rounds = np.arange(len(source)), 0
        while len(active):
            sent = np.logaddexp.reduce((belief[source[active]] - messages[back[active]])[:, :, None] + pairs[active], axis=1)
            change = 0.5 * 0.9 ** max(0, rounds - FREE_ROUNDS) * (sent - sent.max(axis=1, keepdims=True) - messages[active])
            messages[active] += change
            np.add.at(belief, target[active], change)
            moving = np.zeros(len(ends), dtype=bool)
            moving[document_of[active[np.abs(change).max(axis=1) > SETTLED]]] = True
            active, rounds = active[moving[document_of[active]]], rounds + 1
        kinds = belief.argmax(axis=1).tolist()
        for i, mention in mentions:
            mention.kind = kinds[i] if mention.kind == NONE else mention.kind


def learn(texts: Iterable[str]) -> SkipChain:
    """Potentials from how often mentions with a feature, or next to each other, are of each kind."""
    kinds, seen, pairs = Counter(), {}, np.ones((NONE + 1, NONE + 1))
    for text in texts:
        mentions = find_mentions(text)
        for mention in mentions:
            kinds[mention.kind] += 1
            for name in mention.features():
                seen.setdefault(name, np.zeros(NONE + 1))[mention.kind] += 1
        for a, b in zip(mentions, mentions[1:]):
            pairs[a.kind, b.kind] += 1
    total = np.array([kinds[k] + 1.0 for k in range(NONE + 1)])
    features = {name: np.log((counts + 0.1) / (total + 0.1 * len(seen))) for name, counts in seen.items()}
    features = {name: row - row[NONE] for name, row in features.items()}
    return SkipChain(features, np.log(pairs / np.sqrt(np.outer(pairs.sum(axis=1), pairs.sum(axis=0)))))


def fit(docs: DataFrame, n_documents: int = SAMPLE_DOCUMENTS) -> SkipChain:
    """Learn from at most ``n_documents`` documents with numbers or addresses, drawn by the hash of their id."""
    small = docs.select("doc_id", "text").where(
        (F.octet_length("text") <= SAMPLE_TEXT_BYTES) & F.col("text").rlike(r"[0-9]{3}|@")
    )
    drawn = small.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_documents)
    texts = small.join(F.broadcast(drawn), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
    return learn(row.text for row in texts.orderBy("doc_id").collect())


def find_personal_data(docs: DataFrame, model: SkipChain, into: str = "private", keep: list[str] | None = None) -> DataFrame:
    """Add the spans of personal data in each whole text, by kind and start.

    Offsets count characters, end exclusive. Spans of different kinds may overlap. A NULL or
    empty text has none. ``keep`` names the columns to return (default: all).
    """

    def prepare() -> Callable[[pa.Array], pa.Array]:
        def work(texts: pa.Array) -> pa.Array:
            documents = [find_mentions(text or "") for text in texts.to_pylist()]
            by_pattern = [[m.kind != NONE for m in document] for document in documents]
            model.label(documents)
            spans = [
                [
                    {"kind": KINDS[m.kind], "start": m.start, "end": m.end, "by_pattern": known}
                    for m, known in sorted(zip(document, base), key=lambda x: (x[0].kind, x[0].start))
                    if m.kind != NONE
                ]
                for document, base in zip(documents, by_pattern)
            ]
            kinds = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "by_pattern": pa.bool_()}
            return pa.array(spans, pa.list_(pa.struct(list(kinds.items()))))

        return work

    return map_texts(docs, "text", into, SPANS, prepare, keep)


def redact(docs: DataFrame, model: SkipChain) -> DataFrame:
    """Replace every span of personal data in ``text`` by its kind in brackets, overlapping ones as one."""
    into = free_name(docs, "redacted")

    def prepare() -> Callable[[pa.Array], pa.Array]:
        def without(text: str, mentions: list[Mention]) -> str:
            parts, end = [], 0
            for mention in mentions:
                if mention.kind != NONE:
                    if mention.start >= end:
                        parts += [text[end : mention.start], f"[{KINDS[mention.kind]}]"]
                    end = max(end, mention.end)
            return "".join([*parts, text[end:]])

        def work(texts: pa.Array) -> pa.Array:
            rows = texts.to_pylist()
            documents = [find_mentions(text or "") for text in rows]
            model.label(documents)
            return pa.array([text and without(text, found) for text, found in zip(rows, documents)], pa.string())

        return work

    return map_texts(docs, "text", into, StringType(), prepare).withColumn("text", F.col(into)).drop(into)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many addresses and numbers the patterns find, and all spans of personal data."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, fit(docs), keep=["doc_id"])
    base = F.filter("private", lambda s: s["by_pattern"])
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    return found.select(
        "doc_id",
        *(F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("private")).alias("spans"),
    )
