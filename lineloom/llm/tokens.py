"""Byte-level BPE encoding and decoding with a model serialised from a rank file.

A rank file lists byte strings in merge order. Written as a sentencepiece BPE model, with
each byte as one character and the negative rank as score, it gives the same merges. Texts
are first cut into pre-tokens; each is encoded separately, and decoding maps ids back to
their bytes.
"""

from __future__ import annotations

import base64
import os
import struct
import sys
from collections.abc import Callable

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StructField, StructType

from lineloom.llm.words import map_texts
from lineloom.sources.tables import read_table

#: Pre-tokens of the vocabulary: letters or digits with one leading space, contractions, other
#: characters with one leading space, white space. No text starts both a contraction and letters
#: or digits, so the most frequent kinds are tried first.
SPLIT_PATTERN = r""" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Memory for encoded pre-tokens that a task remembers before it starts afresh, and the longest
#: one worth remembering. Text without blanks can be one pre-token, which hardly comes again.
CACHE_BYTES, LONGEST_REMEMBERED = 24 << 20, 64
#: Characters above which a text's pre-tokens are streamed instead of listed.
LONG_TEXT = 1 << 20


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a rank file (``base64 rank`` per line), ordered by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"ranks in {path} do not count up from 0")
    return [ranks[i] for i in range(len(ranks))]


def as_characters(piece: bytes) -> str:
    """One character per byte: its Latin-1 character, but U+0100 for 0, which no model may hold."""
    return piece.decode("latin-1").replace("\0", "\u0100")


def _field(number: int, value: bytes | str | int | float) -> bytes:
    """One protocol-buffer field; the wire type follows from the value's type."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    value = value.encode() if isinstance(value, str) else value
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def serialise_model(pieces: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks of ``pieces``.

    Field numbers are those of sentencepiece_model.proto: pieces (text, score, type),
    trainer settings (model type BPE, ids of unknown, start, end and padding) and
    normaliser settings (name, added prefix, space removal, space escaping).
    """
    out = [_field(1, _field(1, as_characters(p)) + _field(2, float(-rank))) for rank, p in enumerate(pieces)]
    out.append(_field(1, _field(1, "<unk>") + _field(2, 0.0) + _field(3, 2)))
    none = (1 << 64) - 1
    out.append(_field(2, _field(3, 2) + _field(40, len(pieces)) + b"".join(_field(n, none) for n in (41, 42, 43))))
    out.append(_field(3, _field(1, "identity") + b"".join(_field(n, 0) for n in (3, 4, 5))))
    return b"".join(out)


class EncodedPieces(dict):
    """Pre-token to its ids as little-endian 32-bit integers, encoded when first asked for."""

    def __init__(self, pieces: list[bytes], model: bytes):
        super().__init__()
        self.size = 0
        self.ranks = {piece: struct.pack("<I", rank) for rank, piece in enumerate(pieces)}
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, token: str) -> bytes:
        data = token.encode()
        # A pre-token that is itself in the vocabulary is one id, whatever merges lead to it.
        ids = self.ranks.get(data)
        if ids is None:
            numbers = self.encode(as_characters(data))
            ids = struct.pack(f"<{len(numbers)}I", *numbers)
        if len(token) <= LONGEST_REMEMBERED:
            # About 100 bytes are the table's own share of an entry.
            self.size += sys.getsizeof(token) + sys.getsizeof(ids) + 100
            if self.size > CACHE_BYTES:
                self.clear()
                self.size = 0
            self[token] = ids
        return ids


def encode(docs: DataFrame, pieces: list[bytes], into: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Add the token ids of each whole text as little-endian unsigned 32-bit integers.

    A NULL or empty text has no tokens. No special tokens are added, and text that looks
    like one is ordinary text. ``keep`` names the columns to return (default: all).
    """
    model = serialise_model(pieces)

    def prepare() -> Callable[[pa.Array], pa.Array]:
        encoded = encoder(pieces, model)
        return lambda texts: pa.array([encoded(t or "") for t in texts.to_pylist()], pa.binary())

    return map_texts(docs, "text", into, BinaryType(), prepare, keep)


def encoder(pieces: list[bytes], model: bytes) -> Callable[[str], bytes]:
    """A function from a text to its token ids, for use within one task."""
    encoded, pattern = EncodedPieces(pieces, model), regex.compile(SPLIT_PATTERN)

    def encode_text(text: str) -> bytes:
        tokens = pattern.findall(text) if len(text) < LONG_TEXT else (m[0] for m in pattern.finditer(text))
        return b"".join(map(encoded.__getitem__, tokens))

    return encode_text


def decoded(ids: bytes, pieces: list[bytes]) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(pieces.__getitem__, memoryview(ids).cast("I")))


def encode_and_verify(docs: DataFrame, pieces: list[bytes], into: str = "tokens") -> DataFrame:
    """Add struct ``into`` with the ``ids`` of each text and ``is_exact``: whether they decode to it again.

    Both come from one pass, so a task holds one vocabulary and no decoded column. NULL and
    empty texts have no ids and are exact.
    """
    model = serialise_model(pieces)
    result = StructType([StructField("ids", BinaryType()), StructField("is_exact", BooleanType())])

    def prepare() -> Callable[[pa.Array], pa.Array]:
        encoded = encoder(pieces, model)

        def work(texts: pa.Array) -> pa.Array:
            ids, exact = [], []
            for text in texts:
                text = text.as_py() or ""
                ids.append(encoded(text))
                exact.append(decoded(ids[-1], pieces) == text.encode())
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(exact, pa.bool_())], names=result.names)

        return work

    return map_texts(docs, "text", into, result, prepare)


def decode(tokens: DataFrame, pieces: list[bytes], ids: str = "ids", into: str = "decoded", keep: list[str] | None = None) -> DataFrame:
    """Add the bytes that each row's token ids stand for; NULL ids give no bytes."""

    def prepare() -> Callable[[pa.Array], pa.Array]:
        return lambda rows: pa.array([decoded(r or b"", pieces) for r in rows.to_pylist()], pa.binary())

    return map_texts(tokens, ids, into, BinaryType(), prepare, keep)


def default_ranks() -> list[bytes]:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of tokens and digests of its ids and of the text they decode to."""
    pieces = default_ranks()
    encoded = encode(read_table(spark, tables_dir, "documents"), pieces, keep=["doc_id"])
    return decode(encoded, pieces).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
