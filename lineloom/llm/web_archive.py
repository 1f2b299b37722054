"""Web pages as WARC archives, written and read in chunks of bounded size.

A page becomes a ``response`` record, or a ``revisit`` of the page that has the same payload.
Payloads longer than a segment continue in further records, as the format provides. Reading
gives a table of chunks by record and number; digests are carried from chunk to chunk, so no
step holds a whole long record.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.llm.components import join_on_hot_key
from lineloom.llm.words import SLICE_BYTES, slices
from lineloom.session import output_dir
from lineloom.sources.tables import read_table

#: Payload bytes in one record, and records in one file.
SEGMENT_BYTES, FILE_RECORDS = 256 << 10, 2000
#: Payloads below this size are stored anew each time.
LEAST_REVISIT_BYTES = 0

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_END = "\r\n\r\n"
#: What a revisit record says of its payload: that it equals an earlier one.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest_text(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def with_originals(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``page_id, url, html`` with how each page is stored; other columns are left out.

    ``digest``: SHA-1 of the html in UTF-8 (NULL is an empty payload), in hexadecimal.
    ``refers_to``: of pages with one payload, the smallest id, on all with another id; else NULL.
    ``is_named``: whether that payload has one record that page id and digest can name. It has
    none where rows repeat with their id, or where no row has an id.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), (F.length(payload) >= least_bytes).alias("shared"))
    copies = pages.where("shared").groupBy("digest", "page_id").agg(F.count("*").alias("copies"))
    originals = (
        copies.groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.min_by("copies", "page_id").alias("named"), F.sum("copies").alias("rows"))
        .where("rows > 1")
        .select("digest", "original", F.coalesce(F.col("named") == 1, F.lit(False)).alias("named"))
    )
    return join_on_hot_key(pages, originals, "digest", "left").select(
        "page_id",
        "url",
        "html",
        "digest",
        F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")).alias("refers_to"),
        (F.col("shared") & F.coalesce("named", F.lit(True))).alias("is_named"),
    )


def _head(record_type: str, **fields: object) -> str:
    lines = [f"{name.replace('_', '-')}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", f"WARC-Type: {record_type}", *lines, "", ""])


def segments(payload: bytes, size: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """Cut a UTF-8 payload between characters into pieces of at most ``size`` bytes."""
    start = 0
    while start < len(payload) or not start:
        end = min(start + size, len(payload))
        while end < len(payload) and payload[end] & 0xC0 == 0x80:
            end -= 1
        yield payload[start:end]
        start = end or 1


def _batches(rows: Iterable[tuple], schema: pa.Schema, size_of: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``SLICE_BYTES``."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += size_of(row) + 100
        if size >= SLICE_BYTES:
            yield _batch(waiting, schema)
            waiting, size = [], 0
    yield _batch(waiting, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def write_archive(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write the rows of ``with_originals`` as compressed archives under ``folder``.

    Spark's text writer commits the files, so any store that it reaches will do, and a lost
    task leaves no half-written archive. Every row gets a record, repeated ones and those
    without an id too; an empty table gives no records. A file holds at most ``FILE_RECORDS``
    records of ``segment_bytes``.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(page_id: int | None, url: str | None, html: str | None, digest: str, refers_to: int | None, is_named: bool) -> Iterator[str]:
        payload = (html or "").encode()
        name = lambda page: f"<urn:page:{page}:{digest}>"
        unique = f"<{uuid.uuid4().urn}>"
        common = {
            "WARC_Date": date,
            "WARC_Target_URI": "".join((url or "").split()) or f"urn:page:{page_id}",
            "WARC_Payload_Digest": "sha1:" + digest_text(bytes.fromhex(digest)),
            "X_Payload_Length": len(payload),
            "X_Page": page_id,
        }
        if refers_to is not None:
            original = {"WARC_Profile": SAME_PAYLOAD, "WARC_Refers_To": name(refers_to) if is_named else None, "X_Refers_To_Page": refers_to}
            yield _head("revisit", WARC_Record_ID=unique, **common, **original, Content_Length=0)
            return
        record_id = name(page_id) if is_named and page_id is not None else unique
        done = 0
        for number, part in enumerate(segments(payload, segment_bytes), 1):
            done += len(part)
            numbered = {}
            if len(payload) > len(part):
                numbered["WARC_Segment_Number"] = number
            if number > 1:
                numbered["WARC_Segment_Origin_ID"] = record_id
                if done == len(payload):
                    numbered["WARC_Segment_Total_Length"] = len(HTTP_HEAD) + done
                yield _head("continuation", WARC_Record_ID=f"<{uuid.uuid4().urn}>", **common, **numbered, Content_Length=len(part)) + part.decode()
            else:
                numbered["Content_Type"] = "application/http; msgtype=response"
                block = HTTP_HEAD + part
                yield _head("response", WARC_Record_ID=record_id, **common, **numbered, Content_Length=len(block)) + block.decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in slices(batches, "html") for row in zip(*(c.to_pylist() for c in part.columns)))
        lines = ((record,) for row in rows for record in records(*row))
        return _batches(lines, pa.schema([("value", pa.string())]), lambda line: len(line[0]))

    lines = pages.select("page_id", "url", "html", "digest", "refers_to", "is_named").mapInArrow(run, "value string")
    lines.write.option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip").option("lineSep", RECORD_END).text(folder)


class Rejoined(io.RawIOBase):
    """The bytes of a file that a reader has cut at every ``RECORD_END``, as a stream."""

    def __init__(self, lines: Iterator[bytes]):
        self.pieces = (piece for line in lines for piece in (line, RECORD_END.encode()))
        self.rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self.rest:
            piece = next(self.pieces, None)
            if piece is None:
                return 0
            self.rest = memoryview(piece)
        n = min(len(buffer), len(self.rest))
        buffer[:n] = self.rest[:n]
        self.rest = self.rest[n:]
        return n


def parse_records(data: io.BufferedIOBase, chunk_bytes: int = SEGMENT_BYTES) -> Iterator[tuple[dict[str, str], int, bytes, int]]:
    """Header fields, chunk number, chunk and bytes after it of each record, by the lengths in the headers.

    A payload longer than ``chunk_bytes`` comes in several chunks, an empty one in one. The
    head of an HTTP response is not part of it.
    """
    while line := data.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := data.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        left, number = int(fields["content-length"]), 0
        if fields["warc-type"] == "response":
            while left and (line := data.readline(left)):
                left -= len(line)
                if not line.strip():
                    break
        while left or not number:
            chunk = data.read(min(left, chunk_bytes))
            if len(chunk) < min(left, chunk_bytes):
                raise EOFError(f"record {fields['warc-record-id']} is cut short")
            left -= len(chunk)
            yield fields, number, chunk, left
            number += 1


def read_chunks(spark: SparkSession, folder: str, chunk_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """The chunk table of the archives in ``folder``: a row per record, segment and chunk number.

    ``is_whole`` marks records of a single chunk. Spark reads and unpacks each file piece by
    piece, so no task holds a whole file or a whole long record.
    """
    number, text = pa.int64(), pa.string()
    schema = pa.schema(
        [("record_id", text), ("segment", number), ("chunk", number), ("type", text), ("page_id", number)]
        + [("refers_to", number), ("digest", text), ("size", number), ("is_whole", pa.bool_()), ("payload", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line.as_py() for batch in batches for line in batch.column("value"))
        whole = lambda value: None if value is None else int(value)
        rows = (
            (
                fields.get("warc-segment-origin-id", fields["warc-record-id"]),
                int(fields.get("warc-segment-number", 1)),
                chunk,
                fields["warc-type"],
                whole(fields.get("x-page")),
                whole(fields.get("x-refers-to-page")),
                fields["warc-payload-digest"].removeprefix("sha1:"),
                int(fields["x-payload-length"]),
                not (chunk or left or "warc-segment-number" in fields),
                payload,
            )
            for fields, chunk, payload, left in parse_records(io.BufferedReader(Rejoined(lines)), chunk_bytes)
        )
        return _batches(rows, schema, lambda row: len(row[-1]))

    columns = "record_id string, segment long, chunk long, type string, page_id long, refers_to long, digest string, size long, is_whole boolean, payload binary"
    lines = spark.read.schema("value string").option("lineSep", RECORD_END).text(folder)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(run, columns)


def verify_records(chunks: DataFrame) -> DataFrame:
    """One row per record with the size and digest of what was read; a revisit has those of its header.

    Records of one chunk are digested where they are read. Chunks of longer ones arrive by record
    and number, and one running digest goes from chunk to chunk.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, size = None, None, 0

        def finished() -> dict:
            row = {name: current[name] for name in ("page_id", "refers_to")}
            if current["type"] == "revisit":
                return row | {"record_type": "revisit", "payload_bytes": current["size"], "payload_digest": current["digest"]}
            read = bytes.fromhex(current["read_digest"]) if current["is_whole"] else digest.digest()
            return row | {"record_type": "response", "payload_bytes": size, "payload_digest": digest_text(read)}

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or row["record_id"] != current["record_id"]:
                    if current is not None:
                        done.append(finished())
                    current, digest, size = row, hashlib.sha1(), 0
                digest.update(row["payload"] or b"")
                size += row["read_bytes"]
            yield pa.RecordBatch.from_pylist(done, schema)
        if current is not None:
            yield pa.RecordBatch.from_pylist([finished()], schema)

    text, number = pa.string(), pa.int64()
    schema = pa.schema([("page_id", number), ("payload_bytes", number), ("payload_digest", text), ("record_type", text), ("refers_to", number)])
    chunks = chunks.withColumns(
        {
            "read_bytes": F.length("payload"),
            "read_digest": F.when(F.col("is_whole"), F.sha1("payload")),
            "payload": F.when(~F.col("is_whole"), F.col("payload")),
        }
    )
    ordered = chunks.repartition("record_id").sortWithinPartitions("record_id", "segment", "chunk")
    return ordered.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every stored page to archives and report what reading them back gives."""
    folder = output_dir(spark, "web_archive")
    write_archive(with_originals(read_table(spark, tables_dir, "pages")), folder)
    return verify_records(read_chunks(spark, folder))
