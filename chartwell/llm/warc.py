"""Web archives (WARC 1.1, one gzip member per record): a writer, and a reader that splits large files.

A gzip file cannot be entered at any point, but every record of a web archive is
a gzip member of its own. Tasks are given byte ranges. Each scans its range for
the bytes that open a gzip member, and decodes the first bytes behind them: only
where these start a WARC record does a record begin, elsewhere compressed data
happens to look like an opening. A task reads the records that start inside its
range to their end, even beyond the range, so each record is read exactly once.

Python tasks open the files through pyarrow, so paths may be local, ``s3://``,
``gs://`` or ``hdfs://``.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwell.operators.skew import join_frequent_apart

_OPENING = b"\x1f\x8b\x08"  # gzip, deflate
_STEP = 1 << 17  # bytes read at a time; longer than any gzip header
_RECORD_ID = "<urn:page:%s>"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, html: bytes, original: int | None, date: str) -> bytes:
    """One record: a response with its page, or a revisit that refers to the record holding the same page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http + html if original is None else http
    fields = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": _RECORD_ID % page_id,
              "WARC-Date": date, "WARC-Payload-Digest": "sha1:" + payload_digest(html)}
    if url is not None:  # white space and control characters would end the line or the header
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if original is not None:
        fields |= {"WARC-Refers-To": _RECORD_ID % original, "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 0, max_file_bytes: int = 1 << 30,
               id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> int:
    """Write every row of ``pages`` as a record beneath the new folder ``path``; returns the number of records.

    Of the pages with equal content of at least ``min_revisit_bytes`` bytes, the
    one with the largest id is stored, and the others only refer to it. A null
    page is an empty one, and a null url leaves out its line. Rows that repeat
    the largest id are all stored. A file appears under its final name when it
    is complete, so a repeated task replaces what its first attempt wrote.
    """
    content = F.coalesce(F.col(html_column).cast("string").cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"),
                        content.alias("html"))
    rows = rows.withColumn("digest", F.when(F.length("html") >= min_revisit_bytes, F.sha2("html", 256)))
    copies = rows.where(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = join_frequent_apart(rows, copies, "digest").select(
        "id", "url", "html", F.when(F.col("id") < F.col("original"), F.col("original")).alias("original"))
    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(folder, recursive=True)
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        name, files, out, size, records = f"{TaskContext.get().partitionId():06d}", 0, None, 0, 0
        draft = f"{folder}/_{uuid.uuid4().hex}"

        def finish() -> None:
            out.close()
            store.move(draft, f"{folder}/pages-{name}-{files:04d}.warc.gz")

        for batch in batches:
            for row in zip(*(batch[c] for c in ("id", "url", "html", "original"))):
                out = out or store.open_output_stream(draft, compression=None)
                member = gzip.compress(_record(*(x.as_py() for x in row), date), 6)
                out.write(member)
                size, records = size + len(member), records + 1
                if size >= max_file_bytes:
                    finish()
                    out, size, files = None, 0, files + 1
        if out:
            finish()
        yield pa.RecordBatch.from_pydict({"records": pa.array([records], pa.int64())})

    return rows.mapInArrow(write, "records long").agg(F.sum("records")).first()[0] or 0


def _opens_record(data: bytes) -> bool:
    try:
        return zlib.decompressobj(31).decompress(data, 5) == b"WARC/"
    except zlib.error:
        return False


def members(file, start: int, end: int) -> Iterator[bytes]:
    """The records that begin from ``start`` to before ``end`` in an open file; fails on a damaged one."""
    file.seek(start)
    held, place = b"", start  # bytes read ahead, and where in the file they begin
    while place < end:
        found = held.find(_OPENING)
        if found < 0:
            rest = held[1 - len(_OPENING):]  # an opening may lie across the end of what is held
            new = file.read(_STEP)
            if not new:
                return
            held, place = rest + new, place + len(held) - len(rest)
            continue
        held, place = held[found:], place + found
        if place >= end:
            return
        while len(held) < _STEP and (new := file.read(_STEP)):
            held += new
        if not _opens_record(held):
            held, place = held[1:], place + 1
            continue
        decoder, record = zlib.decompressobj(31), []
        while not decoder.eof:
            if not held:
                raise EOFError(f"the record before byte {place} is cut off")
            record.append(decoder.decompress(held))
            place += len(held) - len(decoder.unused_data)
            held = decoder.unused_data or file.read(_STEP)
        yield b"".join(record)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse(record: bytes) -> dict[str, object]:
    """What ``read_warc`` returns of a record.

    The payload of a web response is its page, without the HTTP header; a revisit
    has none, and its size and digest are those of the page it refers to.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    payload = rest[:int(fields.get("content-length") or 0)]
    size, digest = None, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        if fields.get("warc-type") == "revisit":
            size, digest = int(_fields(http).get("content-length") or 0), fields.get("warc-payload-digest", "")
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "payload_bytes": len(payload) if size is None else size,
            "payload_digest": payload_digest(payload) if digest is None else digest.removeprefix("sha1:"),
            "payload": payload}


_RECORD = pa.schema([(name, pa.string()) for name in ("record_id", "record_type", "target_uri", "refers_to")]
                    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def read_warc(spark: SparkSession, path: str, range_bytes: int = 64 << 20, payloads: bool = True) -> DataFrame:
    """One row per record of the ``*.warc.gz`` files beneath ``path``, read in ranges of ``range_bytes``.

    Columns: ``record_id, record_type, target_uri, refers_to, payload_bytes,
    payload_digest`` and, with ``payloads``, ``payload``. The digest of a stored
    payload is computed from its bytes. Lines that a record lacks are null. A
    folder without such files gives no rows; a damaged record fails the read. An
    archive whose pages are themselves archives is read as a whole only with
    ranges longer than its files, since a range could begin within such a page.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
             .select("path", "length").where("length > 0"))
    ranges = files.select("path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start"))
    schema = _RECORD if payloads else _RECORD.remove(len(_RECORD) - 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                store, inner = fs.FileSystem.from_uri(name)
                rows, size = [], 0
                with store.open_input_file(inner) as file:
                    for record in members(file, start, start + range_bytes):
                        row = parse(record)
                        rows.append({f: row[f] for f in schema.names})
                        size += len(record) if payloads else 1000
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    fields = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string"
    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, fields + (", payload binary" if payloads else ""))
