"""Web archives (WARC 1.1) of Zstandard frames, written and read by Spark.

An archive starts with a skippable frame that holds the compression dictionary,
followed by one frame per record. Empty skippable frames separate the records;
they let Spark's text writer produce the files, so that archives can be on any
file system Spark writes to and a failed task leaves no partial file.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import table
from starmart.session import new_work_dir

DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
SEPARATOR = "P*M\x18\0\0\0\0"  # a skippable frame of no bytes
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
ID_PREFIX = "urn:x-page:"
RECORD = "page_id long, record_type string, url string, refers_to long, payload_digest string, " \
         "payload_bytes long, payload binary, problem string"


def train_dictionary(pages: DataFrame, samples: int = 200, size: int = 32_768) -> bytes:
    """A dictionary from at most ``samples`` payloads of up to 64 KB; empty if they are too few.

    It only affects how small the archives are.
    """
    rows = (pages.where(F.length("payload").between(1, 65_536))
            .orderBy(F.xxhash64("page_id"), "page_id").limit(samples).select("payload").collect())
    try:
        return zstandard.train_dictionary(size, [bytes(r["payload"]) for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
            date: str) -> bytes:
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to is not None else http + payload
    name = f"{ID_PREFIX}{'' if page_id is None else page_id}"
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or name)
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<{name}>"), ("WARC-Date", date),
            ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha256:{digest}"),
            ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    if refers_to is not None:
        head[4:4] = [("WARC-Refers-To", f"<{ID_PREFIX}{refers_to}>"),
                     ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 100,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` to archives in the new folder ``path``.

    ``pages`` needs page_id, url and html; its other columns are ignored. A NULL
    html is empty, a NULL url becomes the record's id, a NULL page_id leaves the
    number out of it. Among equal payloads of
    at least ``min_revisit_bytes`` the one with the smallest page_id is a
    response and the others are revisits of it; rows that repeat a page_id are
    written again. Each input partition becomes one archive.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url",
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = rows.where(F.length("payload") >= min_revisit_bytes).select(
        "page_id", F.sha2("payload", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    again = (digests.join(first.where("n > 1"), "digest").where("page_id > first")
             .groupBy("page_id", "digest").agg(F.min("first").alias("refers_to")))
    dictionary = train_dictionary(rows)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        pack = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True).compress
        start = [DICTIONARY_FRAME + struct.pack("<I", len(dictionary)) + dictionary] if dictionary else []
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                out = start
                for row in batch.slice(at, 64).to_pylist():
                    digest = hashlib.sha256(row["payload"]).hexdigest()
                    out.append(pack(_record(row["page_id"], row["url"], row["payload"], digest,
                                            row["refers_to"], date)))
                start = []
                yield pa.record_batch([pa.array(out, pa.binary())], ["value"])

    # Rows that repeat a page_id may differ in their payload.
    (rows.withColumn("digest", F.sha2("payload", 256)).join(again, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to")
     .mapInArrow(frames, "value binary").select(F.col("value").cast("string").alias("value"))
     .write.option("lineSep", SEPARATOR).text(path))


def unpacked(data: bytes) -> Iterator[bytes | zstandard.ZstdError]:
    """Each record of an archive decompressed; an error in place of a damaged rest."""
    view, at = memoryview(data), 0
    reader = zstandard.ZstdDecompressor()
    while at < len(data):
        if int.from_bytes(view[at:at + 4], "little") in SKIPPABLE:
            size = int.from_bytes(view[at + 4:at + 8], "little")
            if at == 0 and view[:4] == DICTIONARY_FRAME:
                dictionary = zstandard.ZstdCompressionDict(bytes(view[8:8 + size]))
                reader = zstandard.ZstdDecompressor(dict_data=dictionary)
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        try:
            while not frame.eof and at < len(data):
                piece = view[at:at + 65_536]
                parts.append(frame.decompress(piece))
                at += len(piece) - len(frame.unused_data)
        except zstandard.ZstdError as e:
            yield e
            return
        yield b"".join(parts) if frame.eof else zstandard.ZstdError("the archive ends within a frame")


def _parse(data: bytes) -> dict:
    """Fields of one record; ``problem`` says what is wrong with it, if anything."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    out = dict.fromkeys(("page_id", "record_type", "url", "refers_to", "payload_digest",
                         "payload_bytes", "payload", "problem"))

    def page(name: str) -> int | None:
        number = fields.get(name, "").strip("<>").removeprefix(ID_PREFIX)
        return int(number) if number else None

    try:
        out |= {"page_id": page("warc-record-id"), "refers_to": page("warc-refers-to"),
                "record_type": fields["warc-type"], "url": fields["warc-target-uri"],
                "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:")}
        size = int(fields["content-length"])
        http, _, payload = rest[:size].partition(b"\r\n\r\n")
        length = [int(x[15:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        out["payload_bytes"] = length[0]
    except (KeyError, ValueError, IndexError) as e:
        return out | {"problem": f"missing or malformed header: {e}"}
    if not version.startswith("WARC/1.") or not gap:
        return out | {"problem": "not a WARC record"}
    if rest[size:] != b"\r\n\r\n":
        return out | {"problem": "block length differs from Content-Length"}
    if out["record_type"] == "response":
        out["payload"] = payload
        if len(payload) != out["payload_bytes"]:
            out["problem"] = "payload length differs from the HTTP header"
        elif hashlib.sha256(payload).hexdigest() != out["payload_digest"]:
            out["problem"] = "payload differs from its digest"
    return out


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``.

    Returns page_id, record_type, url, refers_to, payload_digest, payload_bytes
    (of the full payload, also for revisits), payload (NULL for revisits) and
    problem, NULL for a sound record. What follows a damaged frame cannot be
    found and is reported as one record with a problem. A task holds one archive
    in memory at a time, in compressed form.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()),
                            ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())])
        for batch in batches:
            for content in batch.column(0):
                out = []
                for data in unpacked(content.as_py()):
                    out.append(_parse(data) if isinstance(data, bytes) else {"problem": str(data)})
                    if len(out) == 64:
                        yield pa.RecordBatch.from_pylist(out, schema)
                        out = []
                yield pa.RecordBatch.from_pylist(out, schema)

    return (spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report every record."""
    path = f"{new_work_dir(spark, 'archives')}/warc"
    write_archives(table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest",
                                             "record_type", "refers_to", "problem")
