"""Web pages as WARC archives, oversized payloads in segments.

Each page becomes one record. A payload longer than a segment is written as a chunked
record table: rows of record identifier, segment number and part, in order, each with the
digest of the payload up to there, which the format's continuation records hold. Neither
writing an archive nor reading it back ever joins a whole payload. Payloads that are equal
are stored once; later pages revisit the first.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.session import work_dir

_START = b"WARC/1.1\r\n"
_END = b"\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "intact boolean")
_ARROW = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64()), ("intact", pa.bool_())])


def base32(hex_digest: Column) -> Column:
    """A hexadecimal SHA-1 in upper-case base32, as WARC digests are written."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _parts(payload: bytes) -> Iterator[bytes]:
    """The payload in parts none of which holds the start of a record; an empty one is one part."""
    begin = 0
    while (mark := payload.find(_START, begin)) >= 0:
        yield payload[begin:mark + 4]
        begin = mark + 4
    yield payload[begin:]


def _headers(fields: dict) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode()


def _records(chunks: Iterator[dict], date: str) -> Iterator[bytes]:
    """WARC records from rows of the chunked record table, each page's in order."""
    running, number = hashlib.sha1(), 1
    for row in chunks:
        page, n_bytes, refers_to = row["page_id"], row["n_bytes"], row["refers_to"]
        name = f"<urn:page:{'' if page is None else page}>"
        http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n").encode()
        first = {"WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": row["url"],
                 "WARC-Payload-Digest": f"sha1:{row['digest']}", "Content-Type": "application/http; msgtype=response"}
        if refers_to is not None:
            fields = {"WARC-Type": "revisit", **first, "WARC-Profile": _PROFILE,
                      "WARC-Refers-To": f"<urn:page:{refers_to}>", "Content-Length": len(http)}
            yield b"".join((_START, _headers(fields), b"\r\n", http, _END))
            continue
        if row["chunk"] == 0:
            running, number = hashlib.sha1(), 1
        parts = list(_parts(row["part"]))
        for i, part in enumerate(parts, 1):
            last = row["last"] and i == len(parts)
            running.update(part)
            if number == 1:
                fields, block = {"WARC-Type": "response", **first}, http + part
            else:
                fields, block = {"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{number}>", "WARC-Date": date,
                                 "WARC-Target-URI": row["url"], "WARC-Segment-Origin-ID": name}, part
                if last:
                    fields["WARC-Segment-Total-Length"] = len(http) + n_bytes
            if number > 1 or not last:
                fields |= {"WARC-Segment-Number": number,
                           "WARC-Digest-So-Far": "sha1:" + base64.b32encode(running.digest()).decode()}
            yield b"".join((_START, _headers(fields | {"Content-Length": len(block)}), b"\r\n", block, _END))
            number += 1


def _name_archives(spark: SparkSession, path: str) -> None:
    """Give the part files of a folder just written the ending by which readers know compressed archives."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in files.listStatus(folder):
        name = status.getPath().getName()
        if name.endswith(".txt"):
            target = spark._jvm.org.apache.hadoop.fs.Path(folder, name.removesuffix(".txt") + ".warc.gz")
            if not files.rename(status.getPath(), target):
                raise OSError(f"could not rename {name} in {path}")


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0, segment: int = 1 << 18) -> None:
    """Write ``pages`` (page_id, url, html) as WARC archives, each record compressed on its own, to a new folder.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with the
    smallest page_id is stored and the others revisit it. A null html counts as empty, a null
    url is left out; line breaks in a url are dropped. Rows that repeat a page_id each give a
    record. ``segment`` is in bytes, 8 MB at most. Records are dated with the time of writing.
    """
    if not 0 < segment <= 1 << 23:
        raise ValueError("segment must be from 1 byte to 8 MB")
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", F.regexp_replace("url", r"[\r\n]+", "").alias("url"), html.alias("html"))
    digests = stored(pages.select("page_id", F.sha1("html").alias("sha"), F.octet_length("html").cast("long")
                                  .alias("n_bytes")), "payload-digests")
    repeated = (digests.where(F.col("n_bytes") >= revisit_from).groupBy("sha")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
                .where("copies > 1").select("sha", "first"))
    revisits = (digests.where(F.col("n_bytes") >= revisit_from).join(repeated, "sha")
                .where("page_id > first").select("page_id", F.col("first").alias("refers_to")).distinct())
    # The chunked record table: only a chunk at a time leaves Spark for the compressing step.
    n_bytes = F.octet_length("html").cast("long")
    last = F.when(F.col("refers_to").isNull(), F.greatest(F.ceil(n_bytes / segment) - 1, F.lit(0))).otherwise(0)
    part = F.expr(f"substring(cast(html AS binary), cast(chunk * {segment} + 1 AS int), {segment})")
    chunks = (pages.join(revisits, "page_id", "left")
              .select("page_id", "url", "html", base32(F.sha1("html")).alias("digest"), n_bytes.alias("n_bytes"),
                      "refers_to", last.alias("last_chunk"))
              .select("*", F.explode(F.sequence(F.lit(0).cast("long"), "last_chunk")).alias("chunk"))
              .select("page_id", "url", "digest", "n_bytes", "refers_to", "chunk",
                      (F.col("chunk") == F.col("last_chunk")).alias("last"),
                      F.when(F.col("refers_to").isNull(), part).alias("part")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(0, batch.num_rows, 16) for row in batch.slice(at, 16).to_pylist())
        held, size = [], 0
        for record in _records(rows, date):
            # A member ends with the record's length in four bytes, of which the last is zero below 16 MB.
            # The text writer ends each line with that byte.
            held.append(zlib.compress(record, wbits=31)[:-1])
            size += len(held[-1])
            if size > 1 << 22:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["value"])
                held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["value"])

    members = chunks.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
    members.write.option("lineSep", "\0").text(path)
    _name_archives(pages.sparkSession, path)


_FIELD = re.compile(r"([^:\r\n]+): ?([^\r\n]*)")
_PAGE = re.compile(r"<urn:page:(-?\d*)")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each page record of archives written by ``write_archives``.

    Length and digest come from the payload as read, part by part; a revisit has those of
    the page it refers to. ``intact`` tells whether every length and digest agrees with what
    the archive states. An archive is read by one task in order, as compressed files are.
    """
    def number(value: str | None) -> int | None:
        found = _PAGE.match(value or "")
        return int(found[1]) if found and found[1] else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry, digest, length, stated, good = None, hashlib.sha1(), 0, {}, True

        def finished() -> list[tuple]:
            if entry is None:
                return []
            found = base64.b32encode(digest.digest()).decode()
            promised = stated["WARC-Payload-Digest"].removeprefix("sha1:")
            if stated["WARC-Type"] == "revisit":
                return [(number(stated["WARC-Record-ID"]), entry, promised, "revisit",
                         number(stated["WARC-Refers-To"]), good)]
            return [(number(stated["WARC-Record-ID"]), length, found, "response", None,
                     good and length == entry and found == promised)]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_ARROW)],
                                              schema=_ARROW)

        for batch in batches:
            out = []
            for record in batch.column(0).to_pylist():
                head, _, block = record.removeprefix(_START).partition(_END)
                fields = dict(_FIELD.findall(head.decode()))
                if block.endswith(_END) and int(fields["Content-Length"]) < len(block):  # the last record of an archive
                    block = block.removesuffix(_END)
                if fields["WARC-Type"] != "continuation":
                    out += finished()
                    http, _, part = block.partition(_END)
                    entry = int(dict(_FIELD.findall(http.decode()))["Content-Length"])
                    digest, length, stated, good = hashlib.sha1(), 0, fields, True
                else:
                    part = block
                good = good and int(fields["Content-Length"]) == len(block)
                digest.update(part)
                length += len(part)
                if so_far := fields.get("WARC-Digest-So-Far"):
                    good = good and so_far == "sha1:" + base64.b32encode(digest.digest()).decode()
            yield table(out)
        yield table(finished())

    records = spark.read.option("lineSep", (_END + _START).decode()).text(path).where("value != ''")
    return records.select(F.col("value").cast("binary")).mapInArrow(run, RECORDS)


def archive_round_trip(pages: DataFrame, revisit_from: int = 0) -> DataFrame:
    """Write pages to archives in the shared work folder, and read them back."""
    spark = pages.sparkSession
    path = f"{work_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(pages, path, revisit_from)
    return read_archives(spark, path)
