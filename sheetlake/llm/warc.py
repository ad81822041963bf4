"""Web archives (WARC): writing pages as records, and reading damaged archives.

Each page becomes one record. Of pages with equal, not too short bodies one is
stored whole, and the others are ``revisit`` records that refer to it. Records
are built and written by Spark itself, so archives can lie wherever Spark can
write.

The reader checks every record. After a failed check it looks for the next place
where a record, or a compressed member, starts validly. It goes on from there
and reports the bytes in between as a gap, so damage costs no later record.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetlake.session import ship_package

LEAST_SHARED_BYTES = 1000
#: Bounds an archive file, which is read as a whole.
PAGES_PER_FILE = 10_000
#: Last byte of each compressed record.
LAST = "\0"
END = "\r\n\r\n"
ID = "urn:page:"
SCHEMA = "file string, start bigint, end bigint, problem string, type string, id string, refers_to string, uri string, digest string, payload_bytes bigint, payload binary"
BATCH_BYTES = 16 << 20
PIECE = 1 << 16

_START = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"


def _lines(*lines) -> Column:
    """Header lines; a null line is left out."""
    return F.concat_ws("\r\n", *lines)


def records(pages: DataFrame, key: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """One WARC record per page, as text without its closing empty lines.

    Null bodies are empty. Among equal bodies of at least ``LEAST_SHARED_BYTES``
    the largest key is a ``response``, also where it is repeated, and the others
    revisit it. A null key is smaller than any other.
    """
    text = F.coalesce(F.col(body), F.lit(""))
    page = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), text.alias("body"), F.octet_length(text).alias("size"), F.sha1(text.cast("binary")).alias("digest"))
    shared = page.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.max("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    page = page.join(shared, "digest", "left")
    revisit = F.coalesce(F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("key")), F.lit(False))
    http = F.concat(_lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), F.concat(F.lit("Content-Length: "), "size")), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "body"))
    name = lambda c: F.concat(F.lit(f"<{ID}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    head = _lines(
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("key")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("first"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    return page.select(F.concat(head, F.lit(END), block).alias("record"))


def _compressed(record: str) -> bytes:
    """A record with its closing empty lines as a gzip member of its own, which ends in ``LAST``.

    A member ends in its length's highest byte, 0 below 16 MiB. After a larger
    one follows an empty member.
    """
    data = gzip.compress(record.encode() + END.encode(), 6, mtime=0)
    return data if data.endswith(LAST.encode()) else data + gzip.compress(b"", mtime=0)


@F.arrow_udf(T.BinaryType())
def _members_without_last(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for part in texts:
        yield pa.array((_compressed(t.as_py())[:-1] for t in part), pa.binary())


def write_archives(pages: DataFrame, path: str, **columns: str) -> None:
    """Writes ``records`` of the pages as archive files in a new folder, each record compressed by itself.

    So damage to one record leaves the others readable. Spark's text writer
    takes any bytes and adds each member's last one as its line end.
    """
    ship_package(pages.sparkSession)
    out = records(pages, **columns).select(_members_without_last("record").cast("string").alias("member"))
    out.write.option("lineSep", LAST).option("maxRecordsPerFile", PAGES_PER_FILE).text(path)


def _members(data: bytes) -> Iterator[tuple[int, int, bytes, str | None]]:
    """(start, end, content, problem) of each compressed member, or of the whole file if it is plain."""
    if not data.startswith(_MEMBER) and _START.search(data):
        yield 0, len(data), data, None
        return
    at = 0
    while at < len(data):
        reader, parts, problem, read = zlib.decompressobj(31), [], None, at
        try:
            while read < len(data) and not reader.eof:
                before = reader.copy()
                parts.append(reader.decompress(data[read : read + PIECE]))
                read += PIECE
            if not reader.eof:
                problem = "truncated member"
        except zlib.error as e:
            problem = f"damaged member: {e}"
            parts.extend(_up_to_error(before, data[read : read + PIECE]))
        end = min(read, len(data)) - len(reader.unused_data) if problem is None else _next_member(data, at + 1)
        yield at, end, b"".join(parts), problem
        at = end


def _up_to_error(reader, piece: bytes) -> Iterator[bytes]:
    """What a piece gives, byte by byte, before the place where it cannot be decompressed."""
    try:
        for i in range(len(piece)):
            yield reader.decompress(piece[i : i + 1])
    except zlib.error:
        return


def _next_member(data: bytes, at: int) -> int:
    """Where the next member starts whose first bytes can be decompressed, or the end."""
    while (at := data.find(_MEMBER, at)) >= 0:
        try:
            if _START.match(zlib.decompressobj(31).decompress(data[at : at + 4096], 64)):
                return at
        except zlib.error:
            pass
        at += 1
    return len(data)


def _record(data: bytes, at: int) -> tuple[int, dict] | str:
    """The end and fields of the record at a place, or what is wrong with it."""
    if not _START.match(data, at):
        return "no version line"
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        return "unfinished header"
    head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:])}
    if not head.get("content-length", "").isdecimal():
        return "no content length"
    start = head_end + 4
    end = start + int(head["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return "wrong content length"
    http, _, payload = data[start:end].partition(b"\r\n\r\n")
    if not head.get("content-type", "").startswith("application/http"):
        http, payload = b"", data[start:end]
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
    kind = head.get("warc-type")
    if kind != "revisit" and len(digest) == 40 and hashlib.sha1(payload).hexdigest() != digest:
        return "wrong payload digest"
    size = re.search(rb"(?im)^content-length: *(\d+)", http) if kind == "revisit" else None
    return end + 4, {
        "type": kind, "id": head.get("warc-record-id", "").strip("<>"), "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
        "uri": head.get("warc-target-uri"), "digest": digest or None, "payload_bytes": int(size[1]) if size else len(payload), "payload": payload,
    }


def salvage(data: bytes) -> Iterator[dict]:
    """Every sound record of an archive, and every gap as a row with a ``problem``.

    ``start`` and ``end`` are places in the file. In compressed files they are
    those of the member that holds the record or gap.
    """
    for first, last, content, problem in _members(data):
        place = (lambda a, b: (a, b)) if content is data else (lambda a, b: (first, last))
        at = 0
        while at < len(content):
            found = _record(content, at)
            if isinstance(found, str):
                sound = (m.start() for m in _START.finditer(content, at + 1) if not isinstance(_record(content, m.start()), str))
                end = next(sound, len(content))
                fields: dict = {"problem": found}
            else:
                end, fields = found
            fields["start"], fields["end"] = place(at, end)
            yield fields
            at = end
        if problem:
            yield {"problem": problem, "start": first, "end": last}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archive files in a folder, compressed or not.

    Gaps have a ``problem`` and no record fields. Revisits have no payload;
    their ``payload_bytes`` and ``digest`` are those of the page. Empty files
    give no rows.
    """
    ship_package(spark)
    schema = pa.schema([(n, {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in SCHEMA.split(", "))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                held, size = [], 0
                for fields in salvage(content.as_py()):
                    held.append(fields | {"file": file.as_py()})
                    size += len(fields.get("payload") or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(rows, SCHEMA)
