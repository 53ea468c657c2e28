"""Web archives (WARC 1.1) written and read in parallel.

Every record is a gzip member of its own, so an archive can be read from any member on. The reader
cuts files into byte ranges. A task looks for gzip's magic number in its range, decodes what
follows and takes it for a member only if a WARC header comes out; from there it reads on, member
by member. A record belongs to the range in which its member starts, even if it ends beyond.

Pages with equal payloads are stored once: one record holds it, the others are revisits that
refer to that record and give the payload's length and digest.
"""

from __future__ import annotations

import base64
import datetime as dt
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.workers import map_arrow, slices, utf8
from tarmac.session import scratch_path

MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads with more than one page in this many are few enough to broadcast.
OFTEN = 1000
_READ = 1 << 16


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file that all executors share."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def find_originals(pages: DataFrame, least: int) -> DataFrame:
    """Adds ``original``: the largest page_id with the same ``digest``, if other pages have it too.

    Payloads shorter than ``least`` bytes have none.
    """
    spark = pages.sparkSession
    long_ones = pages.filter(F.col("size") >= least)
    path = scratch_path(spark, "copies")
    (long_ones.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
     .filter("n > 1").write.parquet(path))
    copies = spark.read.parquet(path)  # its size is known, so a small one is broadcast
    bound = copies.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") * OFTEN > bound
    first = copies.filter(often).select("digest", F.col("original").alias("_often"))
    others = copies.filter(~often).select(F.col("digest").alias("_key"), F.col("original").alias("_rare"))
    marked = pages.join(F.broadcast(first), "digest", "left")
    # Pages that need no further look get a key of their own, so that none is frequent.
    look = F.col("_often").isNull() & (F.col("size") >= least)
    key = F.when(look, F.col("digest")).otherwise(F.concat_ws("-", F.lit("page"), "page_id", "digest"))
    return (marked.withColumn("_key", key).join(others, "_key", "left")
            .withColumn("original", F.when(F.col("size") >= least, F.coalesce("_often", "_rare")))
            .drop("_key", "_often", "_rare"))


def _record(page, url, payload: bytes, digest: str, original, date: str) -> bytes:
    """One record as a gzip member."""
    revisit = original is not None and original != page
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{page}>" if page is not None else uuid.uuid4().urn.join("<>")),
        ("WARC-Date", date),
        # A header ends with its line, so white space and control characters are escaped.
        ("WARC-Target-URI", url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("WARC-Refers-To", f"<urn:page:{original}>" if revisit else None),
        ("WARC-Profile", PROFILE if revisit else None),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v) + "\r\n"
    state = zlib.compressobj(6, zlib.DEFLATED, 31)
    return state.compress(head.encode() + block + b"\r\n\r\n") + state.flush()


def write_archives(pages: DataFrame, folder: str, least: int = 1000,
                   file_bytes: int = 1 << 30) -> DataFrame:
    """Writes pages (page_id, url, html) to archives in ``folder``; returns (path, bytes, records).

    The payload is the html in UTF-8, null as empty. Of pages with equal payloads of ``least``
    bytes or more, those with the largest page_id hold it and the others revisit it. Every attempt of a
    task writes files of its own; only those of the successful one are in the result. Repeated
    rows become a record each; an empty table gives no archives.
    """
    text = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", text.alias("html"), F.sha1(text).alias("digest"),
                        F.octet_length(text).alias("size"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        system, base = _open_folder(folder)
        system.create_dir(base, recursive=True)
        out, name, written, records = None, "", 0, 0
        for batch in slices(batches, 256):
            page, url, digest, original = (batch.column(c).to_pylist()
                                           for c in ("page_id", "url", "digest", "original"))
            for row in zip(page, url, utf8(batch.column("html")), digest, original):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                member = _record(*row, date)
                out.write(member)
                written, records = written + len(member), records + 1
                if written >= file_bytes:
                    out.close()
                    yield listed(name, written, records)
                    out, written, records = None, 0, 0
        if out is not None:
            out.close()
            yield listed(name, written, records)

    def listed(name, written, records):
        return pa.RecordBatch.from_arrays(
            [pa.array([f"{folder}/{name}"]), pa.array([written]), pa.array([records])],
            names=["path", "bytes", "records"])

    marked = find_originals(rows, least).select("page_id", "url", "html", "digest", "original")
    return map_arrow(marked, run, "path string, bytes long, records long").checkpoint()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def _starts_record(file, at: int) -> bool:
    """Whether a gzip member with a WARC header starts at this place."""
    file.seek(at)
    state, head = zlib.decompressobj(31), b""
    try:
        while b"\r\n\r\n" not in head and not state.eof and (data := file.read(_READ)):
            head += state.decompress(data)
            if not head.startswith(b"WARC/1."[:len(head)]):
                return False
    except zlib.error:
        return False
    return head.startswith(b"WARC/1.") and "content-length" in _fields(head.partition(b"\r\n\r\n")[0])


def first_member(file, start: int, end: int) -> int | None:
    """Place of the first record's member that starts in this range of bytes."""
    at = start
    while at < end:
        file.seek(at)
        data = file.read(min(_READ, end - at) + len(MAGIC) - 1)
        found = data.find(MAGIC)
        while found >= 0:
            if _starts_record(file, at + found):
                return at + found
            found = data.find(MAGIC, found + 1)
        at += _READ
    return None


def members(file, start: int, end: int) -> Iterator[bytes]:
    """Decoded members from ``start`` on, up to the last that starts before ``end``."""
    file.seek(start)
    at, rest = start, file.read(_READ)
    while rest and at < end:
        state, parts, used = zlib.decompressobj(31), [], 0
        while not state.eof:
            if not rest:
                raise ValueError(f"the archive breaks off in the record at byte {at}")
            parts.append(state.decompress(rest))
            used += len(rest)
            rest = state.unused_data if state.eof else file.read(_READ)
        at += used - len(rest)
        yield b"".join(parts)
        rest = rest or file.read(_READ)


def parse_record(record: bytes) -> tuple:
    """(record_id, record_type, target_uri, refers_to, payload_digest, payload_bytes, payload)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields["content-length"])]
    http, length = {}, None
    if fields.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(b"\r\n\r\n")
        http = _fields(head)
    revisit = fields.get("warc-type") == "revisit"
    if revisit:
        length = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
    kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
    return (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"),
            fields.get("warc-refers-to"), base64.b32decode(digest).hex() if kind == "sha1" else None,
            length if revisit else len(block), None if revisit else block)


def read_archives(files: DataFrame, range_bytes: int = 32 << 20) -> DataFrame:
    """All records of archives given by (path, bytes), one row each.

    Columns: record_id, record_type, target_uri, refers_to, payload_digest (hexadecimal SHA-1 as
    the record states it), payload_bytes and payload. A revisit has no payload; its length is the
    one that its HTTP header states. An archive that breaks off inside a record is an error.
    """
    ranges = files.select("path", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(range_bytes)))
                          .alias("start")).filter("start >= 0")
    tasks = files.agg(F.sum(F.ceil(F.col("bytes") / range_bytes))).first()[0] or 1
    schema = ("record_id string, record_type string, target_uri string, refers_to string, "
              "payload_digest string, payload_bytes long, payload binary")
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = [*[pa.string()] * 5, pa.int64(), pa.binary()]

    def rows(held):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=names)

    def run(batches):
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, name = _open_folder(path)
                with system.open_input_file(name) as file:
                    first = first_member(file, start, start + range_bytes)
                    held, size = [], 0
                    for record in members(file, first, start + range_bytes) if first is not None else []:
                        held.append(parse_record(record))
                        size += len(record)
                        if size > 1 << 22:
                            yield rows(held)
                            held, size = [], 0
                    if held:
                        yield rows(held)

    return map_arrow(ranges.repartition(int(tasks)), run, schema)


def page_number(urn: str) -> F.Column:
    """The page_id in a record id that ``write_archives`` gave, else NULL."""
    return F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
