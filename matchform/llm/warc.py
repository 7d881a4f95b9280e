"""Web archives: write pages as WARC records, read archives in parallel splits.

Every record is a gzip member of its own. A reading task gets a byte range of a
file, looks for the first place in it where a member with a WARC header starts,
and reads all records that start inside the range, the last one to its end.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.session import fresh_path, stage_table

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 16_000_000
LEAST_PAYLOAD, MOST_TASKS = 100, 50_000
RECORD = ("page_id {}, url string, record_type string, refers_to {}, payload_bytes long, "
          "payload_digest string, payload binary, file string, offset long")


def _record(page: str, url: str | None, kind: str, refers_to: str | None, digest: str, payload: bytes, date: str) -> bytes:
    """A WARC record; a revisit has the response's HTTP head but no payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if kind == "response" else b"")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", url))
    if kind == "revisit":
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {len(block)}\r\n\r\n")
    return "\r\n".join(lines).encode("utf-8", "replace") + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a record, one archive per task, and return the
    archives' ``file`` and ``length``.

    The payload is the page in UTF-8, empty for null. Of equal payloads of at
    least 100 bytes the page with the smallest id is stored, the others refer to
    it; pages with a null id are always stored. Only archives in the returned
    table count: a repeated or lost task leaves others behind. ``folder`` must be
    shared storage; by default it is one that goes when the session ends.
    """
    folder = folder or fresh_path(pages.sparkSession, "archives")
    html = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), html.alias("payload"),
                        F.sha2(html, 256).alias("digest"))
    first = (rows.where(F.length("payload") >= LEAST_PAYLOAD).groupBy("digest")
             .agg(F.min("page").alias("first"), F.count("page").alias("n")).where("n > 1").drop("n"))
    text = lambda c: F.col(c).cast("string").alias(c)
    rows = rows.join(first, "digest", "left").select(text("page"), "url", "payload", "digest", text("first"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name, length = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page, url, payload, digest, first in batch.itertuples(index=False):
                    kind = "response" if first is None or page in (None, first) else "revisit"
                    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
                    whole = _record(page or "", url, kind, first, digest, payload, date)
                    length += out.write(pack.compress(whole) + pack.flush())
        yield pd.DataFrame({"file": [f"{folder}/{name}"], "length": [length]})

    return stage_table(rows.mapInPandas(write, "file string, length long"), "archive-list")


def members(source, start: int, end: int, size: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each WARC record that starts in ``[start, end)`` of
    an open file. Bytes that are no record, or a damaged one, are passed over."""
    source.seek(start)
    data = bytearray(source.read(min(end, size) - start + len(MAGIC) - 1))

    def inflate(at: int) -> tuple[bytes, int] | None:
        unpack, out, seen = zlib.decompressobj(31), bytearray(), False
        while not unpack.eof:
            if at >= len(data):
                more = source.read(1 << 20)
                if not more:
                    return None
                data.extend(more)
            piece = bytes(data[at:at + (1 << 16 if seen else 1 << 10)])
            try:
                out += unpack.decompress(piece)
            except zlib.error:
                return None
            if not seen and len(out) >= 5:
                if not out.startswith(b"WARC/"):
                    return None
                seen = True
            at += len(piece)
        return (bytes(out), at - len(unpack.unused_data)) if seen else None

    at = data.find(MAGIC)
    while 0 <= at < end - start:
        found = inflate(at)
        if found:
            yield start + at, found[0]
        at = data.find(MAGIC, found[1] if found else at + 1)


def parse_record(whole: bytes) -> dict | None:
    """The fields of a response or revisit record; null for other records."""
    head, _, rest = whole.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in
              (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    page = lambda name: (m := re.fullmatch(r"<urn:page:(.+)>", fields.get(name, ""))) and m[1]
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind,
            "refers_to": page("warc-refers-to"),
            "payload_bytes": len(payload) if kind == "response" else int(length[1]) if length else None,
            "payload_digest": hashlib.sha256(payload).hexdigest() if kind == "response"
            else fields.get("warc-payload-digest", "").removeprefix("sha256:"),
            "payload": payload if kind == "response" else None}


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES, id_type: str = "long") -> DataFrame:
    """The response and revisit records of gzipped WARC files, listed by
    ``file`` and ``length``: page id, url, type, the page referred to, the full
    payload's size and digest (a revisit's from its headers), the payload, and
    where the record lies. Ids that are not of ``id_type`` come back null."""
    ranges = (archives.where("length > 0")
              .select("file", "length", F.explode(F.expr(f"sequence(0L, length - 1, {split_bytes}L)")).alias("start")))
    # A row is a whole range of bytes, so rows must not be packed together by their own small size.
    ranges = ranges.repartition(min(max(ranges.count(), 1), MOST_TASKS), "file", "start")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, size, start in zip(batch["file"], batch["length"], batch["start"]):
                files, path = fs.FileSystem.from_uri(file)
                with files.open_input_file(path) as source:
                    rows, held = [], 0
                    for offset, whole in members(source, start, start + split_bytes, size):
                        record = parse_record(whole)
                        if record:
                            rows.append(record | {"file": file, "offset": offset})
                            held += len(whole)
                        if held > 8_000_000:
                            yield pd.DataFrame(rows)
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows)

    found = ranges.mapInPandas(read, RECORD.format("string", "string"))
    return found.withColumns({c: F.col(c).try_cast(id_type) for c in ("page_id", "refers_to")})
