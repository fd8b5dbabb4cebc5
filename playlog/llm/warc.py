"""WARC archives written and read by Spark.

Every record is a gzip member of its own, so an archive can be read from any
member on.  The reader cuts files into byte ranges: a task looks for gzip's
magic bytes in its range, decodes what follows to tell members from chance
hits, and owns the records that start inside, reading on past the range's end
where the last one needs it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 32 << 20
_PIECE = 1 << 16
_EMPTY_MEMBER = zlib.compressobj(wbits=31).flush()
_RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary"
)


def _member(data: bytes) -> bytes:
    """A gzip member whose last byte is zero, as the size it ends with is below 2^24."""
    packer = zlib.compressobj(wbits=31)
    packed = packer.compress(data) + packer.flush()
    return packed if packed[-1] == 0 else packed + _EMPTY_MEMBER


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]') if url else f'urn:page:{page_id}'}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if refers_to is None:
        block += payload
    else:
        head += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_pages(pages: DataFrame, path: str, revisit_bytes: int = 0, date: str | None = None) -> None:
    """Writes a WARC record for every row of ``pages`` (page_id, url, html) into new files below ``path``.

    Of rows with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the largest page_id is a response and the others revisit it.  Null
    html is an empty payload; a null url becomes the page's own URN.  Repeated
    rows of the largest page_id are all responses.

    The files go through Spark's text writer, which works on every store and
    commits whole tasks only.  The writer ends each row with a fixed byte: the
    zero that ends every member here.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    first = (
        rows.where(F.octet_length("html") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                out = []
                for row in batch.slice(at, 256).to_pylist():
                    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                    refers_to = None if row["first_id"] in (None, row["page_id"]) else row["first_id"]
                    record = _record(row["page_id"], row["url"], row["html"].encode(), digest, refers_to, date)
                    out.append(_member(record)[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["member"])

    members = rows.join(first, "digest", "left").mapInArrow(pack, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


class RangeReader:
    """The members of one file that start in a byte range."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self.file, self.start, self.end = file, start, end
        self.size = file.size()
        # two more bytes, as the last magic may begin at the range's last byte
        self.data = self._read(start, end - start + 2)

    def _read(self, at: int, n: int) -> bytes:
        return self.file.read_at(min(n, self.size - at), at) if at < self.size else b""

    def _inflate(self, at: int) -> tuple[bytes, int] | None:
        """A member's content and its end in the data, or None if no WARC member starts here."""
        decoder, out, fed = zlib.decompressobj(wbits=31), [], at
        while not decoder.eof:
            if fed >= len(self.data):
                more = self._read(self.start + len(self.data), max(_PIECE, len(self.data) - at))
                if not more:
                    raise ValueError(f"the record at byte {self.start + at} is cut off")
                self.data += more
            piece = self.data[fed : fed + _PIECE]
            fed += len(piece)
            try:
                out.append(decoder.decompress(piece))
            except zlib.error:
                return None
            if len(out) < 3:
                begin = b"".join(out)[:5]
                if not b"WARC/".startswith(begin):
                    return None
        return b"".join(out), fed - len(decoder.unused_data)

    def members(self) -> Iterator[tuple[int, bytes]]:
        """Offset in the file and content of each member."""
        at = self.data.find(MAGIC)
        while 0 <= at < self.end - self.start:
            found = self._inflate(at)
            offset, next_at = self.start + at, at + 1
            if found:
                content, next_at = found
                if content:
                    yield offset, content
            at = self.data.find(MAGIC, next_at)


def parse_record(content: bytes) -> dict:
    """Fields of a response or revisit record; a response's payload is checked against its digest."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"(?m)^([A-Za-z-]+): *(.*?)\r?$", head.decode("utf-8", "replace")))
    fields = {k.lower(): v for k, v in fields.items()}
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    length = re.search(rb"(?mi)^content-length: *([0-9]+)", http)
    if fields["warc-type"] != "revisit":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest not in (None, found):
            raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
        digest, length = found, None
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": digest,
        "payload_bytes": int(length[1]) if length else len(payload),
        "payload": payload,
    }


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """One row for each record of the WARC files at ``path``: file, file_offset and the record's fields.

    Files hold one gzip member a record and lie where Python tasks can open
    them (a shared folder, or a store that pyarrow knows).  A record is read
    whole into memory, a range in pieces of ``range_bytes``.  With
    ``payloads=False`` payloads are checked but not returned.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    ranges = files.select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start")
    )
    schema = pa.schema([("file", pa.string()), ("file_offset", pa.int64())])
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    for name in re.findall(r"(\w+) \w+(?:,|$)", _RECORD):
        schema = schema.append(pa.field(name, kinds.get(name, pa.string())))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                uri = re.sub("^file:/+", "file:///", row["path"])
                store, name = pa.fs.FileSystem.from_uri(quote(uri, safe="/:%@="))
                with store.open_input_file(name) as file:
                    held, size = [], 0
                    for offset, content in RangeReader(file, row["start"], row["start"] + range_bytes).members():
                        record = parse_record(content)
                        record["payload"] = record["payload"] if payloads else None
                        held.append({"file": row["path"], "file_offset": offset, **record})
                        size += len(content) if payloads else 200
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema)

    spread = ranges.repartition(max(1, ranges.count()))
    return spread.mapInArrow(read, f"file string, file_offset long, {_RECORD}")
