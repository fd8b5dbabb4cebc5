"""Archives give back every page, however they are cut into ranges."""

import base64
import gzip
import hashlib
import tempfile
from pathlib import Path

from playlog.llm.warc import read_archives, write_pages


def expected(pages):
    last = {}
    for r in pages:
        last[r.html or ""] = max(r.page_id, last.get(r.html or "", r.page_id))
    out = []
    for r in pages:
        data = (r.html or "").encode()
        first = last[r.html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((f"urn:page:{r.page_id}", len(data), digest, None if first == r.page_id else f"urn:page:{first}"))
    return sorted(out, key=str)


def test_round_trip(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url", "html")
    # made-up odd pages: null, empty, repeated, and one larger than a range
    odd = [(90001, None, None), (90002, "", ""), (90003, "http://a.example/\r\nx y", "same"), (90004, "é", "same")]
    odd += [(90004, "é", "same"), (90005, "http://big.example", "".join(chr(33 + i * i % 900) for i in range(300_000)))]
    pages = pages.union(spark.createDataFrame(odd, pages.schema))
    path = f"{tempfile.mkdtemp(prefix='run-')}/archive"
    write_pages(pages.repartition(3), path)
    want = expected(pages.collect())
    texts = {f"urn:page:{r.page_id}": (r.html or "").encode() for r in pages.collect()}
    for size in (32 << 20, 20_011):
        records = read_archives(spark, path, range_bytes=size).collect()
        got = [(r.record_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in records]
        assert sorted(got, key=str) == want
        for r in records:
            assert r.record_type == ("response" if r.refers_to is None else "revisit")
            assert bytes(r.payload) == (texts[r.record_id] if r.refers_to is None else b"")
    whole = b"".join(gzip.decompress(f.read_bytes()) for f in Path(path).glob("part-*"))
    assert whole.count(b"WARC/1.1\r\n") == len(want)


def test_no_pages(spark):
    path = f"{tempfile.mkdtemp(prefix='run-')}/archive"
    write_pages(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).collect() == []
