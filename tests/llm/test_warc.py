"""Archives as a round trip, and merged runs against sorting."""

import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from framewatch.llm import warc


def test_merge_equals_sorting():
    rng = random.Random(0)
    for n in (1, 2, 3, 5, 8, 13):
        runs = [sorted(({"url_key": str(rng.randint(0, 9)), "captured": "", "page_id": str(rng.randint(0, 99))} for _ in range(rng.randint(0, 20))), key=warc._order) for _ in range(n)]
        assert list(map(warc._order, warc.merged(runs))) == sorted(warc._order(c) for r in runs for c in r)
    assert list(warc.merged([])) == []


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RANGE", 4)
    long, odd = "é" * 60, "WARC/1.1\r\nContent-Length: 3\r\n\r\n" + "x\r\n\r\n" * 30
    pages = [(9, "http://b.org/x", long), (3, "http://a.b.org/x?q", long), (4, "http://www.b.org/x", long), (5, None, None), (6, "", "short"), (7, "http://[", "short"), (1, "a b\r\nc", odd), (11, "http://b.org/x", odd), (12, "z", ""), (None, "u", "q" * 200)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    warc.write_archives(warc.records(table.withColumn("digest", F.lit("clash"))), str(tmp_path / "w"), 2)
    got = warc.capture_history(spark, str(tmp_path / "w")).orderBy("part", "place").collect()
    keys = [(r.url_key, r.captured, r.page_id or "") for r in got]
    assert keys == sorted(keys) and len(got) == len(pages) and len({r.part for r in got}) > 1
    of = {r.page_id: r for r in got}
    for i, _, html in pages:
        payload = (html or "").encode()
        r = of[None if i is None else str(i)]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {i: r.refers_to for i, r in of.items() if r.record_type == "revisit"} == {"9": "3", "4": "3", "11": "1"}
    warc.write_archives(warc.records(table.limit(0)), str(tmp_path / "none"))
    assert warc.capture_history(spark, str(tmp_path / "none")).count() == 0


def test_damaged_archive():
    with pytest.raises(ValueError):
        list(warc.read_archive(gzip.compress(b"WARC/1.0\r\n")))
