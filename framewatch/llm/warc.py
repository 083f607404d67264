"""Web archives (WARC 1.1) written and read by Spark, with a merged capture index.

Every page becomes a record. Of pages with equal payloads only the one with the
smallest id is stored in full; the others are ``revisit`` records that refer to
it and keep the HTTP headers only. Records are text, so Spark's text writer puts
them into gzip files on any storage, and retried tasks leave no partial files.

Each archive file gives one sorted run of captures (URL key, time, id). The key
range is divided at keys taken from a sample, every run is cut there, and for
each range the runs' slices are merged by a loser tree into one ordered history.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewatch.llm.order import in_sample

MIN_SHARED = 100  # bytes of a payload from which copies are revisits
RANGE = 20_000  # captures merged together, on average
SAMPLE = 10_000  # captures whose keys divide the range
CRAWLED = "2026-01-01T00:00:00Z"  # time of pages that have none
_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = "url_key string, captured string, page_id string, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to string"
_NAMES = [c.split()[0] for c in CAPTURE.split(", ")]


def _header(name: str, value: Column | str) -> Column:
    value = F.lit(value) if isinstance(value, str) else value
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", time_col: str | None = None) -> DataFrame:
    """``(record)``: the WARC record of every page, without its last line break.

    A null payload is empty, a null URL leaves its header out, and a null id
    gives a record without an id that others never refer to.
    """
    page = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(url_col, r"[\x00-\x20]", "%20").alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"),
        F.coalesce(F.date_format(F.col(time_col).cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss'Z'") if time_col else F.lit(None), F.lit(CRAWLED)).alias("time"),
    )
    sized = page.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    copies = sized.where(F.col("size") >= MIN_SHARED).groupBy(F.col("digest").alias("_digest"))
    first = copies.agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL").drop("n")
    known = sized.join(first, F.col("digest") == F.col("_digest"), "left")
    again = F.coalesce(F.col("first") != F.col("id"), F.col("first").isNotNull())
    urn = lambda c: F.concat(F.lit(f"<{_ID}"), F.col(c).cast("string"), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n")
    )
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", urn("id")),
        _header("WARC-Date", F.col("time")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(again, F.concat(_header("WARC-Refers-To", urn("first")), _header("WARC-Profile", _PROFILE))).otherwise(F.lit("")),
        _header("Content-Type", "application/http; msgtype=response"),
        _header("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
        F.col("block"),
        F.lit("\r\n"),
    )
    return known.withColumn("block", block).select(record.alias("record"))


def write_archives(rows: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Write records as gzip archives into a new folder."""
    options = {"lineSep": "\r\n", "compression": "gzip", "maxRecordsPerFile": records_per_file}
    rows.write.options(**options).text(path)


def url_key(url: str | None) -> str:
    """Sort key of a URL: host names from the top domain down, then path and query, in lower case."""
    try:
        parts = urlsplit(url or "")
        host = parts.hostname or ""
    except ValueError:
        return (url or "").lower()
    host = host.removeprefix("www.")
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_archive(content: bytes) -> Iterator[dict]:
    """Captures of one archive file with their payloads; fails where a digest or a length is wrong."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
        while first := stream.readline():
            if first != b"WARC/1.1\r\n":
                raise ValueError(f"not a WARC record: {first[:40]!r}")
            head = _headers(stream)
            block = io.BytesIO(stream.read(int(head["content-length"])))
            if stream.read(4) != b"\r\n\r\n":
                raise ValueError(f"cut-off record {head.get('warc-record-id')}")
            block.readline()
            size, payload = int(_headers(block)["content-length"]), block.read()
            digest = head["warc-payload-digest"].removeprefix("sha256:")
            if head["warc-type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                raise ValueError(f"damaged payload of {head.get('warc-record-id')}")
            name = lambda h: head[h].strip("<>").removeprefix(_ID) if h in head else None
            url = head.get("warc-target-uri")
            yield {
                "url_key": url_key(url), "captured": head["warc-date"], "page_id": name("warc-record-id"), "url": url,
                "payload_bytes": size, "payload_digest": digest, "record_type": head["warc-type"],
                "refers_to": name("warc-refers-to"), "payload": payload,
            }


def _order(capture: dict) -> tuple:
    return capture["url_key"], capture["captured"], capture["page_id"] or ""


def merged(runs: list[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree.

    Inner nodes keep the loser of their match, so after a capture is taken only
    the matches on its leaf's way to the root are played again.
    """
    n = len(runs)
    at = [0] * n
    head = lambda r: (0, _order(runs[r][at[r]]), r) if at[r] < len(runs[r]) else (1, (), r)
    losers = [-1] * n

    def play(run: int) -> int:
        node = (run + n) // 2
        while node:
            if losers[node] < 0:  # first match at this node: wait for the other side
                losers[node] = run
                return -1
            if head(losers[node]) < head(run):
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for r in range(n):
        winner = max(winner, play(r))
    while n and at[winner] < len(runs[winner]):
        yield runs[winner][at[winner]]
        at[winner] += 1
        winner = play(winner)


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """All captures of a folder of archives in one order.

    Columns: those of ``CAPTURE``, and ``part, place``, by which the captures are
    ordered by URL key, time and id. Payloads are checked and left in the archives.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def runs(batches):
        for b in batches:
            for name, content in zip(b.column(0).to_pylist(), b.column(1)):
                run = sorted(({k: c[k] for k in _NAMES} for c in read_archive(content.as_py())), key=_order)
                columns = {"run": [name] * len(run), **{c: [x[c] for x in run] for c in _NAMES}}
                yield pa.RecordBatch.from_pydict(columns, _schema("run"))

    captures = files.mapInArrow(runs, f"run string, {CAPTURE}").checkpoint()
    total = captures.count()
    spread = captures.where(in_sample(F.xxhash64("page_id", "url"), SAMPLE, total)).select("url_key", "captured", "page_id").collect()
    keys = sorted((r.url_key, r.captured, r.page_id or "") for r in spread)
    parts = min(-(-total // RANGE), len(keys) + 1)
    edges = [keys[(i * len(keys) - 1) // parts] for i in range(1, parts)]
    after = [F.struct(*map(F.lit, e)) <= F.struct("url_key", "captured", F.coalesce("page_id", F.lit(""))) for e in edges]
    part = F.lit(0) if not after else F.aggregate(F.array(*after), F.lit(0), lambda n, x: n + x.cast("int"))
    fields = F.struct(*_NAMES)
    slices = captures.withColumn("part", part.cast("bigint")).groupBy("part", "run").agg(F.sort_array(F.collect_list(fields)).alias("slice"))

    def merge(batches):
        held: list[list[dict]] = []
        part = None
        for b in batches:
            for p, run in zip(b.column(0).to_pylist(), b.column(1)):
                if held and p != part:
                    yield _placed(part, held)
                    held = []
                part = p
                held.append(run.as_py())
        if held:
            yield _placed(part, held)

    return slices.select("part", "slice").repartition("part").sortWithinPartitions("part").mapInArrow(merge, f"part bigint, place bigint, {CAPTURE}")


def _schema(*before: str) -> pa.Schema:
    kind = lambda c: pa.int64() if c in ("part", "place", "payload_bytes") else pa.string()
    return pa.schema([(c, kind(c)) for c in (*before, *_NAMES)])


def _placed(part: int, runs: list[list[dict]]) -> pa.RecordBatch:
    rows = list(merged(runs))
    columns = {"part": [part] * len(rows), "place": list(range(len(rows))), **{c: [r[c] for r in rows] for c in _NAMES}}
    return pa.RecordBatch.from_pydict(columns, _schema("part", "place"))
