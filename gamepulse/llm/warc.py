"""Web archives: records with payload deduplication, their index and capture histories.

``write_archives`` stores pages as gzip-compressed WARC files, written by Spark to any
file system it knows. Of pages with equal payloads of at least ``REVISIT_BYTES``, that
with the smallest id is a response and the others are revisits that refer to it; a
revisit keeps the length and digest of the payload but not the payload.

``read_captures`` reads the files record by record and gives each file's captures
sorted by URL key and time. ``merge_captures`` brings these runs together: Spark deals
the captures out by ranges of key, time and id, so a URL with very many captures is
spread over several tasks, and a loser tree merges the sorted runs of each range. The
partitions of the result, one after another, form the capture history of every URL.

Null pages are empty, null URLs have an empty key, and pages without a time take
``captured_at``. Repeated ids give repeated records. An empty table gives no captures.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.arrow import staged
from gamepulse.session import scratch_path

REVISIT_BYTES = 100
RECORDS_PER_FILE = 5000
CAPTURES_PER_RANGE = 20_000
CAPTURED_AT = "2024-01-01T00:00:00Z"
CAPTURE = (
    "url_key string, captured_at string, page_id long, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, offset long"
)


def _lines(*lines: Column | str) -> Column:
    """Header lines and the blank line after them; null lines are left out."""
    return F.concat_ws("\r\n", *[F.lit(x) if isinstance(x, str) else x for x in lines], F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str, captured_at: str = CAPTURED_AT) -> None:
    """Write rows ``page_id, url, html`` (and ``captured_at``, if there is one) as WARC files."""
    time = F.col("captured_at").cast("string") if "captured_at" in pages.columns else F.lit(None)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace("url", r"[\r\n]", "").alias("url"),
        F.coalesce(time, F.lit(captured_at)).alias("time"),
        html.alias("html"),
        F.sha2(html, 256).alias("digest"),
        F.octet_length(html).alias("size"),
    )
    large = rows.where(F.col("size") >= REVISIT_BYTES).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(first, "digest").where("page_id > first").select("page_id", "first").distinct()
    rows = rows.join(revisits, "page_id", "left")
    answer = _lines(
        "HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", F.concat(F.lit("Content-Length: "), "size")
    )
    block = F.when(F.col("first").isNull(), F.concat(answer, "html")).otherwise(answer)
    named = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    record_id = lambda key: F.concat(F.lit("<urn:page:"), key, F.lit(">"))
    header = _lines(
        "WARC/1.1",
        named("WARC-Type", F.when(F.col("first").isNull(), "response").otherwise("revisit")),
        named("WARC-Record-ID", record_id(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        named("WARC-Date", F.col("time")),
        named("WARC-Target-URI", F.col("url")),
        named("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        named("WARC-Refers-To", record_id(F.col("first"))),
        "Content-Type: application/http; msgtype=response",
        named("Content-Length", F.octet_length(block).cast("string")),
    )
    # The writer ends each row with the last line feed of the record.
    records = rows.select(F.concat(header, block, F.lit("\r\n\r")).alias("value"))
    records.write.option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that sorting brings a site's pages together."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return (url or "").lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{host}){parts.path or '/'}{query}".lower() if host else (url or "").lower()


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header and block of each record. Blocks are found by their length alone."""
    offset = 0
    while line := stream.readline():
        begin, offset, header = offset, offset + len(line), {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            header[name.lower()] = value.strip()
            offset += len(line)
        size = int(header["content-length"])
        block = stream.read(size)
        stream.read(4)
        offset += len(line) + size + 4
        yield begin, header, block


def _number(uri: str | None) -> int | None:
    found = re.search(r"-?\d+", uri or "")
    return int(found.group()) if found else None


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives under ``path``, as ``CAPTURE``, sorted within each archive."""
    names = [field.split()[0] for field in CAPTURE.split(", ")]
    types = [pa.int64() if field.endswith("long") else pa.string() for field in CAPTURE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                archive, rows = name.as_py().rsplit("/", 1)[-1], []
                with gzip.open(pa.BufferReader(content.as_buffer())) as stream:
                    for offset, header, block in read_records(io.BufferedReader(stream)):
                        answer, _, payload = block.partition(b"\r\n\r\n")
                        kind = header["warc-type"]
                        size = len(payload) if kind == "response" else int(answer.rsplit(b":", 1)[1])
                        known = header["warc-payload-digest"].removeprefix("sha256:")
                        digest = hashlib.sha256(payload).hexdigest() if kind == "response" else known
                        if digest != known:
                            raise ValueError(f"{archive}: the record at {offset} is damaged")
                        key = url_key(header.get("warc-target-uri"))
                        ids = _number(header["warc-record-id"]), _number(header.get("warc-refers-to"))
                        rows.append((key, header["warc-date"], ids[0], kind, ids[1], size, digest, archive, offset))
                rows.sort(key=sort_key)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)], names
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInArrow(run, CAPTURE)


def sort_key(row: tuple) -> tuple:
    """URL key, time and page id; rows without an id come first."""
    return row[0], row[1], row[2] is not None, row[2] or 0


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison on each level for each row.

    Each inner node keeps the run that lost there, and the winner goes up.
    """
    ended = (True,)
    rests = [iter(run) for run in runs]
    heads = [next(((False, *row) for row in rest), ended) for rest in rests]
    losers: list[int | None] = [None] * len(runs)

    def play(run: int) -> int | None:
        node = (run + len(runs)) // 2
        while node:
            other = losers[node]
            if other is None:  # the first to come waits for its opponent
                losers[node] = run
                return None
            if heads[other] < heads[run]:
                losers[node], run = run, other
            node //= 2
        return run

    best = None
    for run in range(len(runs)):
        best = play(run) if best is None else best
    while best is not None and heads[best] != ended:
        yield heads[best][1:]
        heads[best] = next(((False, *row) for row in rests[best]), ended)
        best = play(best)


def merge_captures(captures: DataFrame, per_range: int = CAPTURES_PER_RANGE) -> DataFrame:
    """All captures ordered by URL key, time and page id, from locally sorted runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema=None) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        keys = map(sort_key, zip(*(table.column(c).to_pylist() for c in ("url_key", "captured_at", "page_id"))))
        runs: list[list[tuple]] = []
        for place, key in enumerate(keys):
            # A run lasts as long as the rows of an archive keep coming in order.
            if not runs or key < runs[-1][-1][:-1]:
                runs.append([])
            runs[-1].append((*key, place))
        order = pa.array([row[-1] for row in merge_runs(runs)], pa.int64())
        yield from table.take(order).combine_chunks().to_batches()

    rows = staged(captures, "captures")
    dealt = rows.repartitionByRange(rows.count() // per_range + 1, "url_key", "captured_at", "page_id")
    return dealt.mapInArrow(run, CAPTURE)


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, and return the capture histories read back from the archives."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return merge_captures(read_captures(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset"
    )
