"""WARC archives of web pages with a globally ordered capture index.

Writing: pages are dealt to archives, each a WARC file of gzip members written by one task
together with its capture run, the archive's index lines sorted by URL key and time. A
payload that several pages share is stored once, as a response; the others become revisit
records. Files are written under a temporary name and renamed, so a repeated task leaves one
whole file.

Indexing: the sorted runs are merged by key range. Every merging task opens each run at the
range's first line, found through the run's sparse offsets, and a loser tree picks the next
capture. More than ``FAN_IN`` runs are first merged in groups.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.files import store, write_whole
from emporia.session import fresh_dir

FAN_IN = 256
SPARSE_LINES = 512
# What one task reads of an archive at least.
STRETCH_BYTES = 1 << 26
_EPOCH = datetime(2020, 1, 1, tzinfo=timezone.utc)
_RUN = "run string, first_key string, offset long, size long"


def url_key(url: str | None) -> str:
    """The host's labels in reverse, then the rest: all captures of a site sort together."""
    rest = re.sub(r"^[a-z+.-]*://", "", (url or "").strip().lower())
    host, _, path = rest.partition("/")
    return re.sub(r"\s", "+", ",".join(reversed(host.split("."))) + ")/" + path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, url: str, page_id: int | None, when: datetime, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member. Revisits carry the payload's digest, not its bytes."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if kind == "response" else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}')}>",
        f"WARC-Date: {when:%Y-%m-%dT%H:%M:%SZ}", f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', '+', url)}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"X-Page-ID: {'' if page_id is None else page_id}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if kind == "revisit":
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to}')}>", f"X-Refers-To-Page: {refers_to}"]
    return gzip.compress("\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def read_records(data: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content block of every record of an archive, one gzip member at a time."""
    rest = b""
    while True:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            rest = rest or data.read(1 << 16)
            if not rest:
                if parts:
                    raise ValueError("the archive ends within a record")
                return
            parts.append(member.decompress(rest))
            rest = member.unused_data
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, block[:int(headers["Content-Length"])]


def _index_file(uri: str, lines: Iterable[bytes]) -> list[tuple[str, str, int, int]]:
    """Write sorted index lines; returns every SPARSE_LINES-th line's key and offset."""
    marks, size = [], 0

    def noted() -> Iterator[bytes]:
        nonlocal size
        for i, line in enumerate(lines):
            if i % SPARSE_LINES == 0:
                marks.append((line.split(b" ", 1)[0].decode(), size))
            size += len(line)
            yield line

    write_whole(uri, noted())
    return [(uri, key, offset, size) for key, offset in marks]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages (page_id, url, html)`` below ``folder``; returns the capture runs' offsets.

    Pages with equal payloads are one response, that with the largest page_id, and revisits
    of it. NULL html is an empty payload, a NULL url an empty one. Rows that repeat both the
    response's page_id and its payload are responses too; without any page_id, all are.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                         F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha1(F.col("html").cast("binary"))
    stored = pages.select("page_id", digest.alias("digest")).groupBy("digest").agg(
        F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    given = pages.withColumn("digest", digest).join(stored, "digest", "left").select("page_id", "url", "html", "response")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, lines = f"{folder}/archives/{uuid.uuid4().hex}", []

        def records() -> Iterator[bytes]:
            offset = 0
            for batch in batches:
                for i in range(len(batch)):
                    page_id, url, html, response = (batch.column(c)[i].as_py() for c in range(4))
                    kind = "response" if response is None or response == page_id else "revisit"
                    when = _EPOCH + timedelta(seconds=(page_id or 0) % (1 << 31))
                    data = record(kind, url, page_id, when, html.encode(), response)
                    lines.append(f"{url_key(url)} {when:%Y%m%d%H%M%S} {page_id} {kind} {offset} {len(data)} {name}.warc.gz\n".encode())
                    offset += len(data)
                    yield data

        write_whole(f"{name}.warc.gz", records())
        # Only the index lines of one archive are held, about a hundredth of its size.
        marks = _index_file(f"{name}.idx", sorted(lines, key=capture_order))
        yield _runs(marks)

    return given.mapInArrow(run, _RUN)


def _runs(marks: list[tuple[str, str, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*marks)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
        columns, (pa.string(), pa.string(), pa.int64(), pa.int64()))], ["run", "first_key", "offset", "size"])


def capture_order(line: bytes) -> tuple[bytes, bytes, bytes]:
    return tuple(line.split(b" ", 2))


class LoserTree:
    """Merge sorted iterators; each step replays one path of lost matches to the root."""

    def __init__(self, runs: list[Iterator[bytes]], key=capture_order):
        self.runs, self.key, self.size = runs, key, len(runs)
        self.heads = [self._next(i) for i in range(self.size)]
        self.losers = [-1] * max(1, self.size)
        for i in range(self.size):
            self._play(i)

    def _next(self, i: int) -> tuple | None:
        line = next(self.runs[i], None)
        return None if line is None else (self.key(line), line)

    def _beats(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[a] is not None
        return (self.heads[a][0], a) < (self.heads[b][0], b)

    def _play(self, winner: int) -> None:
        at = (winner + self.size) // 2
        while at:
            if self.losers[at] < 0:  # the opponent comes later, while the tree is being built
                self.losers[at] = winner
                return
            if self._beats(self.losers[at], winner):
                self.losers[at], winner = winner, self.losers[at]
            at //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[bytes]:
        while self.size and self.heads[winner := self.losers[0]] is not None:
            yield self.heads[winner][1]
            self.heads[winner] = self._next(winner)
            self._play(winner)


def _lines_between(uri: str, offset: int, low: str | None, high: str | None) -> Iterator[bytes]:
    files, path = store(uri)
    with files.open_input_file(path) as data:
        data.seek(offset)
        for line in io.BufferedReader(data, 1 << 16):
            key = line.split(b" ", 1)[0].decode()
            if high is not None and key >= high:
                return
            if low is None or key >= low:
                yield line


def merge_runs(runs: DataFrame, folder: str, ranges: int, fan_in: int = FAN_IN) -> DataFrame:
    """Merge sorted capture runs into one file per ascending key range; returns their offsets.

    A range begins at a key, so one URL's captures are never split over two files. More than
    ``fan_in`` runs are first merged in groups, so no task has more files open.
    """
    spark = runs.sparkSession
    while (count := runs.select("run").distinct().count()) > fan_in:
        groups = -(-count // fan_in) + 1
        runs = _merged(runs, [(None, None)], F.pmod(F.xxhash64("run"), F.lit(groups)), folder, groups)
    # Sparse lines stand for equal numbers of captures, so ranges of them are even.
    firsts = (runs.repartitionByRange(ranges, "first_key").groupBy(F.spark_partition_id())
                  .agg(F.min("first_key").alias("cut")).orderBy("cut").collect())
    cuts = [r.cut for r in firsts[1:]]
    return _merged(runs, list(zip([None, *cuts], [*cuts, None])), F.lit(0), folder)


def _merged(runs: DataFrame, limits: list[tuple[str | None, str | None]], group, folder: str, groups: int = 1) -> DataFrame:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for job in batch.to_pylist():
                opened = [_lines_between(r["run"], r["offset"], job["low"], job["high"]) for r in job["runs"]]
                yield _runs(_index_file(f"{folder}/index/{uuid.uuid4().hex}.idx", LoserTree(opened)))

    marks = runs.groupBy("run").agg(F.collect_list(F.struct("first_key", "offset")).alias("marks"))
    limit = F.explode(F.array(*[F.struct(F.lit(low).cast("string").alias("low"), F.lit(high).cast("string").alias("high"))
                                for low, high in limits]))
    # The last noted line before the range; lines with the range's first key may follow it.
    offset = F.expr("coalesce(array_max(transform(filter(marks, m -> m.first_key < low), m -> m.offset)), 0L)")
    jobs = (marks.select("run", "marks", group.alias("group"), limit.alias("limit")).select("run", "marks", "group", "limit.*")
                 .groupBy("group", "low", "high").agg(F.collect_list(F.struct("run", offset.alias("offset"))).alias("runs")))
    # The jobs are tiny rows, which adaptive execution would put into one task without a fixed number.
    jobs = jobs.repartitionByRange(len(limits) * groups, "group", "low")
    out = fresh_dir(runs.sparkSession, "capture-runs")
    jobs.select("low", "high", "runs").mapInArrow(merge, _RUN).write.parquet(out)
    return runs.sparkSession.read.parquet(out)


def read_index(runs: DataFrame) -> DataFrame:
    """The captures of merged runs: ``url_key, captured_at, page_id, record_type, offset, length, archive``."""
    spark = runs.sparkSession
    names = [r.run for r in runs.select("run").distinct().collect()]  # one for each key range
    if not names:
        return spark.createDataFrame([], "url_key string, captured_at string, page_id long, record_type string, "
                                         "offset long, length long, archive string")
    part = F.split("value", " ")
    return spark.read.text(names).select(
        part[0].alias("url_key"), part[1].alias("captured_at"), part[2].try_cast("long").alias("page_id"),
        part[3].alias("record_type"), part[4].cast("long").alias("offset"), part[5].cast("long").alias("length"), part[6].alias("archive"))


def read_captures(captures: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` from the archives.

    Size and digest are those of the full payload: taken from a response's bytes, which must
    match the recorded digest, and from a revisit's headers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, data = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != name:
                    files, path = store(archive)
                    name, data = archive, files.open_input_file(path)
                data.seek(offset)
                headers, block = next(read_records(io.BytesIO(data.read(length))))
                http, _, payload = block.partition(b"\r\n\r\n")
                size, digest = int(http.rpartition(b": ")[2]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
                if headers["WARC-Type"] == "response" and (len(payload), payload_digest(payload)) != (size, digest):
                    raise ValueError(f"damaged record in {archive} at {offset}")
                page, refers = headers["X-Page-ID"], headers.get("X-Refers-To-Page")
                rows.append((int(page) if page else None, size, digest, headers["WARC-Type"], int(refers) if refers else None))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    # Index rows are tiny, so the number of tasks is given; a large archive is read by several.
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretch = F.floor(F.col("offset") / STRETCH_BYTES)
    return (captures.select("archive", "offset", "length").repartition(parts, "archive", stretch).sortWithinPartitions("archive", "offset")
                    .mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"))


def archive_pages_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Archive the exported pages, merge their index and read every capture back."""
    folder = fresh_dir(spark, "warc")
    written = fresh_dir(spark, "capture-runs")
    write_archives(spark.read.parquet(f"{export_dir}/pages.parquet"), folder).write.parquet(written)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return read_captures(read_index(merge_runs(spark.read.parquet(written), folder, ranges)))
