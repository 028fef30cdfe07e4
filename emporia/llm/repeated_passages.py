"""Remove passages that occur more than once anywhere in the corpus, byte by byte.

Every string of ``length`` bytes has an anchor: the 32 bytes in it with the smallest hash.
Neighbouring strings with one anchor form a segment, and equal strings have equal anchors, so
copies can only be found among segments with one anchor. Segments whose anchor occurs once
are settled at once; equal segments, told by a hash beside their anchor's, are collapsed and
count as repeated. Up to here only places and hashes are stored. The texts are shuffled once,
to cut out the segments left over and to remove what repeats.

The remaining segments are searched in blocks through their Burrows-Wheeler transform.
Starting from the intervals of single characters, intervals are extended backwards breadth
first, so each level finds the places where the common prefix of neighbouring suffixes has
just that length. After ``length`` levels the search stops: neighbours not told apart by then
start with the same ``length`` bytes. An anchor with more segments than a block may hold has
its strings compared by their digests instead, spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.hashing import range_hashes, rolling_hashes, text_slices
from emporia.session import fresh_dir

ANCHOR = 32
BLOCK_BYTES = 1 << 20
# Segments of one anchor that a task searches at once; a segment has less than 2 * length bytes.
MOST_SEGMENTS = 20_000


def _window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, by doubling."""
    reach = 1
    while reach * 2 <= width:
        x, reach = np.minimum(x[:-reach], x[reach:]), reach * 2
    rest = width - reach
    return np.minimum(x[:len(x) - rest], x[rest:]) if rest else x


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and anchor hash of a text's segments.

    The hash's low bits give way to the position, so of equal anchors in a string the first
    counts wherever the string lies.
    """
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = rolling_hashes(data, ANCHOR)
    low = np.uint64(0xFFFFFFFF)
    ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    at = (_window_minimum(ranked, length - ANCHOR + 1) & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    last = np.concatenate((first[1:], [len(at)]))
    return first, last - 1 + length, hashes[at[first]].view(np.int64)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The order of all suffixes, by sorting prefixes of doubling length."""
    n = len(symbols)
    bits = int(symbols.max()).bit_length() + 1
    reach = max(1, 63 // bits)
    key = np.zeros(n, np.int64)
    for k in range(reach):
        key = (key << bits)
        key[:n - k] += symbols[k:] + 1
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.zeros(n, np.int64)
        rank[order] = np.cumsum(np.concatenate(([0], (ordered[1:] != ordered[:-1]).astype(np.int64))))
        if rank[order[-1]] == n - 1:
            return order
        key = rank * (n + 1)
        key[:n - reach] += rank[reach:] + 1
        reach *= 2


def repeated_starts(texts: list[bytes], length: int) -> np.ndarray:
    """Which positions of the joined ``texts`` start a string of ``length`` bytes that occurs again.

    Each text is followed by an end mark of its own, which counts as a position.
    """
    symbols = np.concatenate([np.frombuffer(t + b"\0", np.uint8) for t in texts]).astype(np.int64) + len(texts)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    symbols[ends] = np.arange(len(texts))
    n = len(symbols)
    order = suffix_array(symbols)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    before = symbols[order - 1]  # the transform: the character before each suffix
    back = place[order - 1]  # the place of the suffix that begins with it
    # The next and the previous place with the same character in the transform.
    heads = symbols[order]
    forward = np.empty(n, np.int64)
    forward[back] = np.arange(n)
    same = np.concatenate((heads[1:] == heads[:-1], [False]))
    following = np.where(same[back], forward[np.minimum(back + 1, n - 1)], n)
    preceding = np.where((back > 0) & same[back - 1], forward[back - 1], -1)

    told = np.zeros(n + 1, bool)  # whether a suffix differs from the one before it within ``length`` bytes
    low = np.flatnonzero(np.concatenate(([True], heads[1:] != heads[:-1])))
    high = np.concatenate((low[1:], [n]))
    told[low] = told[n] = True
    for _ in range(1, length):
        if not len(low):
            break
        size = high - low
        inside = np.arange(size.sum()) + np.repeat(low - np.concatenate(([0], np.cumsum(size)[:-1])), size)
        inside_low, inside_high = np.repeat(low, size), np.repeat(high, size)
        inner = before[inside] >= len(texts)  # nothing extends over an end mark
        firsts = inside[inner & (preceding[inside] < inside_low)]
        lasts = inside[inner & (following[inside] >= inside_high)]
        # Intervals of one level are disjoint, so sorting pairs their two ends.
        low, high = np.sort(back[firsts]), np.sort(back[lasts]) + 1
        new = ~told[high]
        low, high = low[new], high[new]
        told[high] = True
    alike = ~told[:n]
    repeated = np.zeros(n, bool)
    repeated[order] = alike | np.concatenate((alike[1:], [False]))
    return repeated


def _runs(flags: np.ndarray, length: int) -> np.ndarray:
    """The byte ranges that strings starting at the flagged positions cover, merged."""
    starts = np.flatnonzero(flags)
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    gap = np.flatnonzero(starts[1:] > starts[:-1] + length)
    return np.stack((starts[np.concatenate(([0], gap + 1))], starts[np.concatenate((gap, [len(starts) - 1]))] + length), axis=1)


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for row, _, data, offsets in text_slices(column):
        for i, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
            yield row + i, data[a:b]


_LISTED = "array<struct<start:int,end:int>>"


def _find_segments(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data in _texts(batch.column(2)):
                start, end, anchor = segments(data, length)
                if len(start):
                    same = pa.array(np.full(len(start), row))
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(same), batch.column(1).take(same), pa.array(start.astype(np.int32)),
                        pa.array(end.astype(np.int32)), pa.array(anchor), pa.array(range_hashes(data, start, end).view(np.int64))],
                        ["doc_id", "text_key", "start", "end", "anchor", "segment"])
    return run


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data in _texts(batch.column(0)):
            listed = batch.column(1)[row].values
            cut = [data[a:b].tobytes() for a, b in zip(listed.field(0).to_pylist(), listed.field(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([listed.field(2), listed.field(3), pa.array(cut, pa.binary())],
                                             ["anchor", "segment", "bytes"])


def _search(length: int):
    """Repeated ranges of each segment; a task's rows come ordered by anchor."""
    def found(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        flags, at, anchors, names, ranges = repeated_starts([r[2] for r in rows], length), 0, [], [], []
        for anchor, name, text in rows:
            runs = _runs(flags[at:at + len(text)], length)
            at += len(text) + 1
            if len(runs):
                anchors.append(anchor)
                names.append(name)
                ranges.append([{"start": int(a), "end": int(b)} for a, b in runs])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.RecordBatch.from_arrays([pa.array(anchors, pa.int64()), pa.array(names, pa.int64()), pa.array(ranges, kind)],
                                          ["anchor", "segment", "ranges"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None
        for batch in batches:
            for anchor, name, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if size >= BLOCK_BYTES and anchor != last:
                    yield found(rows)
                    rows, size = [], 0
                rows.append((anchor, name, text))
                size, last = size + len(text), anchor
        if rows:
            yield found(rows)
    return run


def _digests(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, name, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                count = len(text) - length + 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([anchor] * count, pa.int64()), pa.array([name] * count, pa.int64()), pa.array(range(count), pa.int32()),
                    pa.array([hashlib.blake2b(text[i:i + length], digest_size=16).digest() for i in range(count)], pa.binary())],
                    ["anchor", "segment", "start", "digest"])
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, kept = [], [], []
        for row, data in _texts(batch.column(1)):
            stays = np.ones(len(data) + 1, bool)
            for r in batch.column(2)[row].as_py() or []:
                stays[r["start"]:r["end"]] = False
            removed.append(int((~stays).sum()))
            spans.append(int((stays[1:] & ~stays[:-1]).sum()))
            kept.append(data[stays[:-1]].tobytes())
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_removed", "n_spans", "kept"])


def remove_repeated(docs: DataFrame, length: int = 200, most_segments: int = MOST_SEGMENTS) -> DataFrame:
    """``doc_id, n_removed, n_spans, kept``: every text's bytes without its repeated passages.

    A byte goes when a string of ``length`` bytes that covers it also starts elsewhere, in the
    same or any other row; both copies lose it. ``n_spans`` counts the maximal removed runs.
    ``kept`` is binary, as a passage may begin within a character. NULL counts as empty. Rows
    that repeat a doc_id are judged by their own texts. Other columns are ignored.
    """
    spark = docs.sparkSession
    work = fresh_dir(spark, "repeated-passages")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text"))
    names = "doc_id long, text_key long, start int, end int, anchor long, segment long"
    docs.mapInArrow(_find_segments(length), names).write.option("compression", "zstd").parquet(f"{work}/anchors")
    anchors = spark.read.parquet(f"{work}/anchors")
    again = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    anchors.join(again, "anchor").write.option("compression", "zstd").parquet(f"{work}/segments")
    found = spark.read.parquet(f"{work}/segments")

    # Each distinct segment with one of its places; the text is fetched only where a search is needed.
    place = [F.first(c).alias(c) for c in ("doc_id", "text_key", "start", "end")]
    (found.groupBy("anchor", "segment").agg(*place, F.count(F.lit(1)).alias("copies"))
          .write.option("compression", "zstd").parquet(f"{work}/distinct"))
    distinct = spark.read.parquet(f"{work}/distinct")
    whole = F.array(F.struct(F.lit(0).alias("start"), (F.col("end") - F.col("start")).alias("end")))
    ranges = distinct.where("copies > 1").select("anchor", "segment", whole.cast(_LISTED).alias("ranges"))
    sizes = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("copies").alias("fewest")).where("n > 1 and fewest = 1")
    unsettled = distinct.join(sizes, "anchor")

    def cut(chosen: DataFrame) -> DataFrame:
        listed = chosen.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end", "anchor", "segment")).alias("listed"))
        return _with(docs, listed, "inner").select("text", "listed").mapInArrow(_cut_segments, "anchor long, segment long, bytes binary")

    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    searched = (cut(unsettled.where(F.col("n") <= most_segments)).repartition(count, "anchor").sortWithinPartitions("anchor")
                .mapInArrow(_search(length), f"anchor long, segment long, ranges {_LISTED}"))
    strings = cut(unsettled.where(F.col("n") > most_segments)).mapInArrow(
        _digests(length), "anchor long, segment long, start int, digest binary")
    twice = strings.groupBy("digest").count().where("count > 1").select("digest")
    compared = strings.join(twice, "digest").groupBy("anchor", "segment").agg(
        F.collect_list(F.struct("start", (F.col("start") + length).alias("end"))).cast(_LISTED).alias("ranges"))
    ranges = ranges.unionByName(searched).unionByName(compared)

    covered = (found.select("doc_id", "text_key", "anchor", "segment", F.col("start").alias("from")).join(ranges, ["anchor", "segment"])
                    .select("doc_id", "text_key", F.explode(F.transform("ranges", lambda r: F.struct(
                        (r["start"] + F.col("from")).alias("start"), (r["end"] + F.col("from")).alias("end")))).alias("range"))
                    .groupBy("doc_id", "text_key").agg(F.collect_set("range").alias("ranges")))
    return _with(docs, covered, "left").select("doc_id", "text", "ranges").mapInArrow(
        _remove, "doc_id long, n_removed long, n_spans long, kept binary")


def _with(docs: DataFrame, more: DataFrame, how: str) -> DataFrame:
    more = more.withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    return docs.join(more, docs.doc_id.eqNullSafe(more._doc_id) & (docs.text_key == more._text_key), how)


def repeated_passages_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """How much of each exported document repeats, and the digest of what is left."""
    out = remove_repeated(spark.read.parquet(f"{export_dir}/documents.parquet"))
    return out.select("doc_id", (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))
