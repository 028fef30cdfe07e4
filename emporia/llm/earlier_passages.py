"""Remove word passages that a document with a smaller id already has.

A passage is a window of ``width`` words. To find the windows that two documents share, only
their anchors meet: short windows at positions whose remainder modulo 7 is 0, 1 or 3. These
remainders form a difference cover: each remainder is a difference of two of them, so two
copies of a passage, wherever they begin, have an anchor at the same place in both.

1. Anchors that only one document has are dropped; most text ends here.
2. Around the others the match is extended: every full window that holds one is compared
   with the same window elsewhere, and is removed where a document with a smaller id has it.

What is compared are 64-bit hashes. A slice of text sends each hash once, with the ids of all
its documents, so a very common passage costs one row a slice. The texts are shuffled once
and used in both steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.hashing import mix, text_slices, word_bounds, word_hashes

# The difference cover of remainders modulo PERIOD.
PERIOD, COVER = 7, (0, 1, 3)
_OWNER = np.uint64(0x9E3779B97F4A7C15)
_SEEN = "hash long, doc_id long, others array<long>"


class _Slice:
    """The words of a slice of texts: their hashes, their texts and their places in these."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.words, self.first = word_hashes(data, offsets, fold_case=False)
        self.lengths = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.place = np.arange(len(self.words)) - self.first[self.owner]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of the ``width`` words from every word on, and whether the text has so many."""
        sums = np.zeros(len(self.words), np.uint64)
        for k in range(min(width, len(sums))):
            sums[:len(sums) - k] += self.words[k:] * np.uint64(2 * k + 3)
        return mix(sums + np.uint64(width)), self.place + width <= self.lengths[self.owner]

    def anchors(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``windows``, for the anchors of windows of ``width`` words."""
        hashes, fits = self.windows(width - PERIOD + 1)
        return hashes, fits & np.isin(self.place % PERIOD, COVER) & (self.lengths >= width)[self.owner]

    def listed(self, hashes: np.ndarray, lists: pa.Array) -> np.ndarray:
        """Which words' hashes are in the list of their own text."""
        lists = lists.fill_null([])
        own = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()).astype(np.uint64)
        wanted = mix(lists.flatten().to_numpy().view(np.uint64) + own * _OWNER)
        return np.isin(mix(hashes + self.owner.astype(np.uint64) * _OWNER), wanted)


def _seen(hashes: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """One row per distinct hash: the smallest doc_id that has it and the other ones."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    hashes, docs = hashes[fresh], docs[fresh]
    head = np.ones(len(hashes), bool)
    head[1:] = hashes[1:] != hashes[:-1]
    at = np.flatnonzero(head)
    more = np.diff(np.append(at, len(hashes))) - 1
    offsets = pa.array(np.append(0, np.cumsum(more)).astype(np.int32), mask=np.append(more == 0, False))
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes[at].view(np.int64)), pa.array(docs[at]), pa.ListArray.from_arrays(offsets, pa.array(docs[~head]))],
        ["hash", "doc_id", "others"])


def _anchors(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for row, _, data, offsets in text_slices(batch.column(1)):
                part = _Slice(data, offsets)
                hashes, wanted = part.anchors(width)
                yield _seen(hashes[wanted], docs[row + part.owner[wanted]])
    return run


def _extended(width: int):
    """The full windows that hold an anchor which another document has too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            docs = batch.column(0).to_numpy()
            for row, end, data, offsets in text_slices(batch.column(1)):
                part = _Slice(data, offsets)
                hashes, is_anchor = part.anchors(width)
                shared = np.append(0, np.cumsum(is_anchor & part.listed(hashes, batch.column(2).slice(row, end - row))))
                windows, fits = part.windows(width)
                at = np.flatnonzero(fits)
                at = at[shared[at + PERIOD] > shared[at]]
                yield _seen(windows[at], docs[row + part.owner[at]])
    return run


def _remove(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                part = _Slice(data, offsets)
                windows, fits = part.windows(width)
                gone = fits & part.listed(windows, batch.column(2).slice(row, end - row))
                begun = np.append(np.zeros(width, np.int64), np.cumsum(gone))
                stays = begun[width:] == begun[:-width]
                kept, bounds = _joined(data, offsets, stays)
                removed = np.append(0, np.cumsum(~stays))[part.first]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row), pa.array(part.lengths), pa.array(np.diff(removed)),
                    pa.LargeStringArray.from_buffers(end - row, pa.py_buffer(bounds), pa.py_buffer(kept)).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"])
    return run


def _joined(data: np.ndarray, offsets: np.ndarray, stays: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the words that stay, joined by single spaces, and where each text begins."""
    starts, ends, first = word_bounds(data, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))[stays]
    starts, ends = starts[stays], ends[stays]
    steps = np.zeros(len(data) + 1, np.int8)
    steps[starts] += 1
    steps[ends] -= 1
    used = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
    # White space follows each word that is not its text's last.
    gaps = ends[:-1][owner[1:] == owner[:-1]]
    data = data.copy()
    data[gaps], used[gaps] = ord(" "), True
    return data[used], np.append(0, np.cumsum(used))[offsets].astype(np.int64)


def _by_document(seen: DataFrame, ids) -> DataFrame:
    """``doc_id, hashes``: for each document the hashes of the rows whose ``ids`` name it."""
    return (seen.select("hash", F.explode(ids).alias("doc_id")).groupBy("doc_id")
                .agg(F.collect_list("hash").alias("hashes")))


def remove_earlier_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: every text without what smaller doc_ids already have.

    Words are runs of characters other than ASCII white space, compared as they are. A word
    goes when a window of ``width`` words (8 or more) that covers it also starts in a row with
    a smaller doc_id; windows are judged on the whole input. ``kept`` has the other words,
    joined by single spaces. NULL texts have no words. Rows without a doc_id keep all words
    and take none from others; rows that share a doc_id take none from each other. Other
    columns are ignored.
    """
    if width <= PERIOD:
        raise ValueError(f"windows need more than {PERIOD} words")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    same = Window.partitionBy("hash")
    everyone = F.concat(F.array("doc_id"), F.coalesce("others", F.array().cast("array<long>")))

    anchors = docs.where("doc_id is not null").mapInArrow(_anchors(width), _SEEN)
    met = anchors.withColumn("slices", F.count(F.lit(1)).over(same)).where("slices > 1 or others is not null")
    extended = docs.join(_by_document(met, everyone), "doc_id", "left").mapInArrow(_extended(width), _SEEN)
    later = F.filter(everyone, lambda d: d > F.col("earliest"))
    repeated = _by_document(extended.withColumn("earliest", F.min("doc_id").over(same)), later)
    return docs.join(repeated, "doc_id", "left").mapInArrow(
        _remove(width), "doc_id long, n_words long, n_removed long, kept string")


def earlier_passages_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """How many words of each exported document an earlier one has, and the digest of the rest."""
    out = remove_earlier_passages(spark.read.parquet(f"{export_dir}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
