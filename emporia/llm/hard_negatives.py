"""Hard negatives of chosen vectors: rows of another label that score nearly as high as a positive.

Vectors are rounded to integers, so scores are exact. They are computed in a residue number
system: a block of anchors is multiplied with a block of rows modulo several small primes, in
float32 products that stay below 2**24, and Chinese remaindering gives the signed scores
back. As many primes are used as the largest components of the two blocks call for.

All anchors meet all rows, block by block. A task keeps only the best rows of each anchor, and
these short lists are ranked again in Spark. A first pass finds the positives, a second one
the negatives within the window that each positive's score sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.operators.windows import top_n_within
from emporia.session import fresh_dir

BLOCK_ROWS = 2048
# Anchor blocks whose best rows a task holds at once.
HELD_BLOCKS = 16
# Sums below this are exact in float32.
_EXACT = 1 << 24
_BLOCK = "n long, width long, ids binary, labels binary, components binary"
_BEST = "anchor_id long, slot long, score long, vec_id long"


def primes_for(width: int, bits: float) -> list[int]:
    """The largest primes whose centred residues keep a product of ``width`` terms exact, enough for signed ``bits``."""
    largest = 2 * int((_EXACT / max(1, width)) ** 0.5)
    sieve = np.ones(largest + 1, bool)
    sieve[:3] = False
    sieve[4::2] = False
    for i in range(3, int(largest ** 0.5) + 1, 2):
        if sieve[i]:
            sieve[i * i::i] = False
    chosen, have = [], 0.0
    for p in np.flatnonzero(sieve)[::-1].tolist():
        if have > bits + 1:
            break
        chosen.append(p)
        have += np.log2(p)
    if have <= bits + 1:
        raise ValueError(f"vectors of {width} components are too long for exact products")
    return chosen


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    return x - p * np.rint(x / p)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of whole numbers (as float64), exact as int64. Scores must fit 62 bits."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    most = [float(np.abs(m).max(initial=0)) for m in (a, b)]
    if not all(most):
        return np.zeros((len(a), len(b)), np.int64)
    bits = np.log2(most[0]) + np.log2(most[1]) + np.log2(width)
    if bits > 62:
        raise ValueError("the scores of these vectors may exceed 62 bits")
    digits: list[tuple[int, np.ndarray]] = []
    for p in primes_for(width, bits):
        rest = (_centred(a, p).astype(np.float32) @ _centred(b, p).astype(np.float32).T).astype(np.float64)
        # What the digits found so far leave of this prime's residue gives the next digit.
        known, radix = np.zeros_like(rest), 1
        for q, digit in reversed(digits):
            known = _centred(known * q + digit, p)
            radix = radix * q % p
        digits.append((p, _centred(_centred(rest - known, p) * pow(radix, -1, p), p)))
    scores = np.zeros((len(a), len(b)), np.int64)
    for p, digit in reversed(digits):
        scores = scores * p + digit.astype(np.int64)
    return scores


def _pack(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                vectors = part.column(2)
                lengths = vectors.value_lengths().to_numpy()
                block = np.zeros((len(part), int(lengths.max())))
                block[np.arange(block.shape[1]) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy() * scale)
                yield pa.RecordBatch.from_pydict({
                    "n": [len(part)], "width": [block.shape[1]], "ids": [part.column(0).to_numpy().tobytes()],
                    "labels": [part.column(1).to_numpy().tobytes()], "components": [_narrow(block).tobytes()]})
    return run


def _narrow(block: np.ndarray) -> np.ndarray:
    """In float32 where that holds every number of the block."""
    return block.astype(np.float32) if np.abs(block).max(initial=0) <= _EXACT else block


class _Block:
    def __init__(self, n: int, width: int, ids: bytes, labels: bytes, components: bytes):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        kind = np.float64 if len(components) == 8 * n * width else np.float32
        self.rows = np.frombuffer(components, kind).reshape(n, width).astype(np.float64)


class _Best:
    """The ``keep`` best (score, vec_id) of every slot; equal scores go to the smaller vec_id."""

    def __init__(self, slots: int, keep: int):
        self.keep, self.floor = keep, np.full(slots, np.iinfo(np.int64).min)
        self.slot = self.score = self.vec_id = np.zeros(0, np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        slot, score, vec_id = (np.concatenate(x) for x in ((self.slot, slot), (self.score, score), (self.vec_id, vec_id)))
        order = np.lexsort((vec_id, -score, slot))
        slot = slot[order]
        turn = np.arange(len(slot)) - np.searchsorted(slot, slot)
        order = order[turn < self.keep]
        self.slot, self.score, self.vec_id = slot[turn < self.keep], score[order], vec_id[order]
        full = turn == self.keep - 1
        self.floor[slot[full]] = score[order][turn[turn < self.keep] == self.keep - 1]


def _search(slots: int, keep: int, wanted: Callable):
    """The best rows for each anchor's slots; the tables' columns are an anchor block's, ``windows``, a row block's."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[_Block, np.ndarray, _Best]] = {}

        def found() -> Iterator[pa.RecordBatch]:
            for anchors, _, best in held.values():
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    anchors.ids[best.slot // slots], best.slot % slots, best.score, best.vec_id)], ["anchor_id", "slot", "score", "vec_id"])
            held.clear()

        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(11))):
                if row[2] not in held:
                    if len(held) == HELD_BLOCKS:
                        yield from found()
                    anchors = _Block(*row[:5])
                    windows = np.frombuffer(row[5], np.int64).reshape(-1, slots, 2)
                    held[row[2]] = anchors, windows, _Best(slots * len(anchors.ids), keep)
                anchors, windows, best = held[row[2]]
                others = _Block(*row[6:])
                scores = exact_products(anchors.rows, others.rows)
                may = wanted(anchors, others)
                for slot in range(slots):
                    low, high = windows[:, slot, 0], windows[:, slot, 1]
                    own = np.arange(len(anchors.ids)) * slots + slot
                    a, b = np.nonzero(may & (scores >= np.maximum(low, best.floor[own])[:, None]) & (scores <= high[:, None]))
                    best.add(own[a], scores[a, b], others.ids[b])
        yield from found()
    return run


def _alike(anchors: _Block, others: _Block) -> np.ndarray:
    return (anchors.labels[:, None] == others.labels) & (anchors.ids[:, None] != others.ids)


def _different(anchors: _Block, others: _Block) -> np.ndarray:
    return anchors.labels[:, None] != others.labels


def _with_windows(slots: int, low_percent: int, high_percent: int):
    """Pack anchors (id, label, vector, positive scores) into blocks with the window of each positive."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                windows = np.empty((len(part), slots, 2), np.int64)
                windows[:] = np.iinfo(np.int64).max, np.iinfo(np.int64).min
                for own, scores in zip(windows, part.column(3).to_pylist()):
                    for slot, score in enumerate(scores or []):
                        own[slot] = -(-low_percent * score // 100), high_percent * score // 100
                (block,) = _pack(1)(iter([part.select([0, 1, 2])]))
                yield block.append_column("windows", pa.array([windows.tobytes()], pa.binary()))
    return run


def _everywhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchor blocks with one window, which holds every score."""
    limits = np.iinfo(np.int64)
    for batch in batches:
        windows = [np.tile(np.array([limits.min, limits.max]), n).tobytes() for n in batch.column(0).to_pylist()]
        yield batch.append_column("windows", pa.array(windows, pa.binary()))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, scale: int = 256,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``; a component x counts as floor(scale * x), and a
    score is the inner product with the anchor. Rows for which ``is_anchor`` holds are the
    anchors. An anchor's positives are its best ``positives`` other rows of the same label. For
    each of them the best ``negatives`` rows of other labels are returned whose scores lie from
    ``low_percent`` to ``high_percent`` of the positive's. Higher scores come first, equal ones by
    smaller vec_id.

    Rows without an id, a label or a vector, or with a NULL or non-finite component, take no
    part. A shorter vector counts as filled up with zeros. Of anchors that repeat an id the
    smallest row is used; other rows that repeat one count each. Other columns are ignored.
    """
    spark = vectors.sparkSession
    work = fresh_dir(spark, "hard-negatives")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is the greatest
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"), is_anchor.alias("is_anchor"))
    rows.select("vec_id", "label", "embedding").mapInArrow(_pack(scale), _BLOCK).write.parquet(f"{work}/rows")
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
    (rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("embedding"))).alias("least"))
         .select("vec_id", "least.*").write.parquet(f"{work}/anchors"))
    blocks, anchors = spark.read.parquet(f"{work}/rows"), spark.read.parquet(f"{work}/anchors")

    def best(queries: DataFrame, slots: int, keep: int, wanted: Callable) -> DataFrame:
        met = queries.crossJoin(blocks.toDF(*[f"row_{c}" for c in blocks.columns])).mapInArrow(_search(slots, keep, wanted), _BEST)
        return top_n_within(met, ["anchor_id", "slot"], [F.desc("score"), F.asc("vec_id")], keep, "rank")

    queries = anchors.mapInArrow(_pack(1), _BLOCK).mapInArrow(_everywhere, f"{_BLOCK}, windows binary")
    best(queries, 1, positives, _alike).drop("slot").write.parquet(f"{work}/positives")
    found = spark.read.parquet(f"{work}/positives")
    scores = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))
    queries = (anchors.join(scores, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "embedding", "found.score")
                      .mapInArrow(_with_windows(positives, low_percent, high_percent), f"{_BLOCK}, windows binary"))
    chosen = best(queries, positives, negatives, _different)
    named = found.select("anchor_id", (F.col("rank") - 1).cast("long").alias("slot"), F.col("vec_id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return chosen.join(named, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
