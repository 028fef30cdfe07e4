"""Document quality by a similarity-weighted vote of labelled neighbours.

A text is counted as hashed pairs of adjacent bytes plus its immediate word repetitions,
weighted by how rare each feature is among all documents. A truncated SVD of a bounded
sample of labelled documents turns these counts into latent-semantic vectors. The sample's
vectors travel with the task function, and every document's score is the mean label of its
nearest neighbours by exact cosine, computed block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from emporia.llm.hashing import mix, text_slices, word_hashes
from emporia.llm.workers import giving_back

FEATURES = 2048
REPEATS = FEATURES - 1
ACCEPT = 0.3

_PAIR = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(REPEATS)).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, the projection to latent space, and the labelled sample's vectors.

    ``prior`` is the score of texts without any feature, and of all texts when the sample is
    empty.
    """

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float
    neighbours: int


def feature_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The first row of each slice of texts and its rows x FEATURES counts."""
    for row, end, data, offsets in text_slices(column):
        n = end - row
        owner = np.repeat(np.arange(n), np.diff(offsets))
        inside = owner[1:] == owner[:-1]
        pair = (data[:-1].astype(np.int64) << 8) | data[1:]
        counts = np.bincount((owner[1:] * FEATURES + _PAIR[pair])[inside], minlength=n * FEATURES)
        counts = counts.reshape(n, FEATURES)
        words, first = word_hashes(data, offsets)
        owner = np.repeat(np.arange(n), np.diff(first))
        again = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        counts[:, REPEATS] = np.bincount(owner[1:][again], minlength=n)
        yield row, counts


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return _unit(np.sqrt(shares, dtype=np.float32) * weights)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's documents each feature occurs; the last entry counts documents."""
    found = np.zeros(FEATURES + 1, np.int64)
    for batch in batches:
        for _, counts in feature_counts(batch.column(0)):
            found[:-1] += (counts > 0).sum(axis=0)
            found[-1] += len(counts)
    yield pa.RecordBatch.from_arrays([pa.array(range(FEATURES + 1), pa.int64()), pa.array(found)],
                                     ["feature", "documents"])


def _sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, counts in feature_counts(batch.column(1)):
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, len(counts)),
                pa.array([c.tobytes() for c in counts.astype(np.float32)], pa.binary())], ["label", "counts"])


def learn_quality(docs: DataFrame, labels: DataFrame, sample_size: int = 2000, dimensions: int = 32,
                  neighbours: int = 15) -> QualityModel:
    """Fit the model on ``docs (doc_id, text)`` and ``labels (doc_id, quality)``.

    At most ``sample_size`` labelled documents, half of each label and chosen by a hash of
    doc_id, become neighbours; this bound keeps the model a few hundred kilobytes. Feature
    weights count every document. NULL labels and ids are ignored; of several labels for one
    document the smallest counts. Without any labels every score is 0.5.
    """
    spark = docs.sparkSession
    found = docs.select("text").mapInArrow(giving_back(_document_counts), "feature long, documents long") \
                .groupBy("feature").agg(F.sum("documents")).collect()
    found = np.array([n for _, n in sorted(tuple(r) for r in found)] or [0] * (FEATURES + 1))
    weights = np.log((1 + found[-1]) / (0.5 + found[:-1])).clip(0).astype(np.float32)

    known = (labels.where("doc_id is not null and quality is not null")
                   .groupBy("doc_id").agg(F.min("quality").cast("long").alias("label")))
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size // 2)
        chosen = part if chosen is None else chosen.unionByName(part)
    # The sample holds at most sample_size ids, so it is small enough to broadcast.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
                .orderBy(F.xxhash64("doc_id"), "doc_id").select("label", "text")
                .mapInArrow(giving_back(_sample_counts), "label long, counts binary").collect())
    if not rows:
        empty = np.zeros((0, dimensions), np.float32)
        return QualityModel(weights, np.zeros((FEATURES, dimensions), np.float32), empty, np.zeros(0), 0.5, neighbours)
    sample = _weighted(np.stack([np.frombuffer(r.counts, np.float32) for r in rows]), weights)
    given = np.array([r.label for r in rows], np.float32)
    projection = _right_vectors(sample, dimensions)
    return QualityModel(weights, projection, _unit(sample @ projection), given, float(given.mean()), neighbours)


def _right_vectors(x: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` right singular vectors, by a few steps of subspace iteration."""
    basis = np.random.default_rng(7).standard_normal((x.shape[1], min(k + 8, x.shape[1]))).astype(np.float32)
    for _ in range(5):
        basis = np.linalg.qr(x.T @ (x @ basis))[0]
    turn = np.linalg.svd(x @ basis, full_matrices=False)[2]
    return np.ascontiguousarray((basis @ turn.T)[:, :k])


def votes(model: QualityModel, counts: np.ndarray) -> np.ndarray:
    """Scores of a block of documents: neighbours' labels, weighted by their cosines."""
    if not len(model.labels):
        return np.full(len(counts), model.prior)
    latent = _unit(_weighted(counts, model.weights) @ model.projection)
    cosines = latent @ model.vectors.T
    k = min(model.neighbours, len(model.labels))
    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    weight = np.take_along_axis(cosines, near, axis=1).clip(1e-6).astype(np.float64) ** 4
    scores = (weight * model.labels[near]).sum(axis=1) / weight.sum(axis=1)
    return np.where(counts.any(axis=1), scores.clip(0, 1), model.prior)


def with_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add each document's score from 0 to 1 (higher: label 1 is likelier) as column ``name``.

    Only ``text`` is looked at. NULL and empty texts get the prior. A column already called
    ``name`` is replaced; all others pass through.
    """
    docs = docs.drop(name)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [votes(model, counts) for _, counts in feature_counts(batch.column(at))]
            scores = pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, name])

    return docs.mapInArrow(giving_back(run), StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the fifth that is never learnt from (by CRC-32 of its id)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    The model learns from the labels of documents that are not held out.
    """
    model = learn_quality(docs, labels.where(~held_out()))
    return with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose quality score reaches ``ACCEPT``."""
    model = learn_quality(docs, labels.where(~held_out()))
    return with_quality(docs, model, "_quality").where(F.col("_quality") >= ACCEPT).drop("_quality")


def quality_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Quality scores of the exported documents, learnt from the exported labels."""
    return score_quality(spark.read.parquet(f"{export_dir}/documents.parquet"),
                         spark.read.parquet(f"{export_dir}/labels.parquet"))
