"""Exact duplicates of documents by recipes of content-defined chunks.

A text without its white space is cut where a rolling hash of the last 32 bytes says so,
so equal texts are cut alike. Its recipe is the ordered list of its chunks' identifiers.
Only documents whose recipe occurs more than once send their chunks on, each distinct
chunk once per task, to verify that an identifier stands for one content. Where it does
not, the chunk's content itself takes part in the comparison. Long texts are therefore
never sorted or compared as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.decisions import keep_rows, text_key
from emporia.llm.hashing import WHITE_SPACE, rolling_hashes, text_slices
from emporia.llm.workers import giving_back
from emporia.session import fresh_dir

WINDOW, MEAN_CHUNK, LONGEST_CHUNK = 32, 2048, 1 << 16
ID_BYTES = 16


def chunks(texts: list[bytes]) -> list[list[bytes]]:
    """Cut every text after each window whose hash is a multiple of the mean chunk size."""
    offsets = np.cumsum([0] + [len(t) for t in texts])
    marks = np.flatnonzero(rolling_hashes(b"".join(texts), WINDOW) % np.uint64(MEAN_CHUNK) == 0) + WINDOW
    first = np.searchsorted(marks, offsets[:-1] + WINDOW).tolist()
    last = np.searchsorted(marks, offsets[1:]).tolist()
    out = []
    for text, start, a, b in zip(texts, offsets.tolist(), first, last):
        own, at = [], 0
        for end in [*(marks[a:b] - start).tolist(), len(text)]:
            while at < end:
                own.append(text[at:min(end, at + LONGEST_CHUNK)])
                at += len(own[-1])
        out.append(own)
    return out


def _identifier(chunk: bytes, size: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=size).digest()


def _stripped(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    for row, _, data, offsets in text_slices(column):
        data = data.tobytes()
        yield row, [data[a:b].translate(None, WHITE_SPACE) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]


def _recipes(id_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.utf8_length(batch.column(1)).fill_null(0).cast(pa.int64())
            for row, texts in _stripped(batch.column(1)):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(texts)), batch.column(2).slice(row, len(texts)), lengths.slice(row, len(texts)),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                    pa.array([b"".join(_identifier(c, id_bytes) for c in own) for own in chunks(texts)], pa.binary()),
                ], ["doc_id", "text_key", "n_code_points", "text_sha256", "recipe"])
    return run


def _contents(id_bytes: int, every: bool):
    """Chunks with their identifiers: all of them with their places, or each once per batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in _stripped(batch.column(1)):
                docs, cut = batch.column(0).slice(row, len(texts)).to_pylist(), chunks(texts)
                rows = [(_identifier(c, id_bytes), c, d, hashlib.sha256(t).hexdigest() if every else None, i)
                        for d, t, own in zip(docs, texts, cut) for i, c in enumerate(own)]
                if not every:
                    rows = list({r[1]: (*r[:2], None, None, None) for r in rows}.values())
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.binary(), pa.int64(), pa.string(), pa.int64()))],
                    ["id", "content", "doc_id", "text_sha256", "place"])
    return run


_CONTENT = "id binary, content binary, doc_id long, text_sha256 string, place long"


def exact_duplicates(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256, text_key``, one row for every row of ``docs``.

    Texts are equal when they are identical without their ASCII white space; NULL counts as
    empty. Of equal texts the one with the most code points stays, then that with the
    smallest doc_id (a NULL doc_id comes last). Of rows that repeat both doc_id and text one
    stays. Columns other than ``doc_id`` and ``text`` are ignored. ``id_bytes`` sets the
    length of a chunk's identifier; the result does not depend on it.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), text_key().alias("text_key"))
    work = fresh_dir(spark, "exact-duplicates")
    docs.mapInArrow(giving_back(_recipes(id_bytes)), "doc_id long, text_key long, n_code_points long, text_sha256 string, recipe binary") \
        .write.parquet(f"{work}/recipes")
    recipes = spark.read.parquet(f"{work}/recipes")

    repeated = recipes.groupBy("recipe").count().where("count > 1").select("recipe")
    suspects = recipes.join(repeated, "recipe", "left_semi").select(F.col("doc_id").alias("suspect")).distinct()
    compared = docs.join(suspects, docs.doc_id.eqNullSafe(F.col("suspect")), "left_semi")
    (compared.mapInArrow(giving_back(_contents(id_bytes, False)), _CONTENT).groupBy("id")
             .agg(F.min("content").alias("low"), F.max("content").alias("high"))
             .where("low != high").select("id").write.parquet(f"{work}/ambiguous"))
    ambiguous = spark.read.parquet(f"{work}/ambiguous")
    if ambiguous.isEmpty():
        recipes = recipes.withColumn("contents", F.lit(None).cast("array<struct<place:long,content:binary>>"))
    else:
        spelled = (compared.mapInArrow(giving_back(_contents(id_bytes, True)), _CONTENT).join(ambiguous, "id")
                           .groupBy("doc_id", "text_sha256")
                           .agg(F.sort_array(F.collect_set(F.struct("place", "content"))).alias("contents")))
        spelled = spelled.toDF("_doc_id", "_sha", "contents")
        recipes = recipes.join(spelled, F.col("doc_id").eqNullSafe(F.col("_doc_id"))
                               & (F.col("text_sha256") == F.col("_sha")), "left").drop("_doc_id", "_sha")

    # Rows that agree in everything are counted here and listed again at the end.
    rows = recipes.groupBy("recipe", "contents", "doc_id", "text_key", "n_code_points", "text_sha256").agg(
        F.count(F.lit(1)).alias("copies"))
    best = rows.groupBy("recipe", "contents").agg(
        F.min(F.struct((-F.col("n_code_points")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("best"),
        F.sum("copies").alias("group_size"))
    best = best.withColumnsRenamed({"recipe": "_recipe", "contents": "_contents"})
    stays = (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("text_key") == F.col("best.text_key"))
             & (F.col("copy") == 1))
    return (rows.join(best, (F.col("recipe") == F.col("_recipe")) & F.col("contents").eqNullSafe(F.col("_contents")))
                .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
                .select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", stays.alias("kept"), "text_sha256", "text_key"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, of which one row of each group of equal texts stays."""
    return keep_rows(docs, exact_duplicates(docs))


def exact_duplicates_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """The exported documents' groups of equal texts and the row of each that stays."""
    return exact_duplicates(spark.read.parquet(f"{export_dir}/documents.parquet")).drop("text_key")


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(bare) AS text_sha256
FROM texts
WINDOW best AS (PARTITION BY bare ORDER BY n DESC, doc_id)
"""
