"""Near-duplicate groups of documents by SuperMinHash signatures.

1. Every text becomes its set of distinct word shingles and a SuperMinHash signature:
   each shingle throws one value into the signature per round, at the positions of a
   permutation of its own, and a document stops once no later round can lower a value.
2. Documents with equal sets are collapsed into one node before anything is compared.
3. Nodes that agree on a band of the signature meet in a bucket. In each round a bucket
   names a few pivots; these are compared, on the full sets, with the members that are not
   yet in their group, and then leave. A bucket is done once its members form one group,
   so no pair that meets is passed over, and large groups never list all their pairs.
4. Confirmed links are grouped with union-find (``grouping.components``).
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
from emporia.llm.grouping import components
from emporia.llm.hashing import mix, shingle_sets
from emporia.llm.workers import giving_back
from emporia.session import fresh_dir

# 40 bands of 6 values: two sets with a similarity of 0.8 share no band with a probability
# of 5e-6, sets with 0.2 share one with 3e-3. The length must be a prime for the permutations.
BANDS, BAND_ROWS, SIGNATURE = 40, 6, 241
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Words of 64 bits in a set's parity sketch; it tells sets of up to about 1,300 shingles apart well.
PARITY_WORDS = 16
# How many times more pivots a bucket names in each further round. Members that the first pivots
# leave over are mostly linked with nothing, so more rounds would save few comparisons.
MORE_PIVOTS = 64


def superminhash(sets: list[np.ndarray], length: int = SIGNATURE) -> np.ndarray:
    """One signature per set of 64-bit hashes; the row of an empty set stays at the maximum.

    In round ``j`` a shingle offers ``j`` plus a random fraction at position ``(a*j + b) mod
    length``. These permutations are pairwise uniform, so any two signature positions relate
    as under random permutations, which is what lowers the estimate's variance.
    """
    out = np.full((len(sets), length), np.iinfo(np.uint64).max, np.uint64)
    if not sets:
        return out
    x = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    scrambled = mix(x + _STEP)
    place = (scrambled % np.uint64(length)).astype(np.int64)
    stride = 1 + ((scrambled >> np.uint64(32)) % np.uint64(length - 1)).astype(np.int64)
    for j in range(length):
        value = (mix(x + np.uint64(int(_STEP) * (j + 2) % (1 << 64))) >> np.uint64(16)) | np.uint64(j << 48)
        np.minimum.at(out.reshape(-1), owner * length + place, value)
        going = (out.max(axis=1) >= np.uint64((j + 1) << 48))[owner]
        if not going.any():
            break
        if not going.all():
            x, owner, place, stride = x[going], owner[going], place[going], stride[going]
        place = (place + stride) % length
    return out


def _bands(signatures: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(signatures), BANDS), np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys * _STEP + signatures[:, k:BANDS * BAND_ROWS:BAND_ROWS])
    return mix(keys + np.arange(BANDS, dtype=np.uint64))


def _set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch.column(1), size):
                bands = _bands(superminhash(sets)).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(sets)), batch.column(2).slice(row, len(sets)),
                    pa.array([_set_key(s) for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS,
                                             bands.reshape(-1)),
                ], ["doc_id", "text_key", "set_key", "n_shingles", "bands"])
    return run


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls into each of 1,024 classes, as 64-bit words.

    Shingles that two sets share cancel out, so their sketches differ in at most as many bits
    as the sets differ in shingles.
    """
    classes = PARITY_WORDS * 64
    counts = np.bincount((shingles % np.uint64(classes)).astype(np.int64), minlength=classes)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch.column(2), size):
                keys = batch.column(1).slice(row, len(sets)).to_pylist()
                same = [i for i, s in enumerate(sets) if _set_key(s) == keys[i]]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(sets)).take(pa.array(same, pa.int64())),
                    pa.array([sets[i].tobytes() for i in same], pa.binary()),
                    pa.array([parity_sketch(sets[i]) for i in same], pa.list_(pa.int64()))], ["node", "shingles", "parity"])
    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate((a, b)))
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))
    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, text_key`` for every row of ``docs (doc_id, text)``.

    Documents are linked when ``100 * intersection >= percent * union`` of their shingle
    sets; ``component_id`` is the smallest doc_id that links reach, and ``kept`` marks it.
    NULL, empty and blank texts have no shingles and are linked with nothing; so are rows
    without a doc_id, whose component is NULL and which are kept. Rows that repeat a doc_id
    are judged by their own texts. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       text_key().alias("text_key"))
    work = fresh_dir(spark, "near-duplicates")
    docs.mapInArrow(giving_back(_sign(shingle_words)), "doc_id long, text_key long, set_key binary, n_shingles long, bands array<long>") \
        .write.parquet(f"{work}/signatures")
    signed = spark.read.parquet(f"{work}/signatures")
    # The ids are stored with the nodes, so every later step sees the same ones.
    (signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
           .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("least"))
           .select(F.monotonically_increasing_id().alias("node"), "set_key", "least.*")
           .write.parquet(f"{work}/nodes"))
    nodes = spark.read.parquet(f"{work}/nodes")

    links = _links(spark, docs, nodes, work, shingle_words, percent)
    rooted = nodes.select("node", "set_key", "doc_id").join(links, "node", "left") \
                  .select("set_key", "doc_id", F.coalesce("root", "node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("set_key", "component_id")
    alone = F.col("component_id").isNull() | F.col("doc_id").isNull()
    return (signed.select("doc_id", "text_key", "set_key", "n_shingles").join(groups, "set_key", "left")
                  .select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "text_key")
                  .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
                  .select("doc_id", "n_shingles", "component_id", "kept", "text_key"))


def _singles(sets: DataFrame) -> DataFrame:
    """``node, singles``: how many shingles of each of ``sets (node, shingles)`` no other set has.

    Shingles are counted by half their hash. Where two halves meet, a shingle counts as
    shared, so the number is never too high.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes = batch.column(0).to_numpy(), pc.binary_length(batch.column(1)).to_numpy() // 8
            for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(np.cumsum(sizes) >> 18)) + 1):
                halves = [np.frombuffer(batch.column(1)[i].as_buffer(), np.uint64).astype(np.uint32) for i in rows.tolist()]
                if halves:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(halves).view(np.int32)),
                                                      pa.array(np.repeat(nodes[rows], sizes[rows]))], ["half", "node"])

    seen = sets.select("node", "shingles").mapInArrow(giving_back(run), "half int, node long")
    return (seen.groupBy("half").agg(F.count(F.lit(1)).alias("times"), F.min("node").alias("node"))
                .where("times = 1").groupBy("node").agg(F.count(F.lit(1)).alias("singles")))


def _links(spark: SparkSession, docs: DataFrame, nodes: DataFrame, work: str, size: int,
           percent: int) -> DataFrame:
    """``node, root`` of all nodes that confirmed links join, by rounds of pivots.

    Shingles that only one node has are in no intersection. What a node has besides them
    (``common``) bounds its similarity to any other, so pairs that cannot reach the threshold
    are not compared, and nodes that reach it with no member of a bucket leave the bucket.
    Neither are pairs whose parity sketches differ in more bits than linked sets do in shingles.
    The first pivot is the node with the smallest share of such shingles: in a group of edited
    copies that is the one closest to their original, which most of the others are linked to.
    """
    met = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared = met.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met.join(shared.select("bucket"), "bucket").write.parquet(f"{work}/buckets-0")
    buckets = spark.read.parquet(f"{work}/buckets-0")
    wanted = buckets.select("node").distinct().join(nodes.select("node", "set_key", "doc_id"), "node")
    (wanted.join(docs, "doc_id").select("node", "set_key", "text")
           .mapInArrow(giving_back(_full_sets(size)), "node long, shingles binary, parity array<long>").dropDuplicates(["node"])
           .write.parquet(f"{work}/sets"))
    sets = spark.read.parquet(f"{work}/sets")
    _singles(sets).write.parquet(f"{work}/singles")
    buckets = (buckets.join(spark.read.parquet(f"{work}/singles"), "node", "left")
                      .withColumn("common", F.col("n_shingles") - F.coalesce("singles", F.lit(0))).drop("singles"))

    groups = spark.createDataFrame([], "node long, root long")
    placed = buckets.withColumn("root", F.col("node"))
    pivots, turn = 1, 0
    while True:
        turn += 1
        # Only buckets that still hold several groups go on.
        typical = F.struct((-F.col("common") / F.col("n_shingles")).alias("rank"), "node")
        open_ = (placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                              F.count(F.lit(1)).alias("members"), F.min("n_shingles").alias("shortest"),
                                              F.min(typical)["node"].alias("first"))
                       .where("low != high").drop("low", "high"))
        joint = F.col("n_shingles") + F.greatest(F.col("shortest") - F.col("common"), F.lit(0))
        # A node's draw is the same in all its buckets, so they mostly name the same pivots.
        draw = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1 << 30)) / (1 << 30)
        chosen = (F.col("node") == F.col("first")) | (draw * F.col("members") < pivots - 1)
        (placed.join(open_, "bucket").where(100 * F.col("common") >= percent * joint)
               .withColumn("pivot", chosen).drop("members", "shortest", "first")
               .write.parquet(f"{work}/buckets-{turn}"))
        buckets = spark.read.parquet(f"{work}/buckets-{turn}")
        if buckets.isEmpty():
            return groups
        sketched = buckets.join(sets.select("node", "parity"), "node")
        a, b = sketched.where("pivot").alias("a"), sketched.alias("b")
        # The most that both can share, and the least that their union then holds.
        most = F.least("a.common", "b.common")
        least = F.col("a.n_shingles") + F.col("b.n_shingles") - most
        apart = sum(F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i])) for i in range(PARITY_WORDS))
        near = (100 + percent) * apart <= (100 - percent) * (F.col("a.n_shingles") + F.col("b.n_shingles"))
        pairs = (a.join(b, F.col("a.bucket") == F.col("b.bucket"))
                  .where((F.col("a.root") != F.col("b.root")) & (100 * most >= percent * least) & near)
                  .select(F.greatest("a.node", "b.node").alias("a"), F.least("a.node", "b.node").alias("b"))
                  .distinct())
        full = sets.select("node", "shingles")
        (pairs.join(full.toDF("a", "left"), "a").join(full.toDF("b", "right"), "b")
              .select("a", "b", "left", "right").mapInArrow(giving_back(_confirm(percent)), "a long, b long").write.parquet(f"{work}/links-{turn}"))
        # Stored links keep a task from running two Python processes, one to confirm and one to group.
        found = spark.read.parquet(f"{work}/links-{turn}")
        placed = buckets.where("not pivot").drop("pivot")
        if not found.isEmpty():
            groups = components(found.unionByName(groups.toDF("a", "b")))
            placed = placed.drop("root").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
        if buckets.where("not pivot").isEmpty():
            return groups
        pivots *= MORE_PIVOTS


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, of which one document of each group stays."""
    return keep_rows(docs, near_duplicate_groups(docs, shingle_words, percent))


def near_duplicate_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Groups of the exported documents that share four fifths of their four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{export_dir}/documents.parquet"), shingle_words=4).drop("text_key")
