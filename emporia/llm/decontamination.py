"""Find benchmark items inside documents, with DataFrame functions only.

A document's words are hashed in shingles of five. A passage that is similar enough to an
item shares most shingles with it, so a look at every few words already finds all documents
that can contain one. In those, wherever a shingle also occurs in an item, the window of the
item's size that lines up with it is cut out. A window that would reach over the text's
beginning or end is moved inside; a text shorter than the item is one window. Distinct
windows get a SimHash
fingerprint and meet the items through a multi-index: both fingerprints are cut into eight
blocks, and two that differ in at most ``RADIUS`` bits must differ in at most two bits of
some block. Every pair found is then decided by its exact weighted shingle similarity.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.decisions import text_key
from emporia.session import materialize

SHINGLE_WORDS = 5
# At a similarity of 0.8 fingerprints differ in 10 of 64 bits on average, with a deviation of 3.
RADIUS, BLOCKS, BLOCK_BITS = 23, 8, 8
NEAR_BITS = RADIUS // BLOCKS
# Items' shingles are broadcast up to this many rows (about 64 MB) and shuffled beyond.
BROADCAST_SHINGLES = 2_000_000

_FLIPS = [sum(1 << b for b in bits) for n in range(NEAR_BITS + 1) for bits in combinations(range(BLOCK_BITS), n)]

_SIMHASH = """
aggregate(transform(sequence(0, 63), b ->
    if(2 * size(filter(shingles, h -> (shiftright(h, b) & 1L) = 1L)) > size(shingles), shiftleft(1L, b), 0L)),
  0L, (bits, bit) -> bits | bit)
"""

_SHARED = """
aggregate(array_distinct(shingles), 0, (n, x) ->
    n + least(size(filter(shingles, y -> y = x)), size(filter(item_shingles, y -> y = x))))
"""


def _words(text: str) -> Column:
    """Lower-case words between ASCII white space; none for NULL and blank texts."""
    cut = F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[\x20\x09-\x0D]+")
    return F.array_remove(cut, "")


def _shingles(first: Column, count: Column, size: int, step: int = 1) -> Column:
    """Hashes of every ``step``-th of ``count`` shingles of ``words`` from index ``first`` on."""
    def one(i: Column) -> Column:
        return F.xxhash64(*[F.get("words", i + k) for k in range(size)])
    return F.when(count > 0, F.transform(F.sequence(first, first + count - 1, F.lit(step)), one)).otherwise(
        F.array().cast("array<bigint>"))


def widest_step(counts: list[int], percent: int) -> int:
    """How far apart shingles may be looked at without passing over a similar window.

    Two windows of ``n`` shingles with the similarity ``p`` differ in at most ``n (1-p) / (1+p)``
    of them, so a window needs more places looked at than that. Each shingle that a shorter text
    lacks leaves it ``1 / (1+p)`` fewer to differ in, but at most half a place fewer looked at.
    """
    step = 1
    while all(n // (step + 1) > n * (100 - percent) // (100 + percent) for n in counts):
        step += 1
    return step


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, text_key, item_id, start_word, n_words, similarity``: items that documents contain.

    One row per document and item, for the best window: ``n_words`` words from ``start_word``
    on, as many as the item has or the whole of a shorter text, whose shingles, counted with
    their repetitions, share at least ``percent`` hundredths of the joint count. Items with fewer than five words are compared
    as a whole. NULL and blank texts match nothing. Documents that repeat a doc_id are
    judged by their own texts, items that repeat an item_id together. Other columns of either
    input are ignored.
    """
    items = benchmark.select("item_id", _words("text").alias("words")).where("size(words) > 0")
    items = items.withColumn("n_words", F.size("words"))
    lengths = [r.n_words for r in items.select("n_words").distinct().collect()]
    sizes = sorted({min(n, SHINGLE_WORDS) for n in lengths})
    if not sizes:
        return docs.sparkSession.createDataFrame([], "doc_id long, text_key long, item_id long, start_word int, "
                                                      "n_words int, similarity double")

    def window(first: Column) -> Column:
        """The shingles of a window of n_words words, or all there are; short items fix the shingle size."""
        cases = F.when(F.lit(False), F.array().cast("array<bigint>"))
        for k in sizes:
            own = F.col("n_words") >= k if k == SHINGLE_WORDS else F.col("n_words") == k
            cases = cases.when(own, _shingles(first, F.least("n_words", F.size("words")) - k + 1, k))
        return cases

    items = materialize(items.withColumn("shingles", window(F.lit(0))).drop("words")
                             .withColumn("fingerprint", F.expr(_SIMHASH)))
    known = items.select("n_words", F.posexplode("shingles").alias("offset", "shingle")).distinct()
    if known.count() <= BROADCAST_SHINGLES:
        known = F.broadcast(known)

    steps = {k: widest_step([n - k + 1 for n in lengths if min(n, SHINGLE_WORDS) == k], percent) for k in sizes}
    seen = F.concat(*[_shingles(F.lit(0), F.size("words") - k + 1, k, steps[k]) for k in sizes])
    docs = docs.select("doc_id", text_key().alias("text_key"), "text")
    suspects = (docs.select("doc_id", "text_key", _words("text").alias("words"))
                    .select("doc_id", "text_key", F.explode(seen).alias("shingle"))
                    .join(known, "shingle", "left_semi").select("doc_id", "text_key").distinct().toDF("found_id", "found_key"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    docs = materialize(docs.join(suspects, same, "left_semi"))

    texts = docs.select("doc_id", "text_key", _words("text").alias("words"))
    hashed = F.concat(*[_shingles(F.lit(0), F.size("words") - k + 1, k) for k in sizes])
    places = texts.select("doc_id", "text_key", F.size("words").alias("size"), F.posexplode(hashed).alias("place", "shingle"))
    # With several shingle sizes the places of one follow those of the other.
    start, before = None, F.lit(0)
    for k in sizes:
        own = F.greatest(F.col("size") - k + 1, F.lit(0))
        at = F.when((F.col("place") >= before) & (F.col("place") < before + own), F.col("place") - before)
        start, before = (at if start is None else F.coalesce(start, at)), before + own
    last = F.greatest(F.col("size") - F.col("n_words"), F.lit(0))
    inside = F.least(F.greatest(start - F.col("offset"), F.lit(0)), last)
    windows = (places.join(known, "shingle").select("doc_id", "text_key", "n_words", inside.alias("start"))
                     .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "n_words")).alias("windows"))
                     .toDF("found_id", "found_key", "windows"))
    # The texts are joined, not their words, which take several times the room.
    cut = materialize(docs.join(windows, same)
                          .select("doc_id", "text_key", _words("text").alias("words"), "windows")
                          .select("doc_id", "text_key", "words", F.explode("windows").alias("window"))
                          .select("doc_id", "text_key", "words", "window.*")
                          .select("doc_id", "text_key", "start", "n_words", F.least("n_words", F.size("words")).alias("width"),
                                  window(F.col("start")).alias("shingles")))

    fingerprints = cut.select("n_words", "shingles").distinct().withColumn("fingerprint", F.expr(_SIMHASH))
    matched = _near_items(fingerprints, items).withColumn("shared", F.expr(_SHARED))
    joint = F.size("shingles") + F.size("item_shingles") - F.col("shared")
    matched = (matched.where(100 * F.col("shared") >= percent * joint)
                      .select("n_words", "shingles", "item_id", (F.col("shared") / joint).alias("similarity")))
    best = F.max(F.struct("similarity", -F.col("start"), "width")).alias("best")
    return (cut.join(matched, ["n_words", "shingles"]).groupBy("doc_id", "text_key", "item_id").agg(best)
               .select("doc_id", "text_key", "item_id", (-F.col("best.col2")).alias("start_word"), F.col("best.width").alias("n_words"), "best.similarity"))


def _near_items(windows: DataFrame, items: DataFrame) -> DataFrame:
    """All pairs of windows and equally long items whose fingerprints are within RADIUS."""
    def with_key(df: DataFrame, flips: list[int]) -> DataFrame:
        return (df.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
                  .withColumn("flip", F.explode(F.lit(flips)))
                  .withColumn("value", F.expr(f"shiftrightunsigned(fingerprint, block * {BLOCK_BITS})"
                                              f" & {(1 << BLOCK_BITS) - 1}L ^ flip")).drop("flip"))

    index = with_key(items.select("item_id", "n_words", F.col("shingles").alias("item_shingles"), "fingerprint"), _FLIPS)
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS
    return (with_key(windows, [0]).join(index.withColumnRenamed("fingerprint", "item_fingerprint"), ["n_words", "block", "value"])
                                  .where(near).drop("block", "value").distinct())


def clean_documents(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, whose text has no match in the benchmark."""
    found = benchmark_matches(docs, benchmark, percent).select("doc_id", "text_key").distinct().toDF("_matched_id", "_matched_key")
    same = docs.doc_id.eqNullSafe(F.col("_matched_id")) & (text_key() == F.col("_matched_key"))
    return docs.join(found, same, "left_anti")


def benchmark_matches_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Benchmark items contained in the exported documents."""
    return benchmark_matches(spark.read.parquet(f"{export_dir}/documents.parquet"),
                             spark.read.parquet(f"{export_dir}/benchmark.parquet")).drop("text_key")
