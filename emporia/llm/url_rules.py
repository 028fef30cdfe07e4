"""Allow and block URLs by host and path rules, without joining pages to the rules.

Every rule that could fit a URL is one of its keys: a suffix of the host followed by a
prefix of the path. The distinct keys of all pages are the complete universe of questions,
so a cascade of Bloom filters can answer them exactly: the first level holds the listed
keys, the second the universe's false positives of the first, the third the listed keys that
the second takes for one of those, and so on until no key is mistaken. The cascade is small,
as its size follows the list and its few mistakes, and travels with the task function.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.session import fresh_dir

BITS_PER_KEY, HASHES, LEAST_BITS = 16, 8, 1 << 12
# Keys that would need a larger filter than this (256 MB) are split into parts, judged one after the other.
MOST_BITS = 1 << 31

# Host, path and verdict; a rule also fits all subdomains and all longer paths.
DEFAULT_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


@dataclass(frozen=True)
class Cascade:
    """Bloom filters as bit arrays; odd levels hold exceptions to the level before."""

    levels: tuple[np.ndarray, ...] = ()

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether keys of the universe, given by their two hashes, are listed."""
        listed = np.zeros(len(first), bool)
        inside = np.ones(len(first), bool)
        for i, words in enumerate(self.levels):
            inside &= _in_filter(words, first, second, i)
            listed[inside] = i % 2 == 0
        return listed


def _places(first: np.ndarray, second: np.ndarray, bits: int, level: int) -> Iterator[np.ndarray]:
    first, second = first.view(np.uint64), second.view(np.uint64) | np.uint64(1)
    for k in range(HASHES):
        mixed = (first + second * np.uint64(level * HASHES + k)) * np.uint64(0x9E3779B97F4A7C15)
        yield (mixed >> np.uint64(20)) % np.uint64(bits)


def _in_filter(words: np.ndarray, first: np.ndarray, second: np.ndarray, level: int) -> np.ndarray:
    found = np.ones(len(first), bool)
    for place in _places(first, second, len(words) * 64, level):
        found &= (words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
    return found


def _filter_of(keys: DataFrame, level: int) -> np.ndarray:
    """The Bloom filter of ``keys (first, second)``; tasks send single words of bits, merged by OR."""
    bits = max(LEAST_BITS, -(-keys.count() * BITS_PER_KEY // 64) * 64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.concatenate(list(_places(batch.column(0).to_numpy(), batch.column(1).to_numpy(), bits, level)))
            yield pa.RecordBatch.from_arrays([pa.array((place >> np.uint64(6)).astype(np.int64)), pa.array(
                (np.uint64(1) << (place & np.uint64(63))).view(np.int64))], ["word", "bits"])

    words = np.zeros(bits // 64, np.int64)
    merged = keys.select("first", "second").mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    table = merged.toArrow()
    words[table["word"].to_numpy()] = table["bits"].to_numpy()
    return words.view(np.uint64)


def build_cascade(listed: DataFrame, others: DataFrame) -> Cascade:
    """A cascade that tells the keys of ``listed`` from those of ``others`` (first, second)."""
    levels: list[np.ndarray] = []
    held, mistaken = listed, others
    while not held.isEmpty():
        words, level = _filter_of(held, len(levels)), len(levels)
        levels.append(words)

        def run(batches: Iterator[pa.RecordBatch], words=words, level=level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                inside = _in_filter(words, batch.column(0).to_numpy(), batch.column(1).to_numpy(), level)
                yield batch.filter(pa.array(inside))

        passed = mistaken.select("first", "second").mapInArrow(run, "first long, second long")
        work = fresh_dir(passed.sparkSession, "url-cascade")
        passed.write.parquet(work)
        held, mistaken = passed.sparkSession.read.parquet(work), held
    return Cascade(tuple(levels))


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The lower-case host after the first ``://`` and the path up to ``?`` or ``#``.

    Both are empty for NULL and for URLs without ``://``.
    """
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), upper, upper.lower()),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def _keys(lengths: Sequence[int]) -> Column:
    """Every host suffix that begins at a label, joined to the path prefixes of given lengths."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array_compact(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]))
    return F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(key, F.lit(1))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", most_bits: int = MOST_BITS) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``rules`` has ``host, path, verdict`` (allow or block). The longest rule that fits
    decides (of equally long ones that with the longer host) and is returned as host and path
    in one string; without any, ``rule`` is NULL and the verdict is ``default``. A rule listed
    with both verdicts blocks. Other columns of ``pages`` are ignored.

    Lists of any length are judged: when a filter would need more than ``most_bits``, the keys
    are split by their hash and every part gets cascades of its own, one part after the other.
    """
    spark = pages.sparkSession
    host, path = host_and_path()
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = rules.select(F.concat("host", "path").alias("key"), F.length("path").alias("n"), "verdict")
    lengths = sorted(r.n for r in rules.select("n").distinct().collect())
    if not lengths:
        return parsed.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    work = fresh_dir(spark, "url-keys")
    universe = parsed.select(F.explode(_keys(lengths)).alias("key")).distinct()
    verdicts = rules.groupBy("key").agg(F.max("verdict").alias("verdict"))
    first, second = _hashes(F.col("key"))
    (universe.join(verdicts, "key", "left").select(first.alias("first"), second.alias("second"), "verdict")
             .write.parquet(work))
    known = spark.read.parquet(work)
    every, listed = known.agg(F.count(F.lit(1)), F.count("verdict")).first()
    # A filter takes fewer than one in a thousand of the other keys for listed ones; parts differ a little in size.
    parts = max(1, math.ceil(1.1 * BITS_PER_KEY * max(listed, every / 1000) / most_bits))

    judged = parsed.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    hashed = F.transform(_keys(lengths), lambda k: F.struct(k.alias("key"), F.xxhash64(k).alias("first"), F.xxhash64(k, F.lit(1)).alias("second")))
    for part in range(parts):
        own = known.where(F.pmod("first", F.lit(parts)) == part)
        cascades = [(v, build_cascade(own.where(F.col("verdict") == v), own.where(~F.col("verdict").eqNullSafe(v))))
                    for v in ("allow", "block")]
        keys = F.filter(hashed, lambda k: F.pmod(k["first"], F.lit(parts)) == part) if parts > 1 else hashed
        judged = judged.withColumn("keys", keys).mapInArrow(_judge(cascades), judged.schema)
        if part < parts - 1:
            judged.write.parquet(f"{work}-{part}")
            judged = spark.read.parquet(f"{work}-{part}")
    return judged


def _judge(cascades: list[tuple[str, Cascade]]):
    """Gives a page another rule and verdict when one of its ``keys`` is a longer rule."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(5)
            flat, lists = keys.flatten(), np.repeat(np.arange(len(keys)), keys.value_lengths().to_numpy())
            first, second = flat.field(1).to_numpy(), flat.field(2).to_numpy()
            rule, verdict = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for name, cascade in cascades:
                for i in np.flatnonzero(cascade.holds(first, second)).tolist():
                    row, key = int(lists[i]), flat.field(0)[i].as_py()
                    if rule[row] is None or _rank(key) > _rank(rule[row]):
                        rule[row], verdict[row] = key, name
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                                             batch.schema.names[:5])
    return run


def _rank(rule: str) -> tuple[int, int]:
    return len(rule), (rule + "/").index("/")


def judge_urls_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Verdicts of the default rules on the exported pages."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{export_dir}/pages.parquet"), rules)


JUDGE_URLS_SQL = r"""
WITH rests AS (
    SELECT page_id, CASE WHEN instr(url, '://') > 0 THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
    FROM pages),
parsed AS (
    SELECT page_id, translate(regexp_extract(rest, '^([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM rests),
rules(h, p, v) AS (VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow'))
SELECT page_id, host, path, (SELECT h || p FROM rules WHERE ('.' || host) LIKE ('%.' || h) AND starts_with(path, p) ORDER BY length(h || p) DESC LIMIT 1) AS rule,
       coalesce((SELECT v FROM rules WHERE ('.' || host) LIKE ('%.' || h) AND starts_with(path, p) ORDER BY length(h || p) DESC LIMIT 1), 'allow') AS verdict
FROM parsed
"""
