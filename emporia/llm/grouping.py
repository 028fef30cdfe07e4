"""Connected components of a link table, without gathering links or groups anywhere.

Each task first runs union-find over its own links, which leaves one link per node and
task. Alternating star steps then hook every node to the smallest node near it until all
groups are stars; both steps are joins that Spark can split for a hot node.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.workers import giving_back
from emporia.session import materialize


def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links (a, b) by one link from each node to its group's smallest."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        root = x
        while parent.setdefault(root, root) != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if find(x) != x]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()),
                                      pa.array([find(x) for x in nodes], pa.int64())], ["a", "b"])


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.where("b > a").join(least, "a")
                .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    near = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return near.unionByName(least.withColumnRenamed("m", "b")).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has either one link to a smaller node or only links from larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").count() == 0


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links (a, b)`` but the roots themselves.

    ``a`` and ``b`` are non-NULL longs; the root is the smallest node that can be reached.
    """
    links = materialize(links.where("a != b").select("a", "b").mapInArrow(giving_back(union_find), "a long, b long"))
    while not _are_stars(links):
        links = materialize(_small_star(_large_star(links)))
    return links.toDF("node", "root")
