"""The tree of shared beginnings of conversations, with what storing each once would save.

Conversations become strings of turn digests, are sorted and cut into shards of neighbours.
A shard keeps a vertical index: for each (position, turn) a bitset of the conversations that
have this turn there. A depth-first walk starts with all conversations; the bitset of a node
intersected with the postings of the next position gives its children, population counts
give their sizes, and the conversations that end at a node are its end list.

Shards add up: a node that several shards hold gets the sum of its counts. What neighbouring
shards count twice are the turns that the last conversation of one shares with the first of
the next, and these are taken off again. So a beginning that most conversations share is
spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.session import fresh_dir

# What a shard holds at most; a longer conversation is a shard of its own.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 1 << 18
_DIGEST = 16

_PIECE = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_bytes", pa.int64()),
    ("ends", pa.list_(pa.int64())), ("task", pa.int64()), ("shard", pa.int64()), ("open", pa.bool_()),
    ("edge", pa.binary()), ("sizes", pa.list_(pa.int64()))])
_PIECE_DDL = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
              "saved_bytes long, ends array<long>, task long, shard long, open boolean, edge binary, sizes array<long>")


def _below(node: bytes, turn: bytes) -> bytes:
    return hashlib.blake2b(node + turn, digest_size=_DIGEST).digest()


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _turns(path: bytes) -> list[bytes]:
    return [path[i:i + _DIGEST] for i in range(0, len(path), _DIGEST)]


def shard_nodes(conversations: list[tuple[int, bytes, list[int]]]) -> Iterator[dict]:
    """The tree of one shard; ``conversations`` are (conv_id, turn digests, bytes of the turns), sorted by digests.

    A node is open if it holds the first or the last conversation, as other shards may have it too.
    """
    paths = [_turns(path) for _, path, _ in conversations]
    postings: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for i, path in enumerate(paths):
        ended[len(path)] = ended.get(len(path), 0) | 1 << i
        for place in enumerate(path):
            postings[place] = postings.get(place, 0) | 1 << i
    ids, last = [c[0] for c in conversations], len(paths) - 1

    def listed(members: int) -> list[int]:
        # Conversations that begin alike are neighbours, so the bits that are set form one run.
        return ids[_lowest(members):_lowest(members) + members.bit_count()] if members else []

    def node(name: bytes, above: dict | None, members: int, depth: int) -> dict:
        ends = members & ended.get(depth, 0)
        size = conversations[_lowest(members)][2][depth - 1] if depth else 0
        return {"node": name, "parent": above and above["node"], "depth": depth, "conv_id": min(listed(members)),
                "parent_conv_id": None if above is None or above["open"] else above["conv_id"], "n_convs": members.bit_count(),
                "n_children": 0, "n_leaves": 0, "saved_bytes": (members.bit_count() - 1) * size, "ends": listed(ends),
                "open": bool(members & 1 or members >> last), "left": members ^ ends, "members": members}

    stack = [node(b"", None, (1 << len(paths)) - 1, 0)]
    while stack:
        top = stack[-1]
        if top["left"]:
            turn = paths[_lowest(top["left"])][top["depth"]]
            members = top["members"] & postings[top["depth"], turn]
            top["left"] ^= members
            top["n_children"] += 1
            stack.append(node(_below(top["node"], turn), top, members, top["depth"] + 1))
            continue
        stack.pop()
        top["n_leaves"] += not top["n_children"]
        if stack:
            stack[-1]["n_leaves"] += top["n_leaves"]
            stack[-1]["saved_bytes"] += top["saved_bytes"]
        yield top


def counted_twice(before: bytes, after: bytes, sizes: list[int]) -> Iterator[dict]:
    """What to add to the nodes that two neighbouring shards share.

    ``before`` are the turn digests of the first shard's last conversation, ``after`` and
    ``sizes`` those of the second one's first. Each shard leaves a shared turn's bytes out once
    and counts a shared child and a shared leaf as its own.
    """
    a, b = _turns(before), _turns(after)
    shared = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    name, parent, saved = b"", None, sum(sizes[:shared])
    for depth in range(shared + 1):
        yield {"node": name, "parent": parent, "depth": depth, "n_convs": 0, "n_children": -(depth < shared),
               "n_leaves": -(len(a) == shared), "saved_bytes": saved, "ends": [], "open": True}
        if depth < shared:
            # A node's own bytes count in it, so they go only for the nodes below it.
            saved -= sizes[depth - 1] if depth else 0
            name, parent = _below(name, b[depth]), name


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, bytes, list[int]]]]:
    held, turns = [], 0
    for batch in batches:
        for row in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if held and (len(held) == SHARD_CONVERSATIONS or turns + len(row[2]) > SHARD_TURNS):
                yield held
                held, turns = [], 0
            held.append(row)
            turns += len(row[2])
    if held:
        yield held


def _batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    for _, some in groupby(enumerate(rows), lambda r: r[0] // 10_000):
        yield pa.RecordBatch.from_pylist([r for _, r in some], _PIECE)


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    task = TaskContext.get().partitionId()

    def rows() -> Iterator[dict]:
        before = None
        for shard, conversations in enumerate(_shards(batches)):
            _, path, sizes = conversations[0]
            if before is None:
                yield {"task": task, "shard": -1, "edge": path, "sizes": sizes}
            else:
                yield from counted_twice(before, path, sizes)
            before = conversations[-1][1]
            for node in shard_nodes(conversations):
                yield node | {"task": task, "shard": shard}
        if before is not None:
            yield {"task": task, "shard": 1 << 62, "edge": before, "sizes": []}

    return _batches(rows())


def _between_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        for batch in batches:
            for before, after, sizes in zip(*(batch.column(i).to_pylist() for i in range(3))):
                yield from counted_twice(before, after, sizes)

    return _batches(rows())


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node; its end lists arrive in order and are never joined."""
    name, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": pa.array([name], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for node, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            text = ",".join(map(str, ends)).encode()
            if node == name:
                digest.update(b"," + text)
            else:
                if digest:
                    yield done()
                name, digest = node, hashlib.sha256(text)
    if digest:
        yield done()


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` (in turns; 0 for the root, with
    which all begin), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children in its subtree, itself included), ``saved_bytes`` (UTF-8 bytes of text that
    its subtree saves when every beginning is stored once) and ``ends_sha256`` (of the ascending
    conv_ids, joined by commas, of the conversations that end there).

    Turns are ordered by ``turn``, NULL first; rows with the same number by a digest of role and
    text. NULL roles and texts count as empty. Rows without a conv_id are left out.
    ``conversations (conv_id)`` may name further conversations, which have no turns. Other
    columns are ignored. No conversations have no nodes.
    """
    spark = turns.sparkSession
    work = fresh_dir(spark, "conversation-tree")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.md5(F.concat(F.length(role), F.lit(" "), role, text)).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "digest", "size"))).alias("turns"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        whole = whole.join(ids, "conv_id", "full")
    whole.select("conv_id", F.unhex(F.coalesce(F.array_join("turns.digest", ""), F.lit(""))).alias("path"),
                 F.coalesce("turns.size", F.array().cast("array<long>")).alias("sizes")).write.parquet(f"{work}/paths")

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (spark.read.parquet(f"{work}/paths").repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
          .mapInArrow(_walk, _PIECE_DDL).write.parquet(f"{work}/pieces"))
    pieces = spark.read.parquet(f"{work}/pieces")
    in_order = Window.orderBy("task", "shard")  # two rows per task
    edges = (pieces.where("edge is not null").select("edge", "sizes", "task", "shard").withColumn("before", F.lag("edge").over(in_order))
                   .where("shard = -1 and before is not null").select("before", "edge", "sizes"))

    shared = pieces.where("open")
    ends = (shared.where("size(ends) > 0").repartition(parts, "node").sortWithinPartitions("node", "task", "shard")
                  .select("node", "ends").mapInArrow(_end_digests, "node binary, ends_sha256 string"))
    counts = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
    shared = (shared.select("node", "parent", "depth", "conv_id", *counts)
                    .unionByName(edges.mapInArrow(_between_tasks, _PIECE_DDL).select("node", "parent", "depth", "conv_id", *counts))
                    .groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in counts]))
    shared.join(ends, "node", "left").write.parquet(f"{work}/shared")
    shared = spark.read.parquet(f"{work}/shared")

    own = pieces.where("not open").withColumn("ends_sha256", F.sha2(F.array_join("ends", ","), 256))
    columns = ["parent", "depth", "conv_id", "parent_conv_id", *counts, "ends_sha256"]
    nodes = own.select(columns).unionByName(shared.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return nodes.join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *counts,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
