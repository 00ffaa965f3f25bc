"""The tree of conversation beginnings: what training saves when shared turns are read once.

Every distinct sequence of first turns is a node, and the conversations that
start with it are its members. Most nodes have one member only, and those need
no other conversation to be described:

1. Each conversation's beginnings become digests, chained from turn to turn.
2. A count-min table of fixed size counts them. It never counts too few, so a
   count of one proves that no other conversation starts that way. From the
   first such beginning on, the rest of the conversation is a tail of nodes of
   its own, written out where the conversation lies.
3. Only beginnings that may be shared are shuffled and grouped exactly. Sums
   over a node's subtree are sums over its members: each adds the nodes that it
   stands for, as their smallest member, from that depth on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefunnel.llm.tables import saved

# Counters for each beginning in the count-min table, and the most that it may have: 64 MB in all at one bit each.
COUNTERS_EACH = 4
MOST_COUNTERS = 1 << 28
BITMAP_BITS = 1 << 15
NOTHING = hashlib.sha256(b"").hexdigest()


def conversations_of(rows: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` (``role``, ``text``) from a table with a row for each ``turn``.

    Turns without a number come first, and equal numbers are ordered by role
    and text. A missing role or text is empty; rows without ``conv_id`` are left out.
    """
    turn = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    found = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return found.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def beginnings(conversations: DataFrame) -> DataFrame:
    """``conv_id``, the ``digests`` of its first 0, 1, 2, ... turns, and ``sizes``, the bytes of each one's last text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes = [], []
            for turns in batch.column("turns"):
                chain = hashlib.blake2b(digest_size=16)
                own, lengths = [chain.digest()], [0]
                for turn in turns.as_py() or []:
                    role, text = ((turn[c] or "").encode() for c in ("role", "text"))
                    chain.update(b"%d %d %b%b" % (len(role), len(text), role, text))
                    own.append(chain.digest())
                    lengths.append(len(text))
                digests.append(own)
                sizes.append(lengths)
            columns = [batch.column("conv_id"), pa.array(digests, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["conv_id", "digests", "sizes"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    found = conversations.select("conv_id", "turns").where("conv_id is not null")
    return found.mapInArrow(run, f"conv_id {kind}, digests array<binary>, sizes array<bigint>")


def counters(digests: pa.Array, width: int) -> np.ndarray:
    """The two counters of each digest, one in either half of the table, numbered from 1."""
    halves = np.frombuffer(b"".join(digests.flatten().to_pylist()), dtype=np.uint64).reshape(-1, 2)
    return (halves % np.uint64(width) + np.array([1, width + 1], dtype=np.uint64)).astype(np.int64)


def shared_counters(found: DataFrame, width: int) -> np.ndarray:
    """Which counters of the count-min table reach two, one bit each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counter, n = np.unique(counters(batch.column("digests"), width), return_counts=True)
            yield pa.record_batch([counter, n], ["counter", "n"])

    counts = found.select("digests").mapInArrow(run, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    bits = counts.where("n > 1").groupBy(F.bitmap_bucket_number("counter").alias("part"))
    table = np.zeros((2 * width // BITMAP_BITS, BITMAP_BITS // 8), dtype=np.uint8)
    for row in bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("counter")).alias("bits")).toLocalIterator():
        table[row.part - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return table.ravel()


def screened(found: DataFrame) -> DataFrame:
    """``found`` with ``n_shared``, how many of each conversation's beginnings, from the first, may be shared.

    The empty beginning always counts as shared.
    """
    total = found.agg(F.sum(F.size("digests"))).first()[0] or 0
    width = min(max(BITMAP_BITS, 1 << (COUNTERS_EACH * total).bit_length()), MOST_COUNTERS)
    table = shared_counters(found, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = counters(batch.column("digests"), width) - 1
            alone = ~(table[places >> 3] >> (places & 7).astype(np.uint8) & 1).all(axis=1)
            first = np.concatenate([[0], np.cumsum(batch.column("digests").value_lengths().to_numpy())])
            alone[first[:-1]] = False
            ends = np.append(np.flatnonzero(alone), len(alone))
            n_shared = np.minimum(ends[np.searchsorted(ends, first[:-1])], first[1:]) - first[:-1]
            yield pa.record_batch([*batch.columns, pa.array(n_shared)], [*batch.schema.names, "n_shared"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema)
    return found.mapInArrow(run, f"{schema}, n_shared bigint")


def ended_conversations(ends: DataFrame) -> DataFrame:
    """For every ``node`` of ``ends``, the SHA-256 of its ``conv_id`` values in ascending order, joined by commas.

    A checksum must be fed in order, so one task feeds each node's. It reads
    the ids joined in parts by many tasks before, one part at a time.
    """
    # Ordered over all tasks, so even the members of one node are spread.
    dealt = saved(ends.repartitionByRange("node", "conv_id").withColumn("part", F.spark_partition_id()), "ended_conversations")
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    parts = dealt.groupBy("node", "part").agg(F.array_join(ids, ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, checksum = None, hashlib.sha256()
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if own == node:
                    checksum.update(b",")
                else:
                    done.append((node, checksum.hexdigest()))
                    node, checksum = own, hashlib.sha256()
                checksum.update(ids.encode())
            done = [d for d in done if d[0] is not None]
            yield pa.record_batch([pa.array([n for n, _ in done], pa.binary()), pa.array([c for _, c in done], pa.string())], ["node", "ends_sha256"])
        if node is not None:
            yield pa.record_batch([pa.array([node], pa.binary()), pa.array([checksum.hexdigest()])], ["node", "ends_sha256"])

    ordered = parts.repartition("node").sortWithinPartitions("node", "part")
    return ordered.select("node", "ids").mapInArrow(run, "node binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the ``conversations`` (``conv_id``, ``turns`` with ``role`` and ``text``).

    ``conv_id`` is the node's smallest member and ``depth`` its number of
    turns; together they name the node. ``parent_conv_id`` is the parent's
    ``conv_id``, missing for the root. ``n_convs`` counts members,
    ``n_children`` children and ``n_leaves`` the nodes without children in the
    subtree, itself included. ``saved_tokens`` adds up, over the subtree, the
    bytes of each node's last text for every member but one. ``ends_sha256`` is
    the SHA-256 of the comma-joined ids, ascending, of the members that end there.

    A missing list of turns is empty, and so is a missing role or text. Rows
    without ``conv_id`` are left out, and of rows with an equal one the first by
    digest counts. Without conversations there are no nodes. Other columns are left out.
    """
    found = beginnings(conversations).groupBy("conv_id").agg(F.min(F.struct("digests", "sizes")).alias("own"))
    found = saved(found.select("conv_id", "own.*"), "beginnings")
    found = saved(screened(found), "screened_beginnings")

    length = F.size("digests") - 1
    each = F.posexplode(F.expr("slice(arrays_zip(digests, sizes), 1, int(n_shared))")).alias("depth", "at")
    shared = found.select("conv_id", "n_shared", length.alias("length"), each)
    shared = shared.select("conv_id", "n_shared", "length", "depth", F.col("at.digests").alias("node"), F.col("at.sizes").alias("bytes"))
    members = shared.groupBy("node").agg(F.min("conv_id").alias("first"), F.count("*").alias("n_convs"), F.max("length").alias("longest"))
    members = saved(members, "shared_beginnings")

    # Each conversation's own beginnings, from the last to the first.
    upward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    stands_for = (F.col("conv_id") == F.col("first")).cast("bigint")
    last, tail = F.col("depth") == F.col("n_shared") - 1, F.col("n_shared") <= F.col("length")
    leaf = F.when(last, F.when(tail, 1).otherwise(stands_for * (F.col("longest") == F.col("length")).cast("int"))).otherwise(0)
    known = shared.join(members, "node").withColumns({"saved": (1 - stands_for) * F.col("bytes"), "stands_for": stands_for, "leaf": leaf})
    known = known.select(
        "*",
        F.sum("saved").over(upward).alias("saved_below"),
        F.sum("leaf").over(upward).alias("leaves_below"),
        F.lag("stands_for").over(upward).alias("child"),
        F.lead("first").over(upward).alias("parent"),
    )
    known = saved(known.withColumn("child", F.coalesce("child", tail.cast("bigint"))), "beginnings_with_sums")

    nodes = known.groupBy("node").agg(
        F.min("first").alias("conv_id"),
        F.min("depth").cast("bigint").alias("depth"),
        F.min("parent").alias("parent_conv_id"),
        F.max("n_convs").alias("n_convs"),
        F.sum("child").alias("n_children"),
        F.sum("leaves_below").alias("n_leaves"),
        F.sum("saved_below").alias("saved_tokens"),
    )
    ends = ended_conversations(known.where("depth = length").select("node", "conv_id"))
    nodes = nodes.join(ends, "node", "left").drop("node").fillna(NOTHING, ["ends_sha256"])

    # Tails: each conversation's nodes without other members. Only the topmost one's parent is shared.
    tops = known.where(last & tail).select("conv_id", (F.col("depth") + 1).alias("depth"), "length", F.col("first").alias("parent_conv_id"))
    deeper = found.where(F.col("n_shared") < length).select(
        "conv_id", F.explode(F.sequence(F.col("n_shared").cast("int") + 1, length)).alias("depth"), length.alias("length"), F.col("conv_id").alias("parent_conv_id")
    )
    end = F.col("depth") == F.col("length")
    tails = tops.unionByName(deeper).select(
        "conv_id",
        F.col("depth").cast("bigint").alias("depth"),
        "parent_conv_id",
        F.lit(1).cast("bigint").alias("n_convs"),
        F.when(end, 0).otherwise(1).cast("bigint").alias("n_children"),
        F.lit(1).cast("bigint").alias("n_leaves"),
        F.lit(0).cast("bigint").alias("saved_tokens"),
        F.when(end, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NOTHING).alias("ends_sha256"),
    )
    return nodes.unionByName(tails)
