"""The trie of conversation openings: where conversations part, and what sharing would save.

A node is a distinct sequence of first turns; its members are the conversations that open with
it. A trainer that computes shared openings once saves the tokens of all members but one.

Totals over subtrees come from time-forward processing: nodes are sorted so that every node
follows its descendants, and each sends its totals ahead to its parent through a priority
queue, which writes sorted runs to disk when it grows. Subtrees with few members are spread
over tasks, each processed on its own; their roots then send their totals to the few nodes
above them. A node is above when over a 200th of all conversations share it, so there are at
most 200 times as many of those as an average conversation has turns, however large the table
and however common an opening.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import pickle
import tempfile
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.columns import named, text_or_empty
from cohortkit.session import materialize

SHARES = 200
QUEUE_ITEMS = 200_000
LIST_SPAN = 4096
NODE = ("k1 long, k2 long, p1 long, p2 long, depth long, conv_id long, n_convs long, size long, crown boolean, "
        "n_children long, n_leaves long, saved_tokens long")


class SpillingQueue:
    """A priority queue of ``(key, ...)`` tuples that keeps ``limit`` of them in memory.

    Runs go to an unnamed file in the scratch folder that Spark gives the task for its own
    sorts; no other task reads it, and it vanishes with the task.
    """

    def __init__(self, limit: int = QUEUE_ITEMS):
        self.limit, self.held, self.runs, self.numbers = limit, [], [], count()

    def push(self, item: tuple) -> None:
        heapq.heappush(self.held, item)
        if len(self.held) > self.limit:
            self._spill()

    def take(self, key) -> Iterator[tuple]:
        """Remove and return the items of ``key``, which must be the smallest key held."""
        while self.held and self.held[0][0] == key:
            yield heapq.heappop(self.held)
        while self.runs and self.runs[0][0][0] == key:
            item, _, run = heapq.heappop(self.runs)
            self._queue_next(run)
            yield item

    def _spill(self) -> None:
        file = tempfile.TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)
        self.held.sort()
        for at in range(0, len(self.held), 1000):
            pickle.dump(self.held[at : at + 1000], file)
        pickle.dump([], file)
        file.seek(0)
        self.held = []
        self._queue_next(self._read(file))

    def _queue_next(self, run: Iterator[tuple]) -> None:
        for item in run:
            heapq.heappush(self.runs, (item, next(self.numbers), run))
            return

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while items := pickle.load(file):
                yield from items


def _total_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the totals of nodes that come in reverse level order. What nodes bring in their
    total columns was sent by subtrees of other tasks."""
    queue = SpillingQueue()
    for batch in batches:
        rows = [batch.column(i).to_pylist() for i in range(batch.num_columns)]
        children, leaves, saved = rows[-3:]
        for i, (k1, k2, p1, p2, depth, _, convs, size, crown) in enumerate(zip(*rows[:-3])):
            for _, sent_leaves, sent_saved in queue.take((-depth, k1, k2)):
                children[i] += 1
                leaves[i] += sent_leaves
                saved[i] += sent_saved
            leaves[i] = leaves[i] or 1
            saved[i] += (convs - 1) * size
            if not crown:
                queue.push(((1 - depth, p1, p2), leaves[i], saved[i]))
        totals = [pa.array(x, pa.int64()) for x in (children, leaves, saved)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *totals], batch.schema.names)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest of the joined lists of each key; the lists come sorted."""
    key, digest = None, None
    for batch in batches:
        done = []
        for k1, k2, ids in zip(*[c.to_pylist() for c in batch.columns]):
            if key == (k1, k2):
                digest.update(b"," + ids.encode())
                continue
            if key is not None:
                done.append((*key, digest.hexdigest()))
            key, digest = (k1, k2), hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if key is not None:
        yield _digest_rows([(*key, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["k1", "k2", "ends_sha256"])


def opening_keys(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row for each conversation and depth: the 128-bit key of its first ``depth`` turns
    and of those before the last, the length of the last text, and whether it is the end.

    Turns are ordered by number, missing ones first, then by role and text. The key is the
    exclusive or of hashes of the turns with their places, so a running window finds it.
    """
    rows = turns.select(named(conv_col).alias("conv_id"), named(turn_col).alias("turn"), text_or_empty(role_col).alias("role"),
                        text_or_empty(text_col).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    rows = rows.select("*", F.xxhash64("depth", "role", "text").alias("h1"), F.xxhash64("text", "depth", "role").alias("h2"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", *[F.bit_xor(h).over(so_far).alias(k) for h, k in (("h1", "k1"), ("h2", "k2"))],
                       F.lead("depth").over(order).isNull().alias("ends"))
    return rows.select("conv_id", "depth", "k1", "k2", F.col("k1").bitwiseXOR(F.col("h1")).alias("p1"),
                       F.col("k2").bitwiseXOR(F.col("h2")).alias("p2"), F.char_length("text").cast("long").alias("size"), "ends")


def _members(digest_of: DataFrame) -> DataFrame:
    """``(k1, k2, ends_sha256)``: a digest of the ascending, comma-joined ids of each key. Ids
    are joined in short spans first, so a very common key brings few rows to one task."""
    span = F.floor(F.col("conv_id") / LIST_SPAN).alias("span")
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string"))
    lists = digest_of.groupBy("k1", "k2", span).agg(F.array_join(ids, ",").alias("ids"))
    sorted_lists = lists.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "span").select("k1", "k2", "ids")
    return sorted_lists.mapInArrow(_hash_lists, "k1 long, k2 long, ends_sha256 string")


def _nodes(rows: DataFrame, crown: Column) -> DataFrame:
    found = rows.groupBy("k1", "k2").agg(
        *[F.first(c).alias(c) for c in ("p1", "p2", "depth")], F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.first("size").alias("size"), F.first(crown).alias("crown"), *[F.first(c).alias(c) for c in rows.columns if c.startswith("root")])
    return found.select("*", *[F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie of conversation openings, one row each.

    ``conv_id`` (its smallest member) and ``depth`` name a node, ``parent_conv_id`` and
    ``depth - 1`` its parent. ``n_convs`` counts members, ``n_children`` and ``n_leaves`` the
    nodes below, ``saved_tokens`` the characters that sharing saves in the subtree, and
    ``ends_sha256`` digests the members without further turns.

    ``turns`` has ``conv_id, turn, role, text``; missing roles and texts are empty, and rows
    without a ``conv_id`` are left out. ``conversations`` may list the ``conv_id`` of
    conversations without turns, which are members of the root alone. Without any
    conversation there is no node.
    """
    keys = materialize(opening_keys(turns.filter("conv_id IS NOT NULL")), "conversation-openings")
    known = keys.filter("depth = 1").select("conv_id")
    if conversations is not None:
        listed = conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct()
        silent = materialize(listed.join(known, "conv_id", "left_anti"), "silent-conversations")
        known = known.union(silent)
    else:
        silent = known.limit(0)
    root = known.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
    limit = -(-known.count() // SHARES)

    # Very common openings, and for the others the subtree that they belong to.
    common = keys.groupBy("k1", "k2").count().filter(F.col("count") > limit).select("k1", "k2", F.lit(True).alias("common"))
    marked = keys.join(F.broadcast(common), ["k1", "k2"], "left")
    first_rare = F.min(F.when(F.col("common").isNull(), F.struct("depth", "k1", "k2"))).over(Window.partitionBy("conv_id"))
    marked = marked.withColumn("first", first_rare).select("*", F.col("first.k1").alias("root1"), F.col("first.k2").alias("root2")).drop("first")
    crown = (F.col("k1") == F.col("root1")) & (F.col("k2") == F.col("root2"))
    rare = _nodes(marked.filter("common IS NULL"), crown).repartition("root1", "root2")
    columns = [c.split()[0] for c in NODE.split(", ")]
    rare = rare.sortWithinPartitions(F.desc("depth"), "k1", "k2").select(*columns)
    rare = materialize(rare.mapInArrow(_total_subtrees, NODE), "conversation-subtrees")

    # The crowns of those subtrees send their totals to the common openings.
    sent = rare.filter("crown").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2"))
    sent = sent.agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    zero = [F.lit(0).cast("long").alias(c) for c in ("k1", "k2", "p1", "p2", "depth")]
    top = root.select(*zero, "conv_id", "n_convs", F.lit(0).cast("long").alias("size"), F.lit(True).alias("crown"))
    shared = _nodes(marked.filter("common").drop("root1", "root2"), F.lit(False)).select(*top.columns)
    top = top.unionByName(shared).join(sent, ["k1", "k2"], "left").na.fill(0, ["n_children", "n_leaves", "saved_tokens"])
    top = top.select(*columns).repartition(1).sortWithinPartitions(F.desc("depth"), "k1", "k2")
    top = materialize(top.mapInArrow(_total_subtrees, NODE), "common-openings")

    parent = [F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id")]
    below_common = rare.filter("crown").unionByName(top).join(F.broadcast(top.select(*parent)), ["p1", "p2"], "left")
    below_common = below_common.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))
    nodes = below_common.unionByName(rare.filter("NOT crown").join(rare.select(*parent), ["p1", "p2"], "left"))
    no_turns = silent.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("k1", "k2")])
    ends = _members(keys.filter("ends").select("conv_id", "k1", "k2").unionByName(no_turns))
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.join(ends, ["k1", "k2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
