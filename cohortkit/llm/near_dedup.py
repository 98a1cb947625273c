"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Each text becomes its set of distinct word shingles. Documents with equal sets share one
   representative from here on.
2. MinHash minima form band keys; documents that share a band key are candidates. The low
   ``BITS`` bits of every minimum are packed into a small signature.
3. Candidate clusters, the components of the graph of shared band keys, are cut into blocks
   of bounded size. Inside a task, counting equal signature fields estimates similarity,
   corrected for fields that agree by chance; pairs that pass are confirmed on full sets,
   and only a spanning set of links leaves the task.
4. First every block meets itself and its cluster's first block. Then documents outside the
   cluster's largest component so far meet all the others, so no link between two
   components is missed.

With 36 bands of 6 rows, a pair at similarity 0.8 fails to become a candidate about twice
in 100,000 times; more similar pairs fail less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm import text_arrays
from cohortkit.llm.bit_filter import remove_keys, split_by_keys
from cohortkit.llm.columns import in_small_batches, named, text_or_empty
from cohortkit.llm.components import connected_components
from cohortkit.llm.process_memory import free_kept
from cohortkit.session import materialize

BANDS, ROWS, BITS = 36, 6, 4
HASHES = BANDS * ROWS
SLOTS = 64
BLOCK = 200
# Five standard deviations of the estimate at similarity 0.8.
MARGIN = 0.15

_random = np.random.default_rng(97)
_FACTORS = _random.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles of ``width`` words. ASCII
    letters are lower-cased. A text with fewer words has its whole sequence as its one
    shingle, and a text without words has none."""
    for part in text_arrays.text_slices(texts):
        part.data = text_arrays.LOWER[part.data]
        starts, ends, doc = text_arrays.words_of(part)
        words = text_arrays.hash_words(part.data, starts, ends)
        counts = np.bincount(doc, minlength=len(part.starts))
        firsts = np.cumsum(counts) - counts
        whole = _chain(words, np.arange(max(0, len(words) - width + 1)), width)
        for first, n in zip(firsts.tolist(), counts.tolist()):
            if n >= width:
                yield np.unique(whole[first : first + n - width + 1])
            else:
                yield _chain(words, np.array([first]), n) if n else np.zeros(0, np.uint64)


def _chain(words: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    h = np.full(len(at), width, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):
            h = text_arrays.mix(h * np.uint64(0x9FB21C651E98DF25) + words[at + k])
    return h


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set."""
    low, values = np.full(HASHES, 0xFFFFFFFF, np.uint32), shingles.astype(np.uint32)
    for at in range(0, len(values), 512):
        np.minimum(low, ((values[at : at + 512, None] ^ _SHIFTS) * _FACTORS).min(axis=0), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    rows = low.reshape(BANDS, ROWS).astype(np.uint64)
    h = np.arange(1, BANDS + 1, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(ROWS):
            h = text_arrays.mix(h * np.uint64(0x9FB21C651E98DF25) + rows[:, k])
    return h.view(np.int64)


def pack_low_bits(low: np.ndarray) -> bytes:
    """The low ``BITS`` bits of each minimum, packed."""
    fields = (low ^ (low >> np.uint32(16))).astype(np.uint8) & np.uint8((1 << BITS) - 1)
    return (fields[0::2] | fields[1::2] << np.uint8(BITS)).tobytes()


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of every signature in ``a`` with every one in ``b``: the share of equal
    fields, less what chance alone would make equal."""
    differing = np.zeros((len(a), len(b)), np.int64)
    for word in range(a.shape[1]):
        differ = a[:, word, None] ^ b[None, :, word]
        differ |= differ >> np.uint64(1)
        differ |= differ >> np.uint64(2)
        differing += np.bitwise_count(differ & np.uint64(0x1111111111111111))
    chance = 2.0**-BITS
    return (1 - differing / HASHES - chance) / (1 - chance)


def _signatures(rows: list[bytes]) -> np.ndarray:
    size = -(-HASHES * BITS // 64) * 8
    return np.frombuffer(b"".join(r.ljust(size, b"\0") for r in rows), np.uint64).reshape(len(rows), -1)


def _shared(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of sets ``left[i]`` and ``right[j]``, for all i and j."""
    used = np.union1d(left, right)
    values, column, n = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(used)), [len(sets[i]) for i in used])
    rank = np.cumsum(n > 1) - 1  # shingles of one set only can't be shared
    keep = n[column] > 1
    owner, column = owner[keep], rank[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out, a, b = np.zeros((len(left), len(right))), np.searchsorted(used, left), np.searchsorted(used, right)
    for at in range(0, int(rank[-1]) + 1 if len(rank) else 0, 4096):
        lo, hi = np.searchsorted(column, [at, at + 4096])
        held = np.zeros((len(used), 4096), np.float32)
        held[owner[lo:hi], column[lo:hi] - at] = 1
        out += held[a] @ held[b].T
    return out


def links_within(ids: np.ndarray, sets: list[np.ndarray], packed: np.ndarray, group: np.ndarray, left: np.ndarray,
                 percent: int) -> list[tuple[int, int]]:
    """Links that span the components found when each row in ``left`` meets every row.

    ``group`` numbers what is already known to be connected; such pairs are not compared.
    """
    everyone = np.arange(len(ids))
    likely = (estimate(packed[left], packed) >= percent / 100 - MARGIN) & (group[left][:, None] != group[None, :])
    a, b = left[likely.any(axis=1)], everyone[likely.any(axis=0)]
    if not len(a):
        return []
    sizes = np.array([len(s) for s in sets])
    both = _shared(sets, a, b)
    similar = (100 * both >= percent * (sizes[a][:, None] + sizes[b][None, :] - both)) & (group[a][:, None] != group[None, b])
    root, out = {}, []

    def find(x: int) -> int:
        while root.get(x, x) != x:
            x = root[x] = root.get(root[x], root[x])
        return x

    for i, j in zip(*np.nonzero(similar)):
        x, y = find(int(group[a[i]])), find(int(group[b[j]]))
        if x != y:
            root[max(x, y)] = min(x, y)
            out.append((int(ids[a[i]]), int(ids[b[j]])))
    return out


SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def _sign(docs: DataFrame, width: int) -> DataFrame:
    """Each document's set size, a 128-bit digest of its set, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for doc, s in zip(ids, shingle_sets(batch.column(1), width)):
                if len(s):
                    with np.errstate(over="ignore"):
                        a, b = np.bitwise_xor.reduce(text_arrays.mix(s + np.uint64(1))), s.sum(dtype=np.uint64)
                    rows.append((len(s), int(a.view(np.int64)), int(b.view(np.int64)), band_keys(minima(s))))
                else:
                    rows.append((0, doc, None, np.zeros(0, np.int64)))
            if rows:
                n, a, b, bands = zip(*rows)
                ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
                listed = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands)))
                whole = [pa.array(x, pa.int64()) for x in (ids, n, a, b)]
                yield pa.RecordBatch.from_arrays([*whole, listed], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return in_small_batches(docs).mapInArrow(run, SIGNED)


def _with_sets(docs: DataFrame, width: int) -> DataFrame:
    """``(node, cluster, shingles, packed)`` of documents given with their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        for batch in batches:
            sets = list(shingle_sets(batch.column(2), width))
            packed = [pack_low_bits(minima(s)) if len(s) else b"" for s in sets]
            columns = [batch.column(0), batch.column(1), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "cluster", "shingles", "packed"])

    return in_small_batches(docs).mapInArrow(run, "node long, cluster long, shingles binary, packed binary")


def _compare(rows: DataFrame, percent: int) -> DataFrame:
    """Links found in each ``task`` of ``rows``: those marked ``seeks`` meet all the others.
    Tasks hold at most a few blocks of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(held: list[tuple]) -> list[tuple[int, int]]:
            _, nodes, groups, seeks, shingles, packed = zip(*held)
            known = np.unique(np.array(groups), return_inverse=True)[1]
            sets = [np.frombuffer(s, np.uint64) for s in shingles]
            return links_within(np.array(nodes), sets, _signatures(packed), known, np.flatnonzero(seeks), percent)

        free_kept()
        held: list[tuple] = []
        for batch in batches:
            found = []
            for at in range(0, batch.num_rows, 500):
                for row in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    if held and held[0][0] != row[0]:
                        found += links(held)
                        held = []
                    held.append(row)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])
        if held and (found := links(held)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    columns = ["task", "node", "known", "seeks", "shingles", "packed"]
    return rows.select(*columns).repartition("task").sortWithinPartitions("task").mapInArrow(run, "a long, b long")


def _blocks(size: str) -> F.Column:
    return F.ceil(F.col(size) / BLOCK).cast("int")


def _join_clusters(rows: DataFrame, clusters: DataFrame, how: str) -> DataFrame:
    """Join one row for each of some large clusters to their members, which are dealt over
    ``SLOTS`` keys a cluster, so that no task gets all members of one."""
    slots = clusters.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))))
    dealt = rows.withColumn("slot", F.pmod(F.xxhash64("node", F.lit(2)), F.lit(SLOTS)).cast("int"))
    return dealt.join(slots, ["cluster", "slot"], how).drop("slot")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links between documents whose sets overlap by ``percent`` or more) and ``kept``.

    Texts without words are linked with nothing. Ids should be unique: rows that repeat one
    count as linked, even if their texts differ. Rows without an id are linked with nothing, have no ``component_id`` and
    are kept. An empty table gives an empty result.
    """
    slim = docs.select(named(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    signed = materialize(_sign(slim, width), "signed")
    some = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = materialize(some.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node")), "nodes")

    chosen = some.withColumnRenamed("doc_id", "node").join(nodes, ["set_a", "set_b", "node"])
    keyed = chosen.select("node", F.explode("bands").alias("band"))
    buckets = keyed.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("top")).filter("hub < top")
    clusters = connected_components(keyed.join(buckets, "band").select("node", "hub"), "node", "hub")

    _, hits = split_by_keys(slim, F.col("doc_id"), clusters, "node")
    members = hits.join(clusters, hits["doc_id"] == clusters["node"]).select("node", F.col("component").alias("cluster"), "text")
    members = materialize(_with_sets(members, width), "members")
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > BLOCK)
    placed = _join_clusters(members, sizes, "left").withColumn("blocks", F.coalesce(_blocks("size"), F.lit(1))).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))

    # The first block joins every other one; each block also meets itself.
    visits = F.when(F.col("block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    first = placed.withColumn("visit", F.explode(visits)).select(
        F.struct("cluster", "visit").alias("at"), "node", F.col("node").alias("known"),
        (F.col("block") == F.col("visit")).alias("seeks"), "shingles", "packed")
    links = materialize(_compare(first.withColumn("task", F.xxhash64("at")), percent), "links")

    # Whatever is not in a cluster's largest component yet meets the whole cluster.
    found = connected_components(links, "a", "b")
    large = placed.filter("blocks > 1").join(found, "node", "left").withColumn("known", F.coalesce("component", "node"))
    parts = large.groupBy("cluster", "known").agg(F.count(F.lit(1)).alias("n"))
    main = parts.groupBy("cluster").agg(
        F.max(F.struct("n", "known")).alias("main"), F.sum("n").alias("all")).filter("main.n < all").select(
        "cluster", F.col("main.known").alias("main"), _blocks("all").alias("wide"),
        F.ceil((F.col("all") - F.col("main.n")) / BLOCK).cast("int").alias("high"))
    open_rows = large.drop("component", "size", "blocks", "block")
    open_rows = _join_clusters(open_rows, main, "inner")
    turn = lambda n: F.pmod(F.xxhash64("node", F.lit(1)), F.col(n)).cast("int")
    every = open_rows.withColumn("x", turn("wide")).withColumn("y", F.explode(F.sequence(F.lit(0), F.col("high") - 1)))
    apart = open_rows.filter("known != main").withColumn("y", turn("high")).withColumn(
        "x", F.explode(F.sequence(F.lit(0), F.col("wide") - 1)))
    second = every.withColumn("seeks", F.lit(False)).unionByName(apart.withColumn("seeks", F.lit(True)))
    more = _compare(second.withColumn("task", F.xxhash64("cluster", "x", "y")), percent)
    final = connected_components(links.union(more), "a", "b")

    linked = nodes.join(final, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    same_set = some.select("doc_id", "n_shingles", "set_a", "set_b").join(linked, ["set_a", "set_b"])
    placed_rows = same_set.select("doc_id", "n_shingles", F.col("component").alias("component_id"))
    rest = signed.filter("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return placed_rows.unionByName(rest).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the smallest id."""
    marked = near_duplicates(docs, width, percent, id_col, text_col)
    return remove_keys(docs, id_col, marked.filter("NOT kept"), "doc_id")


def near_duplicate_report(spark, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents by pairs of consecutive words."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=2)
