"""Approximate nearest neighbours by cosine: a neighbour graph from NN-descent, and greedy
search on it.

The graph starts from random groups. In every round each vector's neighbours, and those
that have it as theirs, are brought together and compared with each other, since a
neighbour of a neighbour is likely a neighbour; better ones replace the worst. Search keeps
a list of the best candidates of each query and follows their neighbours until the list no
longer changes. Rounds work on half-precision copies of distinct vectors; final scores are
computed on the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.columns import named
from cohortkit.session import materialize

NEIGHBOURS = 36
ROUNDS = 12
BEAM = 96
HOPS = 12
ENTRIES = 64


def _codes(vectors: pd.Series) -> pd.Series:
    if not len(vectors):
        return pd.Series([], dtype=object)
    rows = np.stack(vectors.to_numpy()).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return pd.Series([r.tobytes() for r in rows.astype(np.float16)])


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector, code)`` of rows that have an id and a vector of finite numbers, not all
    zero, of the table's most common length; other rows take no part."""

    v = F.col("vector")
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = table.select(named(id_col).cast("long").alias("id"), named(vector_col).alias("vector")).filter(
        "id IS NOT NULL AND vector IS NOT NULL").filter(F.forall(v, fine) & F.exists(v, lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("vector") == (common["n"] if common else 0))
    return rows.withColumn("code", F.pandas_udf(_codes, "binary")("vector"))


def _local_join(rows: DataFrame, most: int) -> DataFrame:
    """Compare all members of each group of ``(place, id, code, low)`` and return, for each
    member, the up to ``most`` best others that beat its worst neighbour ``low``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(place, ids, codes, low) -> pa.RecordBatch:
            out = []
            cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
            for a, b in zip(cuts, cuts[1:]):
                for at in range(a, b, 4 * NEIGHBOURS):  # larger groups meet in parts
                    to = min(b, at + 4 * NEIGHBOURS)
                    sims = codes[at:to] @ codes[at:to].T
                    sims[ids[at:to, None] == ids[None, at:to]] = -2
                    if to - at > most + 1:
                        edge = np.partition(sims, -most, axis=1)[:, -most]
                        better = (sims > low[at:to, None]) & (sims >= edge[:, None])
                    else:
                        better = (sims > low[at:to, None]) & (sims > -2)
                    i, j = np.nonzero(better)
                    out.append((ids[at + i], ids[at + j], sims[i, j]))
            columns = [np.concatenate(c) for c in zip(*out)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "neighbour", "likeness"])

        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            place, ids, low = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1, 3))
            codes = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.float16).reshape(len(ids), -1).astype(np.float32)
            part = (place, ids, codes, low)
            part = part if held is None else tuple(np.concatenate(x) for x in zip(held, part))
            last = int(np.searchsorted(part[0], part[0][-1]))
            held = tuple(x[last:] for x in part)
            if last:
                yield pairs(*(x[:last] for x in part))
        if held is not None:
            yield pairs(*held)

    grouped = rows.select("place", "id", "code", "low").repartition("place").sortWithinPartitions("place")
    return grouped.mapInArrow(run, "id long, neighbour long, likeness float")


def _best(pairs: DataFrame, key: str, other: str, most: int) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.desc("likeness"), other)
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).drop("rank")


def neighbour_graph(vectors: DataFrame, neighbours: int = NEIGHBOURS, rounds: int = ROUNDS) -> DataFrame:
    """``(id, neighbour, likeness)``: about ``neighbours`` near vectors for each of ``vectors``,
    given as ``(id, code)`` with distinct ids. Stops early once a round changes less than
    one neighbour in a hundred."""
    n = vectors.count()
    groups = max(1, n // (2 * neighbours))
    cells = [F.pmod(F.xxhash64("id", F.lit(k)), F.lit(groups)) + k * groups for k in range(2)]
    start = vectors.withColumn("place", F.explode(F.array(*cells))).withColumn("low", F.lit(-2.0).cast("float"))
    graph = materialize(_best(_local_join(start, neighbours).distinct(), "id", "neighbour", neighbours), "graph")
    for _ in range(rounds):
        worst = graph.groupBy("id").agg(F.min("likeness").alias("low"), F.count(F.lit(1)).alias("n")).select(
            "id", F.when(F.col("n") >= neighbours, F.col("low")).otherwise(F.lit(-2.0).cast("float")).alias("low"))
        known = vectors.join(worst, "id", "left").withColumn("low", F.coalesce("low", F.lit(-2.0).cast("float")))
        backward = _best(graph.select(F.col("neighbour").alias("place"), "id", "likeness"), "place", "id", neighbours)
        meet = graph.select(F.col("id").alias("place"), F.col("neighbour").alias("id")).union(
            backward.select("place", "id")).distinct()
        found = _local_join(meet.join(known, "id"), neighbours // 4)
        fresh = found.join(graph, ["id", "neighbour"], "left_anti").distinct().withColumn("fresh", F.lit(1))
        merged = _best(graph.withColumn("fresh", F.lit(0)).unionByName(fresh), "id", "neighbour", neighbours)
        merged = materialize(merged, "graph")
        changed = merged.agg(F.sum("fresh")).first()[0] or 0
        graph = merged.drop("fresh")
        if changed < 0.01 * n * neighbours:
            break
    return graph


def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    if not len(a):
        return pd.Series([], dtype="float32")
    x, y = (np.frombuffer(b"".join(s), np.float16).reshape(len(a), -1).astype(np.float32) for s in (a, b))
    return pd.Series(np.einsum("ij,ij->i", x, y))


def greedy_search(queries: DataFrame, vectors: DataFrame, graph: DataFrame, beam: int = BEAM, hops: int = HOPS) -> DataFrame:
    """``(query, id)``: up to ``beam`` near vectors for each of ``queries``, given as
    ``(query, node, code)``. The search starts from ``node`` where the graph has it, and
    otherwise from a fixed set of entries."""
    entries = [r["id"] for r in vectors.orderBy(F.xxhash64("id"), "id").select("id").limit(ENTRIES).collect()]
    first = F.when(F.col("node").isNotNull(), F.array("node")).otherwise(F.array(*[F.lit(e) for e in entries]).cast("array<bigint>"))
    queries = materialize(queries.withColumn("first", first), "queries")
    coded = queries.select("query", F.col("code").alias("own"))
    look = lambda pairs: pairs.join(vectors.select("id", "code"), "id").join(coded, "query").select(
        "query", "id", F.pandas_udf(_likeness, "float")("own", "code").alias("likeness"), F.lit(False).alias("followed"))
    held = materialize(_best(look(queries.select("query", F.explode("first").alias("id"))), "query", "id", beam), "beam")
    for _ in range(hops):
        ahead = held.filter("NOT followed").select("query", F.col("id").alias("from"))
        steps = graph.withColumnRenamed("id", "from").join(ahead, "from").select("query", F.col("neighbour").alias("id"))
        new = steps.distinct().join(held, ["query", "id"], "left_anti")
        held = materialize(_best(held.withColumn("followed", F.lit(True)).unionByName(look(new)), "query", "id", beam), "beam")
        if held.filter("NOT followed").isEmpty():
            break
    return held.select("query", "id")


def _cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    if not len(a):
        return pd.Series([], dtype=float)
    x, y = (np.stack(s.to_numpy()).astype(float) for s in (a, b))
    x, y = (v / np.abs(v).max(axis=1, keepdims=True) for v in (x, y))
    return pd.Series(np.einsum("ij,ij->i", x, y) / np.sqrt(np.einsum("ij,ij->i", x, x) * np.einsum("ij,ij->i", y, y)))


def nearest_neighbours(table: DataFrame, queried, nearest: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row that fulfils the condition
    ``queried`` on its ``id``, the ``nearest`` other rows found by largest cosine, best
    first, equal scores by smaller id.

    Vectors equal in half precision share one place in the graph. Where a place is found, all
    its vectors are scored exactly, so work grows with the square of a group of vectors that
    differ only slightly; of vectors equal in full, few rows are needed. Rows without a usable vector take no part. Ids should be unique; rows that repeat one count
    as one candidate with their best score.
    """
    rows = materialize(usable_vectors(table, id_col, vector_col), "vectors")
    nodes = materialize(rows.groupBy("code").agg(F.min("id").alias("node")), "nodes")
    vectors = nodes.select(F.col("node").alias("id"), "code").dropDuplicates(["id"])
    graph = neighbour_graph(vectors)
    asked = rows.filter(queried).join(nodes, "code").select(F.col("id").alias("query"), "node", "code").dropDuplicates(["query"])
    found = greedy_search(asked, vectors, graph)
    # Of equal vectors, only the smallest ids can be among the nearest; one may be the query.
    members = rows.join(nodes, "code").select("node", "id", "vector").distinct()
    members = members.withColumn("rank", F.row_number().over(Window.partitionBy("node", "vector").orderBy("id"))).filter(
        F.col("rank") <= nearest + 1).drop("rank")
    pairs = found.withColumnRenamed("id", "node").join(members, "node").filter("query <> id")
    exact = pairs.join(
        rows.select(F.col("id").alias("query"), F.col("vector").alias("own")), "query")
    scored = exact.select("query", "id", F.pandas_udf(_cosine, "double")("own", "vector").alias("score")).groupBy("query", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def neighbour_report(spark, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector id."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("id") % 50 == 0)
