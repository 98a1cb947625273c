"""Toxicity scores from the nearest labelled examples.

A text is described by the beginnings of its words, so that one term covers all inflected
forms of an insult. Terms that toxic examples hold more often than chance allows are weighted
by TF-IDF. The labelled examples stand in an inverted index cut into blocks, which knows the
largest weight of each term in each block. A search takes blocks in the order of the best
cosine they could hold and ends when no other block can reach the nearest ones found, so its
result is exact. The neighbours vote, weighted by nearness; a logistic curve fitted on the
examples' own neighbours turns votes into probabilities.

The index holds a bounded sample of labelled rows; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import text_arrays
from cohortkit.llm.columns import fold, named, text_or_empty

SAMPLE_ROWS = 10_000
TERMS = 1_000
NEIGHBOURS = 15
THRESHOLD = 0.3
BLOCK_ROWS = 64
EVIDENCE = 3
BEGINNINGS = range(3, 9)
# Twice the log likelihood ratio of a term's share of toxic texts against their overall share;
# among a million terms about one passes by chance.
LEAST_GAIN = 24.0

# Small letters, digits and bytes of characters beyond ASCII make up words.
_LETTERS = np.full(256, 0x20, np.uint8)
for _b in (*range(48, 58), *range(97, 123), *range(128, 256)):
    _LETTERS[_b] = _b
_LETTERS[65:91] = np.arange(97, 123)


def term_hashes(part: text_arrays.TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """``(doc, hash)`` of the beginnings of 3 to 8 bytes of every word of the slice."""
    part = text_arrays.TextSlice(part.first, _LETTERS[part.data], part.starts, part.ends)
    starts, ends, doc = text_arrays.words_of(part)
    rows = [np.flatnonzero(ends - starts >= n) for n in BEGINNINGS]
    first = np.concatenate([starts[r] for r in rows])
    last = np.concatenate([starts[r] + n for r, n in zip(rows, BEGINNINGS)])
    return np.concatenate([doc[r] for r in rows]), text_arrays.hash_words(part.data, first, last)


@dataclass
class BlockMaxIndex:
    """Sparse unit vectors of examples, kept as postings by block and term.

    ``vectors`` holds ``(example, term, weight)`` sorted by example; ``n`` and ``terms`` are
    the numbers of examples and terms.
    """

    example: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    n: int
    terms: int
    first: np.ndarray = field(init=False)
    most: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        blocks = max(1, -(-self.n // BLOCK_ROWS))
        place = self.example // BLOCK_ROWS * self.terms + self.term
        order = np.argsort(place, kind="stable")
        self.example, self.weight, place = self.example[order], self.weight[order], place[order]
        self.first = np.searchsorted(place, np.arange(blocks * self.terms + 1))
        self.most = np.zeros(blocks * self.terms)
        np.maximum.at(self.most, place, self.weight)
        self.most = self.most.reshape(blocks, self.terms)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Examples that share a term with the query: the ``k`` of largest cosine and all that
        are as near as the last of them, with their cosines."""
        bounds = self.most[:, terms] @ weights
        blocks = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]
        cosines, at, step, kth = np.zeros(self.n), 0, 4, 0.0
        while at < len(blocks) and bounds[blocks[at]] >= kth - 1e-9:
            cells = blocks[at : at + step, None] * self.terms + terms
            starts = self.first[cells].ravel()
            sizes = self.first[cells + 1].ravel() - starts
            ends = np.cumsum(sizes)
            rows = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])
            parts = self.weight[rows] * np.repeat(np.tile(weights, len(cells)), sizes)
            cosines += np.bincount(self.example[rows], parts, self.n)
            if self.n > k:
                kth = np.partition(cosines, self.n - k)[self.n - k]
            at, step = at + step, 2 * step
        found = np.flatnonzero((cosines > 0) & (cosines >= kth - 1e-9))
        return found, cosines[found]


@dataclass
class ToxicityModel:
    hashes: np.ndarray  # of the terms, ascending
    rarity: np.ndarray  # inverse document frequency of each term
    ids: np.ndarray
    toxic: np.ndarray
    share: float
    index: BlockMaxIndex | None = None
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self) -> None:
        self.seen = np.zeros(1 << 16, bool)
        self.seen[self.hashes & np.uint64(0xFFFF)] = True

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The terms of each text and their TF-IDF weights, scaled to length 1."""
        for part in text_arrays.text_slices(texts):
            doc, h = term_hashes(part)
            maybe = np.flatnonzero(self.seen[h & np.uint64(0xFFFF)])
            doc, h = doc[maybe], h[maybe]
            term = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1) if len(h) else h.astype(int)
            hit = self.hashes[term] == h
            cells, times = np.unique(doc[hit] * len(self.hashes) + term[hit], return_counts=True)
            doc, term = np.divmod(cells, max(1, len(self.hashes)))
            weights = (1 + np.log(times)) * self.rarity[term]
            bounds = np.searchsorted(doc, np.arange(len(part.starts) + 1))
            for a, b in zip(bounds[:-1], bounds[1:]):
                yield term[a:b], weights[a:b] / max(np.sqrt(np.square(weights[a:b]).sum()), 1e-12)

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """The share of toxic neighbours, weighted by nearness; it leans to the overall share
        when there are few."""
        pull = np.square(cosines)
        return float((pull @ self.toxic[found] + self.share) / (pull.sum() + 1))

    def probability(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log(votes / (1 - votes)) + self.offset, -30, 30)))

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """Each text's probability of being toxic, and the nearest examples behind it."""
        votes, evidence = [], []
        for terms, weights in self.vectors(texts):
            if len(terms) == 0:
                votes.append(self.share)
                evidence.append([])
                continue
            found, cosines = self.index.search(terms, weights, NEIGHBOURS)
            votes.append(self.vote(found, cosines))
            best = np.lexsort((self.ids[found], -cosines.round(9)))[:EVIDENCE]
            evidence.append([
                {"doc_id": int(self.ids[found[i]]), "cosine": float(cosines[i]), "toxic": int(self.toxic[found[i]])} for i in best
            ])
        return self.probability(np.array(votes)), evidence

    def add_examples(self, terms: list[np.ndarray], weights: list[np.ndarray]) -> None:
        """Index the examples, similar ones side by side, and fit the curve on the votes that
        each gets from all others."""
        lead = [int(t[np.argmax(w)]) if len(t) else -1 for t, w in zip(terms, weights)]
        order = np.lexsort((self.ids, lead, self.toxic))
        self.ids, self.toxic = self.ids[order], self.toxic[order]
        terms, weights = [terms[i] for i in order], [weights[i] for i in order]
        example = np.repeat(np.arange(len(order)), [len(t) for t in terms])
        self.index = BlockMaxIndex(example, np.concatenate(terms), np.concatenate(weights), len(order), max(1, len(self.hashes)))
        votes = np.full(len(order), self.share)
        for i, (t, w) in enumerate(zip(terms, weights)):
            if len(t):
                found, cosines = self.index.search(t, w, NEIGHBOURS + 1)
                votes[i] = self.vote(found[found != i], cosines[found != i])
        self.slope, self.offset = fit_curve(np.log(votes / (1 - votes)), self.toxic)


def fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``(x, y)``, slightly held to (1, 0)."""
    points, w = np.column_stack([x, np.ones(len(x))]), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(points @ w, -30, 30)))
        slope = points.T @ (p - y) + (w - [1.0, 0.0])
        bend = (points * (p * (1 - p))[:, None]).T @ points + np.eye(2)
        step = np.linalg.solve(bend, slope)
        w = w - step / max(1.0, np.abs(step).max())
    return max(float(w[0]), 0.05), float(w[1])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of labelled texts with the numbers of texts and of toxic texts that hold them."""
    for batch in batches:
        labels = np.asarray(batch.column(1))
        for part in text_arrays.text_slices(batch.column(2)):
            doc, h = term_hashes(part)
            order = np.lexsort((doc, h))
            doc, h = doc[order], h[order]
            new = np.append(True, (h[1:] != h[:-1]) | (doc[1:] != doc[:-1]))[: len(h)]
            terms, inverse = np.unique(h[new], return_inverse=True)
            toxic = np.bincount(inverse, labels[part.first + doc[new]], len(terms))
            columns = [terms.view(np.int64), np.bincount(inverse, minlength=len(terms)), toxic.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["term", "texts", "toxic"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Index at most ``sample_rows`` labelled documents, drawn by a hash of their id.

    Labels that are missing or belong to no document are ignored. Without a toxic example all
    texts get the same low score, and without a clean one the same high one.
    """
    known = labels.filter(named(label_col).isNotNull() & named(id_col).isNotNull())
    drawn = known.select(named(id_col).alias("id"), named(label_col).cast("int").alias("label"))
    drawn = drawn.orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows)
    texts = docs.select(named(id_col).alias("own_id"), text_or_empty(text_col).alias("text"))
    texts = texts.join(F.broadcast(drawn), F.col("own_id") == F.col("id")).select("id", "label", "text")

    n, toxic = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = (toxic + 0.5) / (n + 1)
    counted = texts.mapInArrow(_count_terms, "term long, texts long, toxic long").groupBy("term")
    counted = counted.agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    rate = F.col("toxic") / F.col("texts")
    gain = F.col("toxic") * F.log(rate / share) + F.when(rate < 1, (F.col("texts") - F.col("toxic")) * F.log((1 - rate) / (1 - share))).otherwise(0)
    telling = counted.filter(rate > share).withColumn("gain", 2 * gain).filter(F.col("gain") >= LEAST_GAIN)
    chosen = telling.orderBy(F.desc("gain"), "term").limit(TERMS).toPandas()
    hashes = chosen["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    rarity = np.log((1 + n) / (1 + chosen["texts"].to_numpy(float)))[order] + 1
    blank = np.zeros(0, np.int64)
    model = ToxicityModel(hashes[order], rarity, blank, blank, share)
    if len(hashes) == 0:
        return model

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, weights = zip(*model.vectors(batch.column(2))) if batch.num_rows else ((), ())
            columns = [pa.array([x.tolist() for x in terms], pa.list_(pa.int64())), pa.array([x.tolist() for x in weights], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["id", "label", "terms", "weights"])

    rows = texts.mapInArrow(describe, "id long, label int, terms array<long>, weights array<double>").toPandas()
    rows = rows.sort_values(["id", "label"], kind="stable")
    model.ids, model.toxic = rows["id"].to_numpy(), rows["label"].to_numpy()
    model.add_examples([np.asarray(x, np.int64) for x in rows["terms"]], [np.asarray(x, float) for x in rows["weights"]])
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of each whole text and its evidence; a missing text counts as empty."""

    @F.pandas_udf("score double, evidence array<struct<doc_id: long, cosine: double, toxic: int>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        scores, evidence = model.score(pa.array(texts, pa.large_string()))
        return pd.DataFrame({"score": scores, "evidence": evidence})

    return score(F.coalesce(text, F.lit("")))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with examples that leave out the labels of held-out documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = fold("doc_id", 4) == 2
    model = fit_toxicity(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("found"))
    predicted = (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "found.score", predicted, "found.evidence")
