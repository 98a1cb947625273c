"""A text quality classifier learned from trusted good texts and unlabelled web text.

Texts are described by how they are written: shares of punctuation marks, digits, capitals
and white space, word lengths, and repeated words. A logistic model minimises the
non-negative unbiased risk of positive-unlabelled learning: good texts and the class prior
tell how much of the loss on unlabelled text stems from good texts hidden in it; what
remains is the loss on bad ones, and it is kept from falling below zero.

The fit uses a sample of labelled rows whose size is a parameter; scoring covers all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm import text_arrays
from cohortkit.llm.columns import fold, in_small_batches, named, text_or_empty

SAMPLE_ROWS = 30_000
THRESHOLD = 0.3

# Classes of bytes: one for each ASCII mark, then digits, capitals, small letters, spaces,
# line ends, other control characters, and bytes of characters beyond ASCII.
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS = np.full(256, len(_MARKS) + 6)
_CLASS[:128] = len(_MARKS) + 5
_CLASS[_MARKS] = np.arange(len(_MARKS))
for _i, _bytes in enumerate((range(48, 58), range(65, 91), range(97, 123), (32,), (10,))):
    _CLASS[list(_bytes)] = len(_MARKS) + _i
CLASSES = len(_MARKS) + 7


def describe(texts: pa.Array) -> np.ndarray:
    """One row of features for each text; a missing or empty text has zeros."""
    rows = []
    for part in text_arrays.text_slices(texts):
        docs, lengths = len(part.starts), part.ends - part.starts
        of_byte = np.repeat(np.arange(docs), lengths)
        shares = np.bincount(of_byte * CLASSES + _CLASS[part.data], minlength=docs * CLASSES).reshape(docs, CLASSES)
        shares = np.sqrt(shares / np.maximum(lengths, 1)[:, None])
        starts, ends, doc = text_arrays.words_of(part)
        words = text_arrays.hash_words(part.data, starts, ends)
        n = np.maximum(np.bincount(doc, minlength=docs), 1)
        again = []
        for back in (1, 2, 3):
            same = (words[back:] == words[:-back]) & (doc[back:] == doc[:-back])
            again.append(np.sqrt(np.bincount(doc[back:], same, docs) / n))
        mean = np.log1p(np.bincount(doc, ends - starts, docs) / n)
        rows.append(np.column_stack([shares, *again, mean]))
    return np.concatenate(rows) if rows else np.zeros((0, CLASSES + 4))


@dataclass
class QualityModel:
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability, from 0 to 1, that each described text is a good one."""
        z = np.clip((features - self.center) / self.scale, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_pu(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.02,
           ridge: float = 1e-3) -> QualityModel:
    """Minimise ``prior * loss(good as good) + max(0, loss(unlabelled as bad) - prior *
    loss(good as bad))`` by gradient steps with adaptive rates."""
    center, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.02
    p, u = (np.column_stack([np.clip((x - center) / scale, -8, 8), np.ones(len(x))]) for x in (good, unlabelled))
    w = np.zeros(p.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        zp, zu = np.clip(p @ w, -30, 30), np.clip(u @ w, -30, 30)
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        bad_slope = su @ u / len(u) - prior * (sp @ p) / len(p)
        if bad_risk >= 0:
            slope = prior * ((sp - 1) @ p) / len(p) + bad_slope
        else:  # the hidden bad texts are overfitted: step back until their risk is positive
            slope = -bad_slope
        slope[:-1] += ridge * w[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(center, scale, w[:-1], float(w[-1]))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn from at most ``sample_rows`` labelled documents, drawn by a hash of their id.

    Those labelled 1 are the good texts; the same rows with labels hidden are the unlabelled
    text, and the share labelled 1 estimates the class prior. Labels that are missing or
    belong to no document are ignored. Without any good text every score equals 0.5; with
    good texts alone the prior is held just below 1.
    """
    known = labels.filter(named(label_col).isNotNull() & named(id_col).isNotNull())
    drawn = known.select(named(id_col).alias("id"), named(label_col).alias("label")).orderBy(F.xxhash64("id"), "id").limit(sample_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(describe(batch.column(2)).astype(np.float32)), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), rows], ["id", "label", "features"])

    texts = docs.select(named(id_col).alias("own_id"), text_or_empty(text_col).alias("text"))
    texts = texts.join(F.broadcast(drawn), F.col("own_id") == F.col("id")).select("id", F.col("label").cast("int"), "text")
    rows = in_small_batches(texts).mapInArrow(run, "id long, label int, features array<float>").toArrow().to_pandas().sort_values("id", kind="stable")
    good = rows["label"].to_numpy() == 1
    if not good.any():
        return QualityModel(np.zeros(CLASSES + 4), np.ones(CLASSES + 4), np.zeros(CLASSES + 4), 0.0)
    features = np.stack(rows["features"].to_numpy()).astype(float)
    return fit_pu(features[good], features, min(good.mean(), 1 - 0.5 / len(good)))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The model's score of each whole text; a missing text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(describe(pa.array(texts, pa.large_string()))))

    return score(F.coalesce(text, F.lit("")))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` whose text scores ``threshold`` or more, by a model fitted on ``labels``."""
    return docs.filter(quality_score(F.col("text"), fit_quality(docs, labels)) >= threshold)


def quality_report(spark, data_dir: str) -> DataFrame:
    """Score every document with a model that never saw the labels of held-out documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality(docs, labels.filter(fold("doc_id") != 0))
    scored = docs.select("doc_id", (fold("doc_id") == 0).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
