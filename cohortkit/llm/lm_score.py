"""Score documents with a byte-context model and a word baseline learned from a corpus.

One pass counts the words and the byte n-grams of all training texts. Every task loads a
fixed number of the most frequent n-grams and words; all rarer ones are looked up by joins,
so both scores use every n-gram and every word of the corpus, however large it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm import text_arrays
from cohortkit.llm.columns import fold, in_small_batches, named, text_or_empty
from cohortkit.llm.ppm_model import DEPTH, ByteModel, compile_model, context_keys, count_contexts, normal_text, table_of
from cohortkit.session import materialize

# Sizes of what each task loads: about 100 MB and 16 MB.
MODEL_NGRAMS = 1_500_000
FREQUENT_WORDS = 1_000_000
END = np.uint64(1)  # stands for the end of a text among word hashes
NGRAM, WORD = 0, 1


def _texts(part: text_arrays.TextSlice) -> list[bytes]:
    data = part.data.tobytes()
    return [normal_text(data[a:b]) for a, b in zip(part.starts.tolist(), part.ends.tolist())]


def _word_hashes(part: text_arrays.TextSlice) -> tuple[np.ndarray, np.ndarray]:
    lower = text_arrays.LOWER[part.data]
    starts, ends, doc = text_arrays.words_of(part)
    return text_arrays.hash_words(lower, starts, ends), doc


class _Tally:
    """Adds up counts of keys, and gives them back once they outgrow ``most`` rows."""

    def __init__(self, kind: int, most: int = 2_000_000):
        self.kind, self.most, self.keys, self.counts, self.rows = kind, most, [], [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.keys.append(keys)
        self.counts.append(counts)
        self.rows += len(keys)
        if self.rows > self.most:
            self._merge()
            if self.rows > self.most // 2:
                yield from self.flush()

    def _merge(self) -> None:
        keys, place = np.unique(np.concatenate(self.keys), return_inverse=True)
        counts = np.bincount(place, np.concatenate(self.counts), len(keys)).astype(np.int64)
        self.keys, self.counts, self.rows = [keys], [counts], len(keys)

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            self._merge()
            for at in range(0, self.rows, 100_000):
                keys, counts = self.keys[0][at : at + 100_000], self.counts[0][at : at + 100_000]
                kind = pa.array(np.full(len(keys), self.kind, np.int32))
                yield pa.RecordBatch.from_arrays([kind, pa.array(keys.view(np.int64)), pa.array(counts)], ["kind", "key", "n"])
            self.keys, self.counts, self.rows = [], [], 0


def corpus_counts(texts: DataFrame) -> DataFrame:
    """``(kind, key, n)``: how often each word and each byte n-gram occurs in the one text
    column of ``texts``. It grows with the corpus and stays distributed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams, words = _Tally(NGRAM), _Tally(WORD)
        for batch in batches:
            for part in text_arrays.text_slices(batch.column(0)):
                yield from ngrams.add(*count_contexts(context_keys(_texts(part))[0]))
                found, counts = np.unique(_word_hashes(part)[0], return_counts=True)
                yield from words.add(np.append(found, END), np.append(counts, len(part.starts)))
        yield from ngrams.flush()
        yield from words.flush()

    partial = in_small_batches(texts).mapInArrow(run, "kind int, key long, n long")
    return materialize(partial.groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")


def _most_frequent(counts: DataFrame, value: str, most: int) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """The keys above some frequency ``n``, ``most`` of them at the most, with their
    ``value``, and the rest."""
    own = counts.withColumn("level", F.floor(F.log2("n") * 16))
    sizes = {r["level"]: r["count"] for r in own.groupBy("level").count().collect()}
    least, total = max(sizes, default=0) + 1, 0
    for level in sorted(sizes, reverse=True):
        total += sizes[level]
        if total > most:
            break
        least = level
    top = own.filter(F.col("level") >= least).select("key", value).toArrow()
    keys, values = top["key"].to_numpy().view(np.uint64), top[value].to_numpy()
    order = np.argsort(keys)
    return keys[order], values[order], own.filter(F.col("level") < least).select("key", value)


def _model_table(ngrams: DataFrame) -> DataFrame:
    """``(key, n, value)``: what ``compile_model`` puts into its table, for n-grams that stay
    distributed. A context has at most 256 following bytes, so no group is large."""
    order = F.expr("shiftrightunsigned(key, 56) - 1")
    bits = "(shiftleft(1L, cast(8 * places as int)) - 1)"
    context = F.expr(f"shiftrightunsigned(key, 8) & {bits} | shiftleft(128L + places, 56)")
    followers = Window.partitionBy("context")
    chances = materialize(ngrams.withColumn("places", order).withColumn("context", context).withColumn(
        "chance", (F.col("n") - 0.5) / F.sum("n").over(followers)), "chances")
    shorter = chances.select(F.col("key").alias("shorter"), F.col("chance").alias("ruled_out"))
    escape = 0.5 * F.count(F.lit(1)) / F.sum("n")
    escapes = chances.filter("places > 0").withColumn("shorter", F.expr(f"key & {bits} | shiftleft(places, 56)")).join(
        shorter, "shorter").groupBy("context").agg(
        F.sum("n").alias("n"), F.log10(escape / F.greatest(1 - F.sum("ruled_out"), F.lit(1e-9))).alias("value"))
    return materialize(chances.select("key", "n", F.log10("chance").alias("value")).union(escapes), "model")


def _byte_values(asked: DataFrame, table: DataFrame) -> DataFrame:
    """``(key, value, seen)``: for distinct ``context_keys``, the log10 probability of the byte,
    or if it was never ``seen``, of the escapes that lead to no context at all."""
    # From the longest context down: the n-gram, then the escape from its context.
    steps = []
    for order in range(DEPTH + 1):
        steps.append((2 * order + 1, f"key & {(1 << 8 * (order + 1)) - 1}L | {(order + 1) << 56}L"))
        if order:
            steps.append((2 * order, f"shiftrightunsigned(key, 8) & {(1 << 8 * order) - 1}L | shiftleft({0x80 + order}L, 56)"))
    look = lambda own: asked.select("key", F.explode(F.array(*[
        F.struct(F.lit(k).alias("step"), F.expr(e).alias("sought")) for k, e in own])).alias("s")).select("key", "s.*")
    rows = table.select(F.col("key").alias("sought"), "value")
    # Many keys share the same last byte or two. Of those there are at most 65,792 n-grams
    # and 256 contexts, which go to every task.
    short = F.expr("shiftrightunsigned(sought, 56)").isin(1, 2, 0x81)
    found = look(steps[:3]).join(F.broadcast(rows.filter(short)), "sought").unionByName(
        look(steps[3:]).join(rows.filter(~short), "sought"))
    each = found.groupBy("key").agg(F.collect_list(F.struct("step", "value")).alias("found"))
    last = F.array_max(F.transform(F.filter("found", lambda x: x["step"] % 2 == 1), lambda x: x["step"]))
    each = each.withColumn("last", F.coalesce(last, F.lit(0)))
    taken = F.filter("found", lambda x: x["step"] >= F.col("last"))
    return each.select("key", F.aggregate(taken, F.lit(0.0), lambda t, x: t + x["value"]).alias("value"), (F.col("last") > 0).alias("seen"))


@dataclass
class CorpusModel:
    """What was learned: the byte model, the table of all n-grams if the model holds only
    the most frequent, frequent words with their counts, the table of rarer words, and the
    numbers of tokens and of distinct tokens in training."""

    model: ByteModel
    ngrams: DataFrame | None
    words: np.ndarray
    word_counts: np.ndarray
    rare: DataFrame
    tokens: int
    distinct: int


def learn(training: DataFrame, text_col: str = "text") -> CorpusModel:
    """Learn from all texts of ``training``; a missing text is empty."""
    counts = corpus_counts(training.select(text_or_empty(text_col)))
    ngrams, table = counts.filter(F.col("kind") == NGRAM).select("key", "n"), None
    if ngrams.count() <= MODEL_NGRAMS:
        model = compile_model(*_most_frequent(ngrams, "n", MODEL_NGRAMS)[:2])
    else:
        table = _model_table(ngrams)
        longest = table.filter(F.expr("shiftrightunsigned(key, 56)") == DEPTH + 1)
        single = ngrams.filter(F.expr("shiftrightunsigned(key, 56)") == 1).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).first()
        unseen = np.log10(0.5 * single["v"] / single["n"] / max(256 - single["v"], 1))
        model = table_of(*_most_frequent(longest, "value", MODEL_NGRAMS)[:2], float(unseen))
    words, n, rare = _most_frequent(counts.filter(F.col("kind") == WORD), "n", FREQUENT_WORDS)
    sums = counts.filter(F.col("kind") == WORD).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).first()
    return CorpusModel(model, table, words, n, rare, sums["n"] or 0, sums["v"])


def score_texts(docs: DataFrame, learned: CorpusModel, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability by smoothed word
    frequency) and ``score`` (log10 probability by the byte model).

    A missing or empty text is its end alone. Rows are scored each for itself, whatever
    their ids. With nothing learned, every byte and token is equally unlikely.
    """
    others = [c for c in docs.columns if c != text_col]
    base = 0.5 * (learned.distinct + 1) + learned.tokens
    whole = learned.ngrams is None
    # Bounded by the two sizes above.
    shared = docs.sparkSession.sparkContext.broadcast((learned.model, learned.words, np.log10((learned.word_counts + 0.5) / base)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words, chances = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in text_arrays.text_slices(batch.column(0)):
                docs_here = len(part.starts)
                hashes, doc = _word_hashes(part)
                hashes, doc = np.append(hashes, np.full(docs_here, END)), np.append(doc, np.arange(docs_here))
                found, place = np.unique(hashes, return_inverse=True)
                at = np.minimum(np.searchsorted(words, found), max(len(words) - 1, 0))
                known = words[at] == found if len(words) else np.zeros(len(found), bool)
                value = np.where(known, chances[at], 0) if len(words) else np.zeros(len(found))
                rare = np.flatnonzero(~known[place])
                rare = rare[np.argsort(doc[rare], kind="stable")]
                ends = np.cumsum([0, *np.bincount(doc[rare], minlength=docs_here)]).astype(np.int32)
                keys, begins = context_keys(_texts(part))
                if whole:
                    score, missing, missed = model.score(keys, begins), keys[:0], np.zeros(docs_here, int)
                else:
                    score, missing, missed = model.score_held(keys, begins)
                columns = [
                    pa.array(np.arange(row, row + docs_here)),
                    pa.array(np.bincount(doc, minlength=docs_here)),
                    pa.array(np.bincount(doc, known[place], docs_here).astype(np.int64)),
                    pa.array(np.bincount(doc, value[place], docs_here)),
                    pa.array(score),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[rare].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0, *missed]).astype(np.int32)), pa.array(missing.view(np.int64))),
                ]
                row += docs_here
                kept = batch.slice(part.first, docs_here).columns[1:]
                names = ["own_row", "own_tokens", "own_known", "own_base", "own_score", "own_rare", "own_missing"]
                yield pa.RecordBatch.from_arrays([*columns, *kept], [*names, *(f"c{i}" for i in range(len(kept)))])

    plain = docs.select(text_or_empty(text_col), *[named(c) for c in others]).toDF("text", *[f"c{i}" for i in range(len(others))])
    kinds = "".join(f", c{i} {plain.schema[f'c{i}'].dataType.simpleString()}" for i in range(len(others)))
    scored = materialize(in_small_batches(plain).mapInArrow(
        run, "own_row long, own_tokens long, own_known long, own_base double, own_score double, own_rare array<long>, own_missing array<long>" + kinds), "scored")
    seen = F.coalesce("n", F.lit(0))
    looked_up = scored.select("own_row", F.explode("own_rare").alias("key")).join(learned.rare, "key", "left").groupBy("own_row").agg(
        F.sum(F.log10((seen + 0.5) / F.lit(float(base)))).alias("more_base"), F.sum((seen > 0).cast("long")).alias("more_known"))
    if not whole:
        asked = scored.select("own_row", F.explode("own_missing").alias("key"))
        unseen = F.when(F.coalesce("seen", F.lit(False)), 0.0).otherwise(learned.model.unseen)
        more = asked.join(_byte_values(asked.select("key").distinct(), learned.ngrams), "key", "left").groupBy("own_row").agg(
            F.sum(F.coalesce("value", F.lit(0.0)) + unseen).alias("more_score"))
        scored = scored.join(more, "own_row", "left").withColumn("own_score", F.col("own_score") + F.coalesce("more_score", F.lit(0.0)))
    return scored.drop("own_rare", "own_missing").join(looked_up, "own_row", "left").select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(others)],
        F.col("own_tokens").alias("n_tokens"),
        (F.col("own_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(learned.tokens).cast("long").alias("train_tokens"),
        (F.col("own_base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        F.col("own_score").alias("score"))


def language_model_report(spark, data_dir: str) -> DataFrame:
    """Score every document after learning from all but one fold of five."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", (fold("doc_id") == 1).alias("held_out"), "text")
    return score_texts(docs, learn(docs.filter("NOT held_out")))
