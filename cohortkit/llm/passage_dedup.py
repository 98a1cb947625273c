"""Remove passages that repeat across or within documents, by windows of three lines.

Every run of three consecutive lines is hashed. Windows that occur more than once keep
their first occurrence, in order of document id and position; the lines that the others
cover are merged into ranges and cut out. A line that is cut always survives where the
earliest of its repeated windows stands.

Lines are those of the text, or short ones that its words define. The latter also find
passages that start or end inside a line, or that are wrapped otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.bit_filter import split_by_keys, words_for
from cohortkit.llm.columns import named, private_prefix, text_or_empty, without
from cohortkit.session import materialize

LINES = 3
REACH = 12  # from 9 to 255
SPACE = r"\x20\x09-\x0D"


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, digest, ranges)``: for each document with lines to cut, the merged ranges
    ``(from, to)`` of line numbers, from 0. ``digest`` hashes the text, so rows that repeat
    an id with another text stay apart. Windows of blank lines alone don't count."""
    lines = F.split(text_or_empty(text_col), "\n")
    shifted = [F.slice(lines, k + 1, F.greatest(F.size(lines) - LINES + 1, F.lit(0))) for k in range(LINES)]

    def keys(w):
        parts = [w[str(k)] for k in range(LINES)]
        blank = F.trim(F.concat(*parts)) == ""
        return F.when(~blank, F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *reversed(parts)).alias("b")))

    zipped = F.arrays_zip(*[s.alias(str(k)) for k, s in enumerate(shifted)])
    windows = docs.select(
        named(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("digest"),
        F.posexplode(F.transform(zipped, keys)).alias("at", "w"),
    ).filter("w IS NOT NULL").select(F.struct("id", "digest", "at").alias("place"), "w.a", "w.b")
    return _later_ranges(windows, LINES)


def _with(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with one more column, worked out once for each row however often it is used later."""
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def short_line_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, digest, start, second, third, end, key)``: all runs of three short lines, by the numbers
    of the lines' first words and of the word after them, from 0, with a hash of their words.

    A line starts at the first word, and at each word whose hash is the smallest of some
    ``REACH`` words in a row, the first of equal ones. So no line is longer than ``REACH``
    words in texts that have as many, and equal passages have equal lines inside.
    """
    n = F.size("words")
    word = lambda at: F.get("words", at)

    def least(at: Column) -> Column:
        """Where the smallest of the ``REACH`` words from ``at`` on stands."""
        run = F.slice("words", at + 1, REACH)
        return at + F.array_position(run, F.array_min(run)).cast("int") - 1

    def nearest(test, value, otherwise) -> Column:
        """``value`` of the smallest distance below ``REACH`` that passes ``test``."""
        found = F.when(test(1), value(1))
        for k in range(2, REACH):
            found = found.when(test(k), value(k))
        return found.otherwise(otherwise)

    def following(name: str) -> Column:
        """The line start after the one in column ``name``, or the number of words."""
        at = F.col(name)
        rest = F.when(at + REACH < n, least(at + 1)).otherwise(n)
        return nearest(lambda k: word(at + k) < word(at), lambda k: at + k, rest)

    text = text_or_empty(text_col)
    hashes = F.transform(F.array_remove(F.split(text, f"[{SPACE}]+"), ""), lambda w: F.xxhash64(w))
    texts = docs.select(named(id_col).alias("id"), F.xxhash64(text).alias("digest"), hashes.alias("words"))
    at, own = F.col("start"), F.col("own")
    # How far a word is the smallest, to the left and to the right, itself included.
    left = F.least(nearest(lambda k: word(at - k) <= own, F.lit, REACH), at + 1)
    right = F.least(nearest(lambda k: word(at + k) < own, F.lit, REACH), n - at)
    # Without "outer", Spark would split every text a second time, to see whether it has words.
    lines = texts.select("*", F.posexplode_outer("words").alias("start", "own")).filter((at == 0) | (left + right > REACH))
    # The first word starts a line even where it isn't the smallest of its run.
    first = F.when(n < REACH, n).otherwise(least(F.lit(0)))
    lines = _with(lines, "second", F.when((at == 0) & (first > 0), first).otherwise(following("start")))
    lines = _with(lines, "third", following("second")).filter(F.col("third") < n)
    lines = _with(lines, "end", following("third"))
    key = F.xxhash64(F.slice("words", at + 1, F.col("end") - at))
    return lines.select("id", "digest", "start", "second", "third", "end", key.alias("key"))


def repeated_short_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like ``repeated_ranges``, with the lines of ``short_line_windows``. The ranges
    ``(from, to, lines)`` hold the numbers of their first word and of the word after them."""
    found = materialize(short_line_windows(docs, id_col, text_col), "windows")  # read twice
    repeated = materialize(found.groupBy("key").count().filter("count > 1").select("key"), "repeated-windows")
    _, windows = split_by_keys(found, F.col("key"), repeated, "key", words_for(repeated.count()))
    # Four word numbers in one: the first, then the lengths of three lines.
    size = lambda a, b: F.col(b) - F.col(a)
    at = ((F.col("start").cast("long") * 256 + size("start", "second")) * 256 + size("second", "third")) * 256 + size("third", "end")
    later = _later(windows.select(F.struct("id", "digest", at.alias("at")).alias("place"), F.col("key").alias("a"), F.lit(0).alias("b")))
    part = lambda bits: F.shiftright("at", bits).bitwiseAND(F.lit(255))
    later = later.withColumn("start", F.shiftright("at", 24)).withColumn("second", F.col("start") + part(16))
    later = later.withColumn("third", F.col("second") + part(8)).withColumn("end", F.col("third") + part(0))
    order = Window.partitionBy("id", "digest").orderBy("at")
    before = later.withColumn("before", F.lag("end", 1, -1).over(order))
    fresh = sum((F.col(c) >= F.col("before")).cast("int") for c in ("start", "second", "third"))
    apart = before.withColumn("lines", fresh).withColumn("new", (F.col("start") > F.col("before")).cast("int"))
    merged = apart.withColumn("range", F.sum("new").over(order)).groupBy("id", "digest", "range").agg(
        F.min("start").cast("int").alias("from"), F.max("end").cast("int").alias("to"), F.sum("lines").cast("int").alias("lines"))
    return merged.groupBy("id", "digest").agg(F.collect_list(F.struct("from", "to", "lines")).alias("ranges"))


def _later(windows: DataFrame) -> DataFrame:
    """The places ``(id, digest, at)`` of all windows ``(place, a, b)`` but the first of each key."""
    # A window within a repeated row has the same place, and is no later occurrence.
    first = windows.groupBy("a", "b").agg(F.min("place").alias("first"), F.max("place").alias("last")).filter("first < last")
    return windows.join(first, ["a", "b"]).filter("place > first").select("place.*")


def _later_ranges(windows: DataFrame, width: int) -> DataFrame:
    """The merged ranges of all windows ``(place, a, b)`` but the first of each key."""
    later = _later(windows).distinct()
    order = Window.partitionBy("id", "digest").orderBy("at")
    apart = later.withColumn("new", (F.col("at") > F.lag("at", 1, -width - 1).over(order) + width).cast("int"))
    merged = apart.withColumn("range", F.sum("new").over(order)).groupBy("id", "digest", "range").agg(
        F.min("at").alias("from"), (F.max("at") + width - 1).alias("to"))
    lines = (F.col("to") - F.col("from") + 1).alias("lines")
    return merged.groupBy("id", "digest").agg(F.collect_list(F.struct("from", "to", lines)).alias("ranges"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from their text, and ``removed_lines``.

    Texts of fewer than three lines and missing texts stay as they are. A text may become
    empty. Rows equal in id and text are cut alike, and never against each other. An input
    column named ``removed_lines`` is replaced.
    """

    def without_lines(text: Column, ranges: Column) -> Column:
        stays = lambda line, at: ~F.exists(ranges, lambda r: (r["from"] <= at) & (at <= r["to"]))
        return F.array_join(F.filter(F.split(text, "\n"), stays), "\n")

    docs = without(docs, "removed_lines")
    return _cut(docs, repeated_ranges(docs, id_col, text_col), id_col, text_col, without_lines)


def drop_short_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from their text wherever these stand in their lines,
    and ``removed_lines``, the number of short lines cut.

    Every passage shared by ``(LINES + 1) * REACH`` words is found, whatever spaces and line
    breaks part its words; fewer than ``REACH`` words may stay at each end. What stays keeps
    its spaces and line breaks. Otherwise like ``drop_repeated_passages``.
    """

    def without_words(text: Column, ranges: Column) -> Column:
        # Words with the spaces after them; spaces before the first word are a piece of their own.
        pieces = F.split(text, f"(?<=[{SPACE}])(?=[^{SPACE}])")
        lead = text.rlike(f"^[{SPACE}]").cast("int")
        piece = lambda word: F.when(word == 0, 0).otherwise(word + lead)

        def kept(pieces: Column) -> Column:
            cuts = F.sort_array(ranges)
            starts = F.concat(F.array(F.lit(0)), F.transform(cuts, lambda r: piece(r["to"])))
            stops = F.concat(F.transform(cuts, lambda r: piece(r["from"])), F.array(F.size(pieces)))
            return F.array_join(F.flatten(F.zip_with(starts, stops, lambda a, b: F.slice(pieces, a + 1, b - a))), "")

        return F.transform(F.array(pieces), kept)[0]  # splits the text once

    docs = without(docs, "removed_lines")
    return _cut(docs, repeated_short_lines(docs, id_col, text_col), id_col, text_col, without_words)


def _cut(docs: DataFrame, ranges: DataFrame, id_col: str, text_col: str, without_lines) -> DataFrame:
    """``docs`` without the ``ranges`` of their text's lines, which ``without_lines`` cuts, and
    the number of lines cut."""
    p = private_prefix(docs)
    cut = ranges.select(F.xxhash64("id", "digest").alias(p + "key"), F.col("id").alias(p + "id"), F.col("digest").alias(p + "digest"),
                        F.col("ranges").alias(p + "ranges"))
    digest = F.xxhash64(text_or_empty(text_col))
    clean, hits = split_by_keys(docs, F.xxhash64(named(id_col), digest), cut, p + "key")
    same = named(id_col).eqNullSafe(F.col(p + "id")) & (digest == F.col(p + "digest"))
    joined = hits.join(cut, same, "left")
    text = F.when(F.col(p + "ranges").isNull(), named(text_col)).otherwise(without_lines(named(text_col), F.col(p + "ranges")))
    removed = F.aggregate(p + "ranges", F.lit(0), lambda n, r: n + r["lines"])
    rows = joined.select(
        *[text.alias(c) if c == text_col else named(c) for c in docs.columns],
        F.coalesce(removed, F.lit(0)).alias("removed_lines"))
    return clean.withColumn("removed_lines", F.lit(0)).unionByName(rows)


def passage_report(spark, data_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and how many short lines were cut."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_short_passages(docs.select("doc_id", "text")).select("doc_id", "removed_lines", "text")
