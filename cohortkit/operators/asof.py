"""As-of join: attach to each left row the right row nearest in time, per key.

Spark has no as-of join, so it is composed from a union, windows and an equi-join:

1. Left and right rows are unioned and partitioned by ``(key, time bucket)``. A running
   ``last(right_row, ignorenulls)`` over rows ordered by time finds the match inside the
   left row's own bucket.
2. For matches in earlier (or, forward, later) buckets, each bucket's edge right row is
   kept in a small summary (one row per key and bucket). A running ``last`` over the
   summary, partitioned by key only, carries the nearest edge row into every bucket that
   holds left rows. That window sees one row per bucket, not per measurement.
3. The carried row is joined back on ``(key, bucket)`` and used where step 1 found none.

Bucketing the time keeps a hot key (one patient with a large share of all rows) spread
over many tasks, and a join without a key (``by=()``) spread over buckets. No step emits
pairs of rows, and the summary grows with the number of buckets, not with the data.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import col, micros_between

_BACKWARD, _FORWARD, _NEAREST = "backward", "forward", "nearest"


def _sort(name: str, direction: str) -> Column:
    c = F.col(name)
    return c.asc_nulls_first() if direction == "asc" else c.desc_nulls_last()


def _flip(direction: str) -> str:
    return "desc" if direction == "asc" else "asc"


def _hot_key_widths(right: DataFrame, n_keys: int, bucket_days: int, rows_per_bucket: int) -> DataFrame:
    """Bucket widths (days) for keys with more than ``rows_per_bucket`` right rows.

    Computed inside the same plan (no separate job). At most rows / ``rows_per_bucket``
    keys can qualify, which bounds the broadcast table whatever the data size.
    """
    key_cols = [F.col(f"__k{i}") for i in range(n_keys)]
    counts = right.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > rows_per_bucket)
    width = F.greatest(F.lit(1), F.floor(F.lit(bucket_days * rows_per_bucket) / F.col("__n"))).cast("int")
    return counts.select(*key_cols, width.alias("__w"))


MOST_RANGES = 4096


def _time_ranges(rows: DataFrame, rows_per_range: int) -> DataFrame:
    """``rows`` with ``__b``, the number of the time range that holds ``__t``. Ranges are cut at
    approximate quantiles of all times, so each holds about ``rows_per_range`` rows (more
    beyond ``MOST_RANGES`` ranges, and where one time has more)."""
    micros = micros_between(F.lit("1970-01-01").cast("timestamp_ntz"), F.col("__t")).cast("double")
    n = rows.count()
    k = min(MOST_RANGES, math.ceil(n / rows_per_range))
    cuts = rows.select(micros.alias("__u")).approxQuantile("__u", [i / k for i in range(1, k)], 1 / (4 * k)) if k > 1 else []
    if not cuts:
        return rows.withColumn("__b", F.lit(0).cast("long"))
    ranges = Bucketizer(splits=[-math.inf, *sorted(set(cuts)), math.inf], inputCol="__u", outputCol="__range", handleInvalid="keep")
    return ranges.transform(rows.withColumn("__u", micros)).withColumn("__b", F.col("__range").cast("long")).drop("__u", "__range")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    by=(),
    direction: str = _NEAREST,
    prefer=(),
    prefer_forward=None,
    allow_exact_matches: bool = True,
    bucket_days: int = 30,
    suffixes: tuple[str, str] = ("_x", "_y"),
    rows_per_bucket: int | None = 4_000_000,
) -> DataFrame:
    """One output row per left row with the columns of its matching right row (NULL when
    there is none).

    ``left_time`` and ``right_time`` may be dates or zone-less timestamps; dates count as
    midnight. ``by`` names key columns present in both tables (a NULL key matches nothing).
    ``direction``: ``backward`` takes the latest right row at or before the left time,
    ``forward`` the earliest at or after it, ``nearest`` the closer of the two, the
    backward one at equal distance. ``allow_exact_matches=False`` makes both strict.
    ``prefer`` lists ``(column, "asc"|"desc")`` of the right table that rank right rows
    sharing a time; the first row in that order wins (``prefer_forward``, when given,
    ranks the forward candidates instead). Output columns: the left columns,
    then the right columns other than the keys; clashing names get ``suffixes``.
    A right row with a NULL time is ignored and a left row with a NULL time is unmatched.

    Time buckets are ``bucket_days`` wide. With ``rows_per_bucket``, keys holding more
    right rows than that get buckets narrowed in proportion (down to one day), so a key
    with a large share of all rows still spreads over many tasks; finding those keys is
    one grouped count in the same plan, and only the hot keys (at most
    rows / ``rows_per_bucket`` of them) are broadcast. Without keys, ``rows_per_bucket`` is
    the size of time ranges cut at quantiles, whatever their width, found by counting first.
    """
    if direction not in (_BACKWARD, _FORWARD, _NEAREST):
        raise ValueError(f"direction must be backward, forward or nearest, not {direction!r}")
    keys = [by] if isinstance(by, str) else list(by)
    prefer = [(p, "asc") if isinstance(p, str) else tuple(p) for p in prefer]
    prefer_f = prefer if prefer_forward is None else [
        (p, "asc") if isinstance(p, str) else tuple(p) for p in prefer_forward]
    for name, _ in prefer + prefer_f:
        if name not in right.columns:
            raise KeyError(f"tie-break column {name!r} is not in the right table")

    lcols = list(left.columns)
    rcols = [c for c in right.columns if c not in keys]
    clash = set(lcols) & set(rcols) - set(keys)
    lout = {c: c + suffixes[0] if c in clash else c for c in lcols}
    rout = {c: c + suffixes[1] if c in clash else c for c in rcols}

    day = F.unix_date(F.col("__t").cast("date"))
    key_cols = [F.col(f"__k{i}") for i in range(len(keys))]
    pref_names = list(dict.fromkeys(name for name, _ in prefer + prefer_f))
    pref_col = {name: f"__p{i}" for i, name in enumerate(pref_names)}

    right_struct = F.struct(*[col(c).alias(c) for c in rcols])
    usable = col(right_time).isNotNull()
    for k in keys:
        usable = usable & col(k).isNotNull()
    r = right.filter(usable).select(
        *[col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
        col(right_time).cast("timestamp_ntz").alias("__t"),
        F.lit(0).alias("__side"),
        right_struct.alias("__r"),
        *[col(name).alias(pref_col[name]) for name in pref_names],
    )
    left_struct = F.struct(*[col(c).alias(c) for c in lcols])
    lft = left.select(
        *[col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
        col(left_time).cast("timestamp_ntz").alias("__t"),
        F.lit(1).alias("__side"),
        left_struct.alias("__l"),
    )
    # Union by name: left rows carry no right struct and right rows no left struct.
    u = lft.unionByName(r, allowMissingColumns=True)
    if keys and rows_per_bucket:
        widths = _hot_key_widths(r, len(keys), bucket_days, rows_per_bucket)
        join_on = [f"__k{i}" for i in range(len(keys))]
        u = u.join(F.broadcast(widths), on=join_on, how="left")
        width = F.coalesce(F.col("__w"), F.lit(bucket_days))
        u = u.withColumn("__b", F.floor(day / width).cast("long")).drop("__w")
    elif rows_per_bucket:
        u = _time_ranges(u, rows_per_bucket)
    else:
        u = u.withColumn("__b", F.floor(day / F.lit(bucket_days)).cast("long"))

    part = [*key_cols, F.col("__b")]
    # Among equal times the right rows sort before the left row when exact matches are
    # allowed, so they count as "at or before"; the preferred right row sorts last.
    side_order = F.col("__side").asc() if allow_exact_matches else F.col("__side").desc()
    need_back = direction in (_BACKWARD, _NEAREST)
    need_fwd = direction in (_FORWARD, _NEAREST)
    running = Window.unboundedPreceding, Window.currentRow

    def ranking(time_dir: str):
        return prefer if time_dir == "asc" else prefer_f

    def within(time_dir: str):
        order = [_sort("__t", time_dir), side_order] + [_sort(pref_col[n], _flip(d)) for n, d in ranking(time_dir)]
        return Window.partitionBy(*part).orderBy(*order).rowsBetween(*running)

    def edge(time_dir: str):
        # The right row a bucket hands on: last in ``within`` order among its right rows.
        # Right rows sort first, so row 1 is that row whenever the bucket has one; keeping
        # the (key, bucket) partitioning lets the summary aggregate reuse this shuffle.
        order = [F.col("__side").asc(), _sort("__t", _flip(time_dir))] + [
            _sort(pref_col[n], d) for n, d in ranking(time_dir)]
        return Window.partitionBy(*part).orderBy(*order)

    cols = []
    if need_back:
        cols += [F.last("__r", ignorenulls=True).over(within("asc")).alias("__in_b"),
                 F.row_number().over(edge("asc")).alias("__e_b")]
    if need_fwd:
        cols += [F.last("__r", ignorenulls=True).over(within("desc")).alias("__in_f"),
                 F.row_number().over(edge("desc")).alias("__e_f")]
    w = u.select("*", *cols)

    lefts = w.filter(F.col("__side") == 1)
    # One summary row per (key, bucket): whether it holds left rows, and the right rows it
    # hands on to later (backward) or earlier (forward) buckets. ``w`` is already
    # partitioned by (key, bucket), so this aggregate adds no shuffle.
    def edge_of(tag: str) -> Column:
        flagged = F.when((F.col("__side") == 0) & (F.col(f"__e_{tag}") == 1), F.col("__r"))
        return F.first(flagged, ignorenulls=True).alias(f"__edge_{tag}")

    # Reading the left row (not just the side flag) keeps this branch's columns equal to
    # the left rows' branch, so both read one shared shuffle of the union.
    aggs = [F.max(F.col("__l").isNotNull().cast("int")).alias("__has_left")]
    if need_back:
        aggs.append(edge_of("b"))
    if need_fwd:
        aggs.append(edge_of("f"))
    summary = w.groupBy(*key_cols, "__b").agg(*aggs)
    # The frame stops one row before the current bucket, so a bucket never carries its
    # own edge; the summary has one row per bucket, not per measurement.
    before = Window.unboundedPreceding, -1
    carries = []
    if need_back:
        spec = Window.partitionBy(*key_cols).orderBy(_sort("__b", "asc")).rowsBetween(*before)
        carries.append(F.last("__edge_b", ignorenulls=True).over(spec).alias("__c_b"))
    if need_fwd:
        spec = Window.partitionBy(*key_cols).orderBy(_sort("__b", "desc")).rowsBetween(*before)
        carries.append(F.last("__edge_f", ignorenulls=True).over(spec).alias("__c_f"))
    carry = summary.select(*key_cols, "__b", "__has_left", *carries).filter(F.col("__has_left") == 1)
    join_keys = [f"__k{i}" for i in range(len(keys))] + ["__b"]
    # NULL-safe keys: nothing NULL can carry a match (NULL keys have no right rows and a
    # NULL time is unmatched below), and no NOT NULL filter is inferred into the summary
    # branch, which keeps it identical to the left rows' branch up to the shared shuffle.
    carried = [c for c in ("__c_b", "__c_f") if c in carry.columns]
    carry = carry.select(*[F.col(k).alias(f"__c{k}") for k in join_keys], *carried)
    cond = [F.col(k).eqNullSafe(F.col(f"__c{k}")) for k in join_keys]
    out = lefts.join(carry, on=cond, how="left")

    no_time = F.col("__t").isNull()
    if need_back:
        back = F.when(~no_time, F.coalesce(F.col("__in_b"), F.col("__c_b")))
    if need_fwd:
        fwd = F.when(~no_time, F.coalesce(F.col("__in_f"), F.col("__c_f")))
    if direction == _BACKWARD:
        match = back
    elif direction == _FORWARD:
        match = fwd
    else:
        rt_b = back.getField(right_time).cast("timestamp_ntz")
        rt_f = fwd.getField(right_time).cast("timestamp_ntz")
        d_b = F.abs(micros_between(rt_b, F.col("__t")))
        d_f = F.abs(micros_between(F.col("__t"), rt_f))
        match = F.when(back.isNull(), fwd).when(fwd.isNull(), back).when(d_f < d_b, fwd).otherwise(back)
    out = out.select(F.col("__l"), match.alias("__m"))
    return out.select(
        *[F.col("__l").getField(c).alias(lout[c]) for c in lcols],
        *[F.col("__m").getField(c).alias(rout[c]) for c in rcols],
    )
