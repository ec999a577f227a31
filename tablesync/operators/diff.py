"""Compare a conformed snapshot ``S`` with the stored table ``T`` by business key.

Change detection never materialises all (source row, stored row) pairs of a
key.  For the cost-sum test a key is unchanged exactly when every source sum
is close to every stored sum.  Because ``s - t`` rounds monotonically in
``s``, that holds exactly when the smallest and the largest source sums are
both close to each stored sum.  So the source side is reduced to one
``(key, min, max)`` row per key (partial aggregation before the shuffle) and
joined with the distinct stored values of each key, which are reduced before
their shuffle too, so many copies of one key do not meet in one task.

Exact-equality comparisons reduce further: some pair of a key differs in a
column exactly when the union of both sides' values of that key holds two
distinct values, i.e. ``min != max`` over the union, which is one
aggregation with no join at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.keys import cost_sum, is_close, key_string, ranges_close
from tablesync.spec import COMPARED_COLUMNS, KEY, SyncSpec

_SIDE = "_side"


def distinct_keys(df: DataFrame, key: tuple[str, ...] = KEY) -> DataFrame:
    """Each key once (keys are de-duplicated, rows never are)."""
    return df.select(*key).distinct()


def key_counts(df: DataFrame, key: tuple[str, ...] = KEY, name: str = "n_rows") -> DataFrame:
    """Each key once with the number of rows carrying it."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias(name))


def new_keys(src: DataFrame, tgt: DataFrame, key: tuple[str, ...] = KEY) -> DataFrame:
    """Distinct source keys that the stored table does not hold."""
    return distinct_keys(src, key).join(tgt.select(*key), list(key), "left_anti")


def new_rows(src: DataFrame, tgt: DataFrame, key: tuple[str, ...] = KEY) -> DataFrame:
    """Every source row, all copies, whose key occurs nowhere in the stored table."""
    return src.join(tgt.select(*key), list(key), "left_anti").select(*src.columns)


def _measure_ranges(src: DataFrame, spec: SyncSpec) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Per key: min and max of each tolerance-compared source measure."""
    measures: list[tuple[str, Column]] = []
    if spec.compare:
        measures.append(("_cost", cost_sum("", spec.compare)))
    for c in spec.tolerant:
        measures.append((f"_m_{c}", F.col(c).cast("double")))
    aggs = []
    names = []
    for name, expr in measures:
        aggs += [F.min(expr).alias(f"{name}_min"), F.max(expr).alias(f"{name}_max")]
        names.append((name, expr))
    return src.groupBy(*spec.key).agg(*aggs), [(n, n) for n, _ in measures]


def _target_measures(tgt: DataFrame, spec: SyncSpec) -> DataFrame:
    cols = [F.col(k) for k in spec.key]
    if spec.compare:
        cols.append(cost_sum("", spec.compare).alias("_cost"))
    for c in spec.tolerant:
        cols.append(F.col(c).cast("double").alias(f"_m_{c}"))
    return tgt.select(*cols)


def tolerance_changed_keys(src: DataFrame, tgt: DataFrame, spec: SyncSpec = SyncSpec()) -> DataFrame:
    """Keys on both sides where some measure pair is not close, with one flag per measure."""
    ranges, measures = _measure_ranges(src, spec)
    stored = _target_measures(tgt, spec).groupBy(*spec.key).agg(
        *[f(name).alias(f"{name}_{end}") for name, _ in measures for f, end in ((F.min, "low"), (F.max, "high"))])
    flags = [(~ranges_close(name, spec.atol, spec.rtol)).cast("int").alias(f"{name}_bad") for name, _ in measures]
    return stored.join(ranges, list(spec.key)).select(*spec.key, *flags)


def exact_diff_flags(src: DataFrame, tgt: DataFrame, columns: tuple[str, ...], key: tuple[str, ...] = KEY) -> DataFrame:
    """Keys held by both sides with, per column, whether some pair differs exactly.

    One aggregation over the union of both sides: a column differs for some
    pair of a key iff the key's values of that column on both sides are not
    all equal.  Returns ``key`` columns plus ``<column>_diff`` booleans.
    """
    s = src.select(*key, *columns, F.lit(0).alias(_SIDE))
    t = tgt.select(*key, *columns, F.lit(1).alias(_SIDE))
    aggs = [F.min(_SIDE).alias("_min_side"), F.max(_SIDE).alias("_max_side")]
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
    agg = s.unionByName(t).groupBy(*key).agg(*aggs)
    both = agg.filter((F.col("_min_side") == 0) & (F.col("_max_side") == 1))
    return both.select(*key, *[(F.col(f"{c}__lo") != F.col(f"{c}__hi")).alias(f"{c}_diff") for c in columns])


def upsert_ledger(src: DataFrame, tgt: DataFrame, spec: SyncSpec = SyncSpec(), few_keys: bool = False) -> DataFrame:
    """One row per source key: source rows, stored rows and their months (NULL when new), and the changed flag.

    Built from per-key aggregates only: each side is reduced to (key, count, smallest and largest compared
    measures) and shuffled once, by key.  With ``few_keys`` the source's keys are known to fit a broadcast,
    and only stored rows of these keys are aggregated.
    """
    k = list(spec.key)
    measures = []
    if spec.compare:
        measures.append(("_cost", cost_sum("", spec.compare)))
    for c in spec.tolerant:
        measures.append((f"_m_{c}", F.col(c).cast("double")))
    # Columns compared exactly are equal in all rows of a key if both hashes of them are.
    hashes = [("_h1", F.xxhash64(*spec.exact)), ("_h2", F.xxhash64(F.lit(1), *spec.exact))] if spec.exact else []
    s_aggs = [F.count(F.lit(1)).alias("s_rows")]
    for name, expr in measures + hashes:
        s_aggs += [F.min(expr).alias(f"{name}_min"), F.max(expr).alias(f"{name}_max")]
    # Both sides are reduced to one row per key before they are shuffled, so a key with many copies stays small.
    matched = tgt.join(F.broadcast(src.select(*k).distinct()), k, "left_semi") if few_keys else tgt
    t_aggs = [F.count(F.lit(1)).alias("t_rows"), F.collect_set("sale_month").alias("t_months")]
    for name, expr in measures + hashes:
        t_aggs += [F.min(expr).alias(f"{name}_low"), F.max(expr).alias(f"{name}_high")]
    ledger = src.groupBy(*k).agg(*s_aggs).join(matched.groupBy(*k).agg(*t_aggs), k, "left")
    bad = reduce(lambda a, b: a | b, [~ranges_close(name, spec.atol, spec.rtol) for name, _ in measures]
                 + [F.least(f"{h}_min", f"{h}_low") != F.greatest(f"{h}_max", f"{h}_high") for h, _ in hashes], F.lit(False))
    ledger = ledger.select(*k, "s_rows", "t_rows", "t_months", bad.alias("_bad"))
    changed = F.col("t_rows").isNotNull() & F.coalesce("_bad", F.lit(False))
    return ledger.select(*k, F.col("s_rows").cast("bigint").alias("s_rows"),
                         F.col("t_rows").cast("bigint").alias("t_rows"), "t_months", changed.alias("changed"))


def changed_keys(src: DataFrame, tgt: DataFrame, spec: SyncSpec = SyncSpec()) -> DataFrame:
    """Distinct keys held by both sides that the spec's change test flags."""
    parts = []
    if spec.compare or spec.tolerant:
        tol = tolerance_changed_keys(src, tgt, spec)
        bad_cols = [c for c in tol.columns if c.endswith("_bad")]
        cond = F.greatest(*[F.col(c) for c in bad_cols]) if len(bad_cols) > 1 else F.col(bad_cols[0])
        parts.append(tol.filter(cond == 1).select(*spec.key))
    if spec.exact:
        ex = exact_diff_flags(src, tgt, spec.exact, spec.key)
        cond = None
        for c in spec.exact:
            cond = F.col(f"{c}_diff") if cond is None else cond | F.col(f"{c}_diff")
        parts.append(ex.filter(cond).select(*spec.key))
    if not parts:
        raise ValueError("the spec compares no column")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct() if len(parts) > 1 else out


def changed_keys_by_column(src: DataFrame, tgt: DataFrame, spec: SyncSpec) -> DataFrame:
    """For an all-column spec: each changed key with the columns that flagged it."""
    flags = []
    frames = []
    if spec.compare or spec.tolerant:
        tol = tolerance_changed_keys(src, tgt, spec)
        sel = [F.col(k) for k in spec.key]
        if spec.compare:
            sel.append((F.col("_cost_bad") == 1).alias("cost_sum_diff"))
            flags.append("cost_sum")
        for c in spec.tolerant:
            sel.append((F.col(f"_m_{c}_bad") == 1).alias(f"{c}_diff"))
            flags.append(c)
        frames.append(tol.select(*sel))
    if spec.exact:
        frames.append(exact_diff_flags(src, tgt, spec.exact, spec.key))
        flags += list(spec.exact)
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, list(spec.key), "full")
    arr = F.filter(
        F.array(*[F.when(F.coalesce(F.col(f"{c}_diff"), F.lit(False)), F.lit(c)) for c in flags]),
        lambda x: x.isNotNull(),
    )
    return out.select(*spec.key, arr.alias("changed_columns")).filter(F.size("changed_columns") > 0)


def matched_cost_pairs(src: DataFrame, tgt: DataFrame, spec: SyncSpec = SyncSpec()) -> DataFrame:
    """Every (source row, stored row) pair of a key with both cost sums.

    This is the pair-level audit view: its size is the product of copies per
    key by definition.  Change detection itself does not use it.
    """
    s = src.select(*spec.key, cost_sum("", spec.compare).alias("source_cost"))
    t = tgt.select(*spec.key, cost_sum("", spec.compare).alias("target_cost"))
    return s.join(t, list(spec.key), "inner").select(
        *spec.key, "source_cost", "target_cost",
        is_close(F.col("source_cost"), F.col("target_cost"), spec.atol, spec.rtol).alias("is_close"),
    )


def changed_sample(src: DataFrame, tgt: DataFrame, spec: SyncSpec = SyncSpec(), n: int = 3) -> DataFrame:
    """The first ``n`` not-close pairs in key and cost order, for the run log."""
    # The first n pairs lie within the first n changed keys; only those are paired.
    first = F.broadcast(changed_keys(src, tgt, spec).orderBy(*spec.key).limit(n))
    pairs = matched_cost_pairs(src.join(first, list(spec.key), "left_semi"), tgt.join(first, list(spec.key), "left_semi"),
                               spec).filter(~F.col("is_close"))
    top = pairs.orderBy(*spec.key, "source_cost", "target_cost").limit(n)
    return top.select(key_string(*spec.key).alias("key"), "source_cost", "target_cost")


def stale_keys(src: DataFrame, tgt: DataFrame, spec: SyncSpec = SyncSpec(), columns: tuple[str, ...] = COMPARED_COLUMNS) -> DataFrame:
    """Keys on both sides, not changed under ``spec``, where some column differs exactly."""
    flags = exact_diff_flags(src, tgt, columns, spec.key)
    names = F.filter(
        F.array(*[F.when(F.col(f"{c}_diff"), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
    )
    differing = flags.select(*spec.key, names.alias("differing_columns")).filter(F.size("differing_columns") > 0)
    return differing.join(changed_keys(src, tgt, spec), list(spec.key), "left_anti")


def column_diff_counts(src: DataFrame, tgt: DataFrame, columns: tuple[str, ...] = COMPARED_COLUMNS, key: tuple[str, ...] = KEY) -> DataFrame:
    """Per column: distinct keys on both sides where some pair differs exactly."""
    flags = exact_diff_flags(src, tgt, columns, key)
    counts = flags.agg(*[F.count_if(F.col(f"{c}_diff")).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, keys_differing)")
