"""Reconciliation and data-quality reports over the source, the stored table
and the arriving extracts.

All reports aggregate with partial (map-side) aggregation before any shuffle,
and compare keys through per-key aggregates rather than row pairs, so a hot
shop account or a heavily repeated key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.conform import month_bucket
from tablesync.operators import diff as D
from tablesync.operators.enrich import conformed_snapshot as enrich_conform
from tablesync.operators.enrich import enrich
from tablesync.plans.diffs import CLOSE_SQL, K, KEY_MATCH, key_ledger
from tablesync.plans.snapshot import CONFORMED_INNER_SQL, CONFORMED_SNAPSHOT_SQL, load_snapshot
from tablesync.sources import tables
from tablesync.spec import ACCOUNT_COLUMNS, COMPARED_COLUMNS, KEY, LINE_COLUMNS, STORED_COLUMNS, SyncSpec

_CHANGED_CTE = f"""
p AS (SELECT s.account_id, s.document_id, s.line_id, s.cost_price + s.cost_total AS s_cost,
             t.cost_price + t.cost_total AS t_cost
      FROM s JOIN shop_target t ON {KEY_MATCH}),
ch AS (SELECT DISTINCT {K} FROM p WHERE NOT {CLOSE_SQL})"""


def _inputs(spark: SparkSession, dataset_dir: str, how: str = "left"):
    return load_snapshot(spark, dataset_dir, how), tables.read_target(spark, dataset_dir)


def _full_on(left: DataFrame, right: DataFrame, on: list[str], zero: dict) -> DataFrame:
    joined = left.join(right, on, "full")
    return joined.select(*on, *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in zero.items()])


# -- month_reconciliation ------------------------------------------------------

MONTH_RECONCILIATION_SQL = f"""
WITH s AS ({CONFORMED_SNAPSHOT_SQL}),
sm AS (SELECT CAST(year(sold_at) * 100 + month(sold_at) AS INTEGER) AS sale_month, count(*) AS n,
              sum(price_total) AS p, sum(cost_total) AS c FROM s GROUP BY 1),
tm AS (SELECT sale_month, count(*) AS n, sum(price_total) AS p, sum(cost_total) AS c FROM shop_target GROUP BY 1)
SELECT coalesce(sm.sale_month, tm.sale_month) AS sale_month,
       coalesce(sm.n, 0) AS source_rows, coalesce(tm.n, 0) AS target_rows,
       coalesce(sm.p, 0.0) AS source_price_total, coalesce(tm.p, 0.0) AS target_price_total,
       coalesce(sm.c, 0.0) AS source_cost_total, coalesce(tm.c, 0.0) AS target_cost_total,
       coalesce(sm.n, 0) - coalesce(tm.n, 0) AS row_diff
FROM sm FULL JOIN tm ON sm.sale_month = tm.sale_month
"""


def month_reconciliation(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Per month: rows and price and cost totals of the conformed source and the stored table."""
    s, t = _inputs(spark, dataset_dir)
    sm = s.groupBy(month_bucket(F.col("sold_at")).alias("sale_month")).agg(
        F.count(F.lit(1)).alias("source_rows"), F.sum("price_total").alias("source_price_total"),
        F.sum("cost_total").alias("source_cost_total"))
    tm = t.groupBy("sale_month").agg(
        F.count(F.lit(1)).alias("target_rows"), F.sum("price_total").alias("target_price_total"),
        F.sum("cost_total").alias("target_cost_total"))
    out = _full_on(sm, tm, ["sale_month"], {
        "source_rows": 0, "target_rows": 0, "source_price_total": 0.0, "target_price_total": 0.0,
        "source_cost_total": 0.0, "target_cost_total": 0.0})
    return out.select(
        "sale_month", F.col("source_rows").cast("bigint").alias("source_rows"),
        F.col("target_rows").cast("bigint").alias("target_rows"), "source_price_total", "target_price_total",
        "source_cost_total", "target_cost_total",
        (F.col("source_rows") - F.col("target_rows")).cast("bigint").alias("row_diff"))


# -- orphan_account_lines --------------------------------------------------------

ORPHAN_ACCOUNT_LINES_SQL = """
WITH o AS (SELECT * FROM shop_lines l
           WHERE NOT EXISTS (SELECT 1 FROM shop_accounts a WHERE a.account_id = l.account_id))
SELECT account_id, count(*) AS n_lines, count(DISTINCT document_id) AS n_documents,
       coalesce(sum(CAST(price_total AS DOUBLE)), 0.0) AS price_total,
       coalesce(account_id IS NOT NULL AND EXISTS (
           SELECT 1 FROM shop_accounts a
           WHERE lower(regexp_replace(a.account_id, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(o.account_id, '^\\s+|\\s+$', '', 'g'))),
           false) AS near_match
FROM o GROUP BY account_id
"""


def _strip(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def orphan_account_lines(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Source lines whose account is unknown, by the account id they name."""
    lines = tables.read_lines(spark, dataset_dir)
    accounts = tables.read_accounts(spark, dataset_dir).select("account_id")
    orphans = lines.join(accounts, lines["account_id"] == accounts["account_id"], "left_anti")
    grouped = orphans.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("document_id").alias("n_documents"),
        F.coalesce(F.sum(F.col("price_total").cast("double")), F.lit(0.0)).alias("price_total"),
        _strip(F.first("account_id")).alias("_norm"),
    )
    near = accounts.select(_strip(F.col("account_id")).alias("_norm")).distinct().withColumn("_hit", F.lit(True))
    out = grouped.join(near, "_norm", "left")
    return out.select("account_id", "n_lines", "n_documents", "price_total",
                      (F.col("account_id").isNotNull() & F.coalesce(F.col("_hit"), F.lit(False))).alias("near_match"))


# -- duplicate_key_report ------------------------------------------------------

DUPLICATE_KEY_REPORT_SQL = """
WITH l AS (SELECT *, coalesce(account_id, '') AS k_a, coalesce(document_id, 0) AS k_d, coalesce(line_id, 0) AS k_l,
                  coalesce(cost_price, 0) + coalesce(cost_total, 0) AS cs FROM shop_lines),
v AS (SELECT k_a, k_d, k_l, count(*) AS n FROM l GROUP BY ALL HAVING count(*) >= 2),
ver AS (SELECT k_a, k_d, k_l, count(*) AS nv FROM (SELECT DISTINCT k_a, k_d, k_l, line_id, sold_at, doc_number, document_id,
           account_id, item_code, item_title, quantity, price, cost_price, price_total, cost_total, document_url,
           client_id, employee_id, updated_at FROM l) GROUP BY ALL),
cv AS (SELECT k_a, k_d, k_l, count(DISTINCT cs) AS nc FROM l GROUP BY ALL)
SELECT v.k_a AS account_id, v.k_d AS document_id, v.k_l AS line_id, v.n AS n_rows, ver.nv AS n_versions, cv.nc AS n_cost_values
FROM v JOIN ver USING (k_a, k_d, k_l) JOIN cv USING (k_a, k_d, k_l)
"""


def duplicate_key_report(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Keys carried by two or more source rows: rows, distinct versions, distinct cost sums."""
    lines = tables.read_lines(spark, dataset_dir)
    keyed = lines.select(
        F.coalesce("account_id", F.lit("")).alias("k_a"), F.coalesce("document_id", F.lit(0)).cast("bigint").alias("k_d"),
        F.coalesce("line_id", F.lit(0)).cast("bigint").alias("k_l"), *LINE_COLUMNS)
    versions = keyed.groupBy("k_a", "k_d", "k_l", *LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    cost = F.coalesce(F.col("cost_price"), F.lit(0)) + F.coalesce(F.col("cost_total"), F.lit(0))
    out = versions.groupBy("k_a", "k_d", "k_l").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"), F.countDistinct(cost).alias("n_cost_values"))
    return out.filter(F.col("n_rows") >= 2).select(
        F.col("k_a").alias("account_id"), F.col("k_d").alias("document_id"), F.col("k_l").alias("line_id"),
        F.col("n_rows").cast("bigint").alias("n_rows"), "n_versions", "n_cost_values")


# -- target_duplicate_keys -------------------------------------------------------

TARGET_DUPLICATE_KEYS_SQL = f"""
SELECT {K}, count(*) AS n_rows, count(DISTINCT sale_month) AS n_months,
       min(created_at) AS first_loaded, max(created_at) AS last_loaded
FROM shop_target GROUP BY ALL HAVING count(*) >= 2
"""


def target_duplicate_keys(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Keys stored more than once, with their months and load times."""
    t = tables.read_target(spark, dataset_dir)
    out = t.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("sale_month").alias("n_months"),
        F.min("created_at").alias("first_loaded"), F.max("created_at").alias("last_loaded"))
    return out.filter(F.col("n_rows") >= 2)


# -- stale_rows and column_diff_counts -------------------------------------------------

def _differs(c: str) -> str:
    return f"s.{c} <> t.{c}"


STALE_ROWS_SQL = f"""
WITH s AS ({CONFORMED_SNAPSHOT_SQL}), {_CHANGED_CTE},
d AS (SELECT s.account_id, s.document_id, s.line_id,
             {", ".join(f"bool_or({_differs(c)}) AS d_{c}" for c in COMPARED_COLUMNS)}
      FROM s JOIN shop_target t ON {KEY_MATCH} GROUP BY ALL)
SELECT {K}, list_filter([{", ".join(f"CASE WHEN d_{c} THEN '{c}' END" for c in COMPARED_COLUMNS)}], lambda x: x IS NOT NULL) AS differing_columns
FROM d
WHERE ({" OR ".join(f"d_{c}" for c in COMPARED_COLUMNS)})
  AND NOT EXISTS (SELECT 1 FROM ch WHERE ch.account_id = d.account_id AND ch.document_id = d.document_id AND ch.line_id = d.line_id)
"""

COLUMN_DIFF_COUNTS_SQL = f"""
WITH s AS ({CONFORMED_SNAPSHOT_SQL}),
d AS (SELECT s.account_id, s.document_id, s.line_id,
             {", ".join(f"bool_or({_differs(c)}) AS d_{c}" for c in COMPARED_COLUMNS)}
      FROM s JOIN shop_target t ON {KEY_MATCH} GROUP BY ALL)
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE d_{c}) AS keys_differing FROM d" for c in COMPARED_COLUMNS)}
"""


def stale_rows(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Keys the cost-only upsert leaves alone although some stored column differs."""
    s, t = _inputs(spark, dataset_dir)
    return D.stale_keys(s, t, SyncSpec(), COMPARED_COLUMNS)


def column_diff_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Per compared column: matched keys where some source and stored row differ."""
    s, t = _inputs(spark, dataset_dir)
    return D.column_diff_counts(s, t, COMPARED_COLUMNS)


# -- source_deleted_keys ----------------------------------------------------------

SOURCE_DELETED_KEYS_SQL = f"""
WITH s AS ({CONFORMED_SNAPSHOT_SQL})
SELECT {K}, count(*) AS n_rows, sum(price_total) AS price_total
FROM shop_target t WHERE NOT EXISTS (SELECT 1 FROM s WHERE {KEY_MATCH})
GROUP BY ALL
"""


def source_deleted_keys(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Stored keys that no longer exist in the conformed source."""
    s, t = _inputs(spark, dataset_dir)
    per_key = t.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_rows"), F.sum("price_total").alias("price_total"))
    return per_key.join(D.distinct_keys(s), list(KEY), "left_anti").select(*KEY, "n_rows", "price_total")


# -- moved_month_keys ---------------------------------------------------------------

MOVED_MONTH_KEYS_SQL = f"""
WITH s AS ({CONFORMED_SNAPSHOT_SQL}), {_CHANGED_CTE},
sm AS (SELECT DISTINCT {K}, CAST(year(sold_at) * 100 + month(sold_at) AS INTEGER) AS m FROM s),
tm AS (SELECT DISTINCT {K}, sale_month AS m FROM shop_target)
SELECT sm.account_id, sm.document_id, sm.line_id, sm.m AS source_month, tm.m AS target_month,
       EXISTS (SELECT 1 FROM ch WHERE ch.account_id = sm.account_id AND ch.document_id = sm.document_id AND ch.line_id = sm.line_id) AS is_changed
FROM sm JOIN tm USING ({K}) WHERE sm.m <> tm.m
"""


def moved_month_keys(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Matched keys whose sale month differs between source and stored rows."""
    s, t = _inputs(spark, dataset_dir)
    k = list(KEY)
    sm = s.select(*k, month_bucket(F.col("sold_at")).alias("source_month")).distinct()
    tm = t.select(*k, F.col("sale_month").alias("target_month")).distinct()
    moved = sm.join(tm, k, "inner").filter(F.col("source_month") != F.col("target_month"))
    ch = D.changed_keys(s, t).withColumn("is_changed", F.lit(True))
    return moved.join(ch, k, "left").select(
        *k, "source_month", "target_month", F.coalesce("is_changed", F.lit(False)).alias("is_changed"))


# -- touched_months --------------------------------------------------------------------

TOUCHED_MONTHS_SQL = f"""
WITH s AS ({CONFORMED_SNAPSHOT_SQL}), {_CHANGED_CTE},
kept AS (SELECT * FROM shop_target t WHERE NOT EXISTS (SELECT 1 FROM ch s WHERE {KEY_MATCH})),
ins AS (SELECT CAST(year(sold_at) * 100 + month(sold_at) AS INTEGER) AS m, count(*) AS n
        FROM s WHERE NOT EXISTS (SELECT 1 FROM kept t WHERE {KEY_MATCH}) GROUP BY 1),
del AS (SELECT sale_month AS m, count(*) AS n FROM shop_target t
        WHERE EXISTS (SELECT 1 FROM ch s WHERE {KEY_MATCH}) GROUP BY 1),
bef AS (SELECT sale_month AS m, count(*) AS n FROM shop_target GROUP BY 1),
mm AS (SELECT m FROM ins UNION SELECT m FROM del)
SELECT mm.m AS sale_month, coalesce(del.n, 0) AS deleted_rows, coalesce(ins.n, 0) AS inserted_rows,
       coalesce(bef.n, 0) AS rows_before,
       coalesce(bef.n, 0) - coalesce(del.n, 0) + coalesce(ins.n, 0) AS rows_after,
       coalesce(bef.n, 0) - coalesce(del.n, 0) + coalesce(ins.n, 0) = 0 AS emptied
FROM mm LEFT JOIN del USING (m) LEFT JOIN ins USING (m) LEFT JOIN bef USING (m)
"""


def touched_months_frame(src: DataFrame, tgt: DataFrame, spec: SyncSpec = SyncSpec()) -> DataFrame:
    k = list(spec.key)
    changed = D.changed_keys(src, tgt, spec)
    kept_keys = D.distinct_keys(tgt, spec.key).join(changed, k, "left_anti")
    ins = src.join(kept_keys, k, "left_anti").groupBy(month_bucket(F.col("sold_at")).alias("sale_month")) \
        .agg(F.count(F.lit(1)).alias("inserted_rows"))
    dele = tgt.select(*k, "sale_month").join(changed, k, "left_semi").groupBy("sale_month") \
        .agg(F.count(F.lit(1)).alias("deleted_rows"))
    before = tgt.groupBy("sale_month").agg(F.count(F.lit(1)).alias("rows_before"))
    moved = _full_on(dele, ins, ["sale_month"], {"deleted_rows": 0, "inserted_rows": 0})
    out = moved.join(before, ["sale_month"], "left").fillna(0, ["rows_before"])
    after = F.col("rows_before") - F.col("deleted_rows") + F.col("inserted_rows")
    return out.select("sale_month", F.col("deleted_rows").cast("bigint").alias("deleted_rows"),
                      F.col("inserted_rows").cast("bigint").alias("inserted_rows"),
                      F.col("rows_before").cast("bigint").alias("rows_before"),
                      after.cast("bigint").alias("rows_after"), (after == 0).alias("emptied"))


def touched_months(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Months the daily upsert rewrites, with rows removed and added and whether they empty."""
    s, t = _inputs(spark, dataset_dir)
    return touched_months_frame(s, t)


# -- null_key_lines -------------------------------------------------------------------------

NULL_KEY_LINES_SQL = f"""
WITH l AS (SELECT account_id IS NULL AS a_n, document_id IS NULL AS d_n, line_id IS NULL AS l_n,
                  coalesce(account_id, '') AS account_id, coalesce(document_id, 0) AS document_id,
                  coalesce(line_id, 0) AS line_id FROM shop_lines
           WHERE account_id IS NULL OR document_id IS NULL OR line_id IS NULL)
SELECT a_n AS account_null, d_n AS document_null, l_n AS line_null, count(*) AS n_lines,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM shop_target t WHERE t.account_id = l.account_id
                        AND t.document_id = l.document_id AND t.line_id = l.line_id)) AS n_in_target
FROM l GROUP BY ALL
"""


def null_key_lines(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Source lines with a missing key part, by the missing parts, and how many are stored."""
    lines = tables.read_lines(spark, dataset_dir)
    t = tables.read_target(spark, dataset_dir).select(*KEY).distinct().withColumn("_stored", F.lit(1))
    nulls = lines.filter(F.col("account_id").isNull() | F.col("document_id").isNull() | F.col("line_id").isNull())
    keyed = nulls.select(
        F.col("account_id").isNull().alias("account_null"), F.col("document_id").isNull().alias("document_null"),
        F.col("line_id").isNull().alias("line_null"), F.coalesce("account_id", F.lit("")).alias("account_id"),
        F.coalesce("document_id", F.lit(0)).cast("bigint").alias("document_id"),
        F.coalesce("line_id", F.lit(0)).cast("bigint").alias("line_id"))
    matched = keyed.join(t, list(KEY), "left")
    return matched.groupBy("account_null", "document_null", "line_null").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count("_stored").alias("n_in_target"))


# -- account_sync_summary --------------------------------------------------------------

ACCOUNT_SYNC_SUMMARY_SQL = f"""
WITH s AS ({CONFORMED_SNAPSHOT_SQL}), {_CHANGED_CTE},
sk AS (SELECT {K}, count(*) AS n FROM s GROUP BY ALL),
tk AS (SELECT {K}, count(*) AS n FROM shop_target GROUP BY ALL),
led AS (SELECT coalesce(sk.account_id, tk.account_id) AS account_id, coalesce(sk.document_id, tk.document_id) AS document_id,
               coalesce(sk.line_id, tk.line_id) AS line_id, coalesce(sk.n, 0) AS s_n, coalesce(tk.n, 0) AS t_n
        FROM sk FULL JOIN tk USING ({K}))
SELECT account_id, sum(s_n)::BIGINT AS source_rows, sum(t_n)::BIGINT AS target_rows,
       count(*) FILTER (WHERE s_n > 0 AND t_n = 0) AS new_keys,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ch WHERE ch.account_id = led.account_id AND ch.document_id = led.document_id AND ch.line_id = led.line_id)) AS changed_keys,
       count(*) FILTER (WHERE t_n > 0 AND s_n = 0) AS target_only_keys
FROM led GROUP BY account_id
"""


def account_sync_summary(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Per shop account: source and stored rows; new, changed and stored-only keys."""
    s, t = _inputs(spark, dataset_dir)
    led = key_ledger(s, t)
    s_in, t_in = F.col("s_rows") > 0, F.col("t_rows") > 0
    return led.groupBy("account_id").agg(
        F.sum("s_rows").cast("bigint").alias("source_rows"), F.sum("t_rows").cast("bigint").alias("target_rows"),
        F.count_if(s_in & ~t_in).alias("new_keys"), F.count_if(F.col("changed")).alias("changed_keys"),
        F.count_if(t_in & ~s_in).alias("target_only_keys"))


# -- dimension_duplicates -----------------------------------------------------------------

DIMENSION_DUPLICATES_SQL = """
WITH d AS (SELECT account_id, count(*) AS n FROM shop_accounts GROUP BY 1 HAVING count(*) >= 2),
v AS (SELECT account_id, count(*) AS nv FROM (SELECT DISTINCT account_id, account_name, is_main, status FROM shop_accounts) GROUP BY 1),
l AS (SELECT account_id, count(*) AS nl FROM shop_lines GROUP BY 1)
SELECT d.account_id, d.n AS n_rows, v.nv AS n_versions, coalesce(l.nl, 0) AS n_lines
FROM d JOIN v USING (account_id) LEFT JOIN l USING (account_id)
"""


def dimension_duplicates(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Account ids listed more than once, and how many source lines the repeats multiply."""
    acc = tables.read_accounts(spark, dataset_dir)
    versions = acc.groupBy(*ACCOUNT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    dup = versions.groupBy("account_id").agg(F.sum("n").cast("bigint").alias("n_rows"),
                                             F.count(F.lit(1)).alias("n_versions")).filter(F.col("n_rows") >= 2)
    lines = tables.read_lines(spark, dataset_dir).groupBy("account_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return dup.join(lines, "account_id", "left").select(
        "account_id", "n_rows", "n_versions", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"))


# -- conform_defaults_report ---------------------------------------------------------------

DEFAULTED_COLUMNS = tuple(c for c in STORED_COLUMNS if c != "sold_at")

CONFORM_DEFAULTS_REPORT_SQL = f"""
WITH e AS (SELECT l.*, a.account_name, a.is_main, a.status
           FROM shop_lines l LEFT JOIN shop_accounts a ON l.account_id = a.account_id)
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_defaulted FROM e" for c in DEFAULTED_COLUMNS)}
"""


def conform_defaults_report(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Per stored column: conformed values filled with a default because the value was missing."""
    e = enrich(tables.read_lines(spark, dataset_dir), tables.read_accounts(spark, dataset_dir), "left")
    counts = e.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in DEFAULTED_COLUMNS])
    stack = ", ".join(f"'{c}', `{c}`" for c in DEFAULTED_COLUMNS)
    return counts.selectExpr(f"stack({len(DEFAULTED_COLUMNS)}, {stack}) AS (column_name, n_defaulted)")


# -- full_refresh_impact ---------------------------------------------------------------------

FULL_REFRESH_IMPACT_SQL = f"""
WITH f AS (SELECT *, CAST(year(sold_at) * 100 + month(sold_at) AS INTEGER) AS m FROM ({CONFORMED_INNER_SQL})),
t AS (SELECT *, sale_month AS m FROM shop_target),
now_ AS (SELECT m, count(*) AS n FROM t GROUP BY 1),
aft AS (SELECT m, count(*) AS n FROM f GROUP BY 1),
rem AS (SELECT m, count(*) AS n FROM (SELECT DISTINCT {K}, m FROM t) x
        WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.account_id = x.account_id AND f.document_id = x.document_id AND f.line_id = x.line_id) GROUP BY 1),
add_ AS (SELECT m, count(*) AS n FROM (SELECT DISTINCT {K}, m FROM f) x
        WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.account_id = x.account_id AND t.document_id = x.document_id AND t.line_id = x.line_id) GROUP BY 1),
mm AS (SELECT m FROM now_ UNION SELECT m FROM aft)
SELECT mm.m AS sale_month, coalesce(now_.n, 0) AS rows_now, coalesce(aft.n, 0) AS rows_after,
       coalesce(rem.n, 0) AS keys_removed, coalesce(add_.n, 0) AS keys_added
FROM mm LEFT JOIN now_ USING (m) LEFT JOIN aft USING (m) LEFT JOIN rem USING (m) LEFT JOIN add_ USING (m)
"""


def full_refresh_impact(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Per month: stored rows now and after a full refresh, keys it removes and adds."""
    f, t = _inputs(spark, dataset_dir, "inner")
    k = list(KEY)
    fm = f.select(*k, month_bucket(F.col("sold_at")).alias("sale_month"))
    tm = t.select(*k, "sale_month")
    now = tm.groupBy("sale_month").agg(F.count(F.lit(1)).alias("rows_now"))
    after = fm.groupBy("sale_month").agg(F.count(F.lit(1)).alias("rows_after"))
    removed = tm.distinct().join(D.distinct_keys(f), k, "left_anti").groupBy("sale_month") \
        .agg(F.count(F.lit(1)).alias("keys_removed"))
    added = fm.distinct().join(D.distinct_keys(t), k, "left_anti").groupBy("sale_month") \
        .agg(F.count(F.lit(1)).alias("keys_added"))
    out = _full_on(now, after, ["sale_month"], {"rows_now": 0, "rows_after": 0})
    out = out.join(removed, "sale_month", "left").join(added, "sale_month", "left")
    return out.select("sale_month", F.col("rows_now").cast("bigint").alias("rows_now"),
                      F.col("rows_after").cast("bigint").alias("rows_after"),
                      F.coalesce("keys_removed", F.lit(0)).cast("bigint").alias("keys_removed"),
                      F.coalesce("keys_added", F.lit(0)).cast("bigint").alias("keys_added"))


# -- approximate distinct keys ---------------------------------------------------------

# Relative standard deviation of the HyperLogLog++ sketches; estimates land
# well within 5% of the exact count.
APPROX_RSD = 0.01


def _key_hash(key: tuple[str, ...] = KEY) -> Column:
    return F.xxhash64(*[F.col(c) for c in key])


def approx_key_count(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Sketch estimates of distinct keys in the conformed source and the stored table.

    One pass over the union of both key columns; each side feeds its own sketch.
    """
    s, t = _inputs(spark, dataset_dir)
    both = s.select(_key_hash().alias("h"), F.lit(0).alias("side")).unionByName(
        t.select(_key_hash().alias("h"), F.lit(1).alias("side")))
    return both.agg(
        F.approx_count_distinct(F.when(F.col("side") == 0, F.col("h")), APPROX_RSD).cast("double").alias("source_keys_est"),
        F.approx_count_distinct(F.when(F.col("side") == 1, F.col("h")), APPROX_RSD).cast("double").alias("target_keys_est"),
    )


def approx_month_key_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Sketch estimates of distinct keys per sale month on each side."""
    s, t = _inputs(spark, dataset_dir)
    se = s.groupBy(month_bucket(F.col("sold_at")).alias("sale_month")).agg(
        F.approx_count_distinct(_key_hash(), APPROX_RSD).cast("double").alias("source_keys_est"))
    te = t.groupBy("sale_month").agg(F.approx_count_distinct(_key_hash(), APPROX_RSD).cast("double").alias("target_keys_est"))
    return _full_on(se, te, ["sale_month"], {"source_keys_est": 0.0, "target_keys_est": 0.0})


# -- repeat_upsert_churn ---------------------------------------------------------------------

REPEAT_UPSERT_CHURN_SQL = f"""
WITH s AS ({CONFORMED_SNAPSHOT_SQL}), {_CHANGED_CTE},
kept AS (SELECT DISTINCT {K} FROM shop_target t WHERE NOT EXISTS (SELECT 1 FROM ch s WHERE {KEY_MATCH})),
ins AS (SELECT {K}, count(*) AS n FROM s WHERE NOT EXISTS (SELECT 1 FROM kept t WHERE {KEY_MATCH}) GROUP BY ALL),
pp AS (SELECT DISTINCT a.account_id, a.document_id, a.line_id FROM s a JOIN s b
       ON a.account_id = b.account_id AND a.document_id = b.document_id AND a.line_id = b.line_id
       WHERE NOT ((a.cost_price + a.cost_total) = (b.cost_price + b.cost_total)
                  OR (isfinite(b.cost_price + b.cost_total)
                      AND abs((a.cost_price + a.cost_total) - (b.cost_price + b.cost_total)) <= 0.01 + 1e-9 * abs(b.cost_price + b.cost_total))))
SELECT ins.account_id, ins.document_id, ins.line_id, ins.n AS n_copies
FROM ins JOIN pp USING ({K})
"""


def repeat_upsert_churn(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Keys a second identical upsert replaces again: inserted keys whose source
    copies disagree in cost beyond tolerance.

    After the first run the stored rows of an inserted key are its source rows,
    so the second run's change test is the source compared with itself.
    """
    s, t = _inputs(spark, dataset_dir)
    k = list(KEY)
    changed = D.changed_keys(s, t)
    kept_keys = D.distinct_keys(t).join(changed, k, "left_anti")
    self_changed = D.changed_keys(s, s)
    copies = D.key_counts(s, KEY, "n_copies")
    return copies.join(self_changed, k, "left_semi").join(kept_keys, k, "left_anti").select(*k, "n_copies")


# -- arriving extracts ------------------------------------------------------------------

LATE_LINE_REPORT_SQL = """
SELECT extract_no, count(*) AS n_rows,
       count(*) FILTER (WHERE sold_at < CAST(timezone('UTC', extracted_at) AS TIMESTAMP) - INTERVAL 24 HOUR) AS n_late,
       min(sold_at) AS oldest_sold_at,
       count(DISTINCT year(sold_at) * 100 + month(sold_at)) AS n_months
FROM line_feed GROUP BY extract_no
"""

def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def late_line_report(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Per extract: rows, rows sold more than a day before extraction, oldest sale, months touched."""
    feed = tables.read_feed(spark, dataset_dir)
    sold_micros = F.timestamp_diff("MICROSECOND", _epoch_ntz(), F.col("sold_at"))
    late = sold_micros < F.unix_micros("extracted_at") - F.lit(86_400_000_000)
    return feed.groupBy("extract_no").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late"), F.min("sold_at").alias("oldest_sold_at"),
        F.countDistinct(month_bucket(F.col("sold_at"))).alias("n_months"))


_FEED_CONFORMED_SQL = CONFORMED_SNAPSHOT_SQL.replace("SELECT coalesce(l.line_id, 0)", "SELECT l.extract_no, coalesce(l.line_id, 0)") \
    .replace("FROM shop_lines l", "FROM line_feed l")

FEED_LATEST_VERSIONS_SQL = f"""
WITH c AS ({_FEED_CONFORMED_SQL}),
m AS (SELECT {K}, max(extract_no) AS mx FROM c GROUP BY ALL)
SELECT c.* FROM c JOIN m USING ({K}) WHERE c.extract_no = m.mx
"""


def feed_latest_versions(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """For each key in the arriving extracts, its conformed rows from the last extract carrying it."""
    feed = tables.read_feed(spark, dataset_dir)
    c = enrich_conform(feed.drop("extracted_at"), tables.read_accounts(spark, dataset_dir), "left", keep=("extract_no",))
    k = list(KEY)
    latest = c.groupBy(*k).agg(F.max("extract_no").alias("extract_no"))
    return c.join(latest, [*k, "extract_no"], "left_semi").select(*c.columns)


EXACT_KEY_COUNT_SQL = f"""
WITH s AS ({CONFORMED_SNAPSHOT_SQL})
SELECT (SELECT count(*) FROM (SELECT DISTINCT {K} FROM s))::DOUBLE AS source_keys_est,
       (SELECT count(*) FROM (SELECT DISTINCT {K} FROM shop_target))::DOUBLE AS target_keys_est
"""

EXACT_MONTH_KEY_COUNTS_SQL = f"""
WITH s AS ({CONFORMED_SNAPSHOT_SQL}),
sm AS (SELECT CAST(year(sold_at) * 100 + month(sold_at) AS INTEGER) AS m, count(DISTINCT ({K})) AS n FROM s GROUP BY 1),
tm AS (SELECT sale_month AS m, count(DISTINCT ({K})) AS n FROM shop_target GROUP BY 1)
SELECT coalesce(sm.m, tm.m) AS sale_month, coalesce(sm.n, 0)::DOUBLE AS source_keys_est, coalesce(tm.n, 0)::DOUBLE AS target_keys_est
FROM sm FULL JOIN tm ON sm.m = tm.m
"""


# -- changed_columns_report ---------------------------------------------------------

_MEASURES = ("quantity", "price", "cost_price", "price_total", "cost_total")


def _column_changed_sql(c: str) -> str:
    if c in _MEASURES:
        return f"NOT (s.{c} = t.{c} OR (isfinite(t.{c}) AND abs(s.{c} - t.{c}) <= 0.01 + 1e-9 * abs(t.{c})))"
    return f"s.{c} <> t.{c}"


CHANGED_COLUMNS_REPORT_SQL = f"""
WITH s AS ({CONFORMED_SNAPSHOT_SQL}),
d AS (SELECT s.account_id, s.document_id, s.line_id,
             {", ".join(f"bool_or({_column_changed_sql(c)}) AS d_{c}" for c in COMPARED_COLUMNS)}
      FROM s JOIN shop_target t ON {KEY_MATCH} GROUP BY ALL)
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE d_{c}) AS keys_changed FROM d" for c in COMPARED_COLUMNS)}
"""


def changed_columns_report(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Per compared column: matched keys the all-column upsert replaces because of
    that column (measures beyond the tolerance, other columns by any difference)."""
    s, t = _inputs(spark, dataset_dir)
    flagged = D.changed_keys_by_column(s, t, SyncSpec().all_columns())
    per_column = flagged.select(F.explode("changed_columns").alias("column_name")).groupBy("column_name") \
        .agg(F.count(F.lit(1)).alias("keys_changed"))
    names = spark.createDataFrame([(c, i) for i, c in enumerate(COMPARED_COLUMNS)], "column_name string, pos int")
    out = names.join(per_column, "column_name", "left")
    return out.orderBy("pos").select("column_name", F.coalesce("keys_changed", F.lit(0)).cast("bigint").alias("keys_changed"))
