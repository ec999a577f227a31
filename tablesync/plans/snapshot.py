"""Queries over the source snapshot alone: extract, enrichment, conforming, keys."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.keys import key_string
from tablesync.operators import enrich as E
from tablesync.operators.audit import volume_check as _volume_check
from tablesync.operators.diff import key_counts
from tablesync.sources import tables
from tablesync.spec import KEY, SyncSpec

RUN_TIME = _dt.datetime(2025, 12, 1, 5, 15, tzinfo=_dt.timezone.utc)

# The conformed snapshot in DuckDB SQL: left join, NULL ids/flags 0, NULL
# texts '', measures as double with NULL 0.0, sold_at to the second.
CONFORMED_SNAPSHOT_SQL = """
SELECT coalesce(l.line_id, 0) AS line_id,
       date_trunc('second', l.sold_at) AS sold_at,
       coalesce(l.doc_number, '') AS doc_number,
       coalesce(l.document_id, 0) AS document_id,
       coalesce(l.account_id, '') AS account_id,
       coalesce(a.account_name, '') AS account_name,
       CAST(coalesce(a.is_main, 0) AS SMALLINT) AS is_main,
       CAST(coalesce(a.status, 0) AS SMALLINT) AS status,
       coalesce(l.item_code, '') AS item_code,
       coalesce(l.item_title, '') AS item_title,
       coalesce(CAST(l.quantity AS DOUBLE), 0.0) AS quantity,
       coalesce(CAST(l.price AS DOUBLE), 0.0) AS price,
       coalesce(CAST(l.cost_price AS DOUBLE), 0.0) AS cost_price,
       coalesce(CAST(l.price_total AS DOUBLE), 0.0) AS price_total,
       coalesce(CAST(l.cost_total AS DOUBLE), 0.0) AS cost_total,
       coalesce(l.document_url, '') AS document_url,
       coalesce(l.client_id, 0) AS client_id,
       coalesce(l.employee_id, 0) AS employee_id
FROM shop_lines l LEFT JOIN shop_accounts a ON l.account_id = a.account_id
"""

# The same with the inner join that drops lines of unknown accounts.
CONFORMED_INNER_SQL = CONFORMED_SNAPSHOT_SQL.replace("LEFT JOIN", "JOIN")

SOURCE_EXTRACT_SQL = """
SELECT l.line_id, l.sold_at, l.doc_number, l.document_id, l.account_id,
       a.account_name, a.is_main, a.status, l.item_code, l.item_title, l.quantity,
       l.price, l.cost_price, l.price_total, l.cost_total, l.document_url,
       l.client_id, l.employee_id, l.updated_at
FROM shop_lines l LEFT JOIN shop_accounts a ON l.account_id = a.account_id
"""

ENRICH_INNER_SQL = """
SELECT l.*, a.account_name, a.is_main, a.status
FROM shop_lines l JOIN shop_accounts a ON l.account_id = a.account_id
"""

SOURCE_DISTINCT_KEYS_SQL = f"""
WITH s AS ({CONFORMED_SNAPSHOT_SQL})
SELECT account_id, document_id, line_id, count(*) AS n_rows FROM s GROUP BY ALL
"""

KEY_STRINGS_SQL = f"""
WITH s AS ({CONFORMED_SNAPSHOT_SQL})
SELECT DISTINCT account_id, document_id, line_id,
       account_id || '_' || CAST(document_id AS VARCHAR) || '_' || CAST(line_id AS VARCHAR) AS key_string
FROM s
"""

VOLUME_CHECK_SQL = """
SELECT count(*) AS total_count,
       CASE WHEN count(*) > 10000000 THEN 'CRITICAL' WHEN count(*) > 5000000 THEN 'WARNING' ELSE 'NORMAL' END AS warning_level,
       TIMESTAMPTZ '2025-12-01 05:15:00+00' AS checked_at
FROM shop_lines
"""

LOOKUP_LINES_BY_KEYS_SQL = f"""
WITH s AS (
  SELECT l.* FROM shop_lines l
  WHERE EXISTS (SELECT 1 FROM line_feed f WHERE f.extract_no = 1
                AND f.account_id = l.account_id AND f.document_id = l.document_id AND f.line_id = l.line_id)
)
{CONFORMED_SNAPSHOT_SQL.replace('FROM shop_lines l', 'FROM s l')}
"""


def load_snapshot(spark: SparkSession, dataset_dir: str, how: str = "left", spec: SyncSpec = SyncSpec()) -> DataFrame:
    """Read lines and accounts and return the enriched, conformed snapshot."""
    lines = tables.read_lines(spark, dataset_dir)
    accounts = tables.read_accounts(spark, dataset_dir)
    return E.conformed_snapshot(lines, accounts, how, max_broadcast_rows=spec.max_broadcast_rows)


def conformed_snapshot(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Every source line with its account (left join), conformed to stored types."""
    return load_snapshot(spark, dataset_dir, "left")


def source_extract_query(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The left-joined source extract with raw values, as the sync reads it."""
    return E.source_extract(tables.read_lines(spark, dataset_dir), tables.read_accounts(spark, dataset_dir), "left")


def enrich_inner_lines(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Lines of known accounts with account name and flags; raw values."""
    return E.enrich_inner_lines(tables.read_lines(spark, dataset_dir), tables.read_accounts(spark, dataset_dir))


def source_distinct_keys(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Each conformed business key once with its number of snapshot rows."""
    return key_counts(conformed_snapshot(spark, dataset_dir), KEY, "n_rows")


def key_strings(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Each conformed business key once with its readable ``account_document_line`` label."""
    keys = conformed_snapshot(spark, dataset_dir).select(*KEY).distinct()
    return keys.select(*KEY, key_string(*KEY).alias("key_string"))


def volume_check(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Rows of the source fact before the join and their volume class."""
    return _volume_check(tables.read_lines(spark, dataset_dir), RUN_TIME)


def lookup_lines_by_keys(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Enriched, conformed source lines for the keys of the first arriving extract."""
    feed = tables.read_feed(spark, dataset_dir)
    wanted = feed.filter(F.col("extract_no") == 1)
    lines = E.lookup_by_keys(tables.read_lines(spark, dataset_dir), wanted, KEY)
    return E.conformed_snapshot(lines, tables.read_accounts(spark, dataset_dir), "left")
