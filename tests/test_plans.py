"""Physical plans stay JVM-side, prune columns, push filters and never pair all rows."""

import pytest
from pyspark.sql import functions as F

from tablesync.plans import reports, snapshot
from tablesync.sources import tables
from tests.duckdb_check import dataset_dir

PLAN_QUERIES = [
    snapshot.conformed_snapshot, reports.stale_rows,
    reports.column_diff_counts, reports.touched_months, reports.account_sync_summary, reports.approx_key_count,
    reports.repeat_upsert_churn, reports.feed_latest_versions, reports.duplicate_key_report,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PLAN_QUERIES, ids=[q.__name__ for q in PLAN_QUERIES])
def test_no_python_udf_and_no_cartesian_product(spark, query):
    text = plan_text(query(spark, dataset_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_date_window_is_pushed_into_the_source_scan(spark):
    lines = tables.read_lines(spark, dataset_dir("sf0.01"))
    window = lines.filter((F.col("sold_at") >= F.lit("2025-10-01 00:00:00").cast("timestamp_ntz"))
                          & (F.col("sold_at") < F.lit("2025-12-01 00:00:00").cast("timestamp_ntz")))
    text = plan_text(window)
    pushed = text[text.index("PushedFilters"):].split("\n")[0]
    assert "sold_at" in pushed


def test_small_account_table_is_broadcast(spark):
    text = plan_text(snapshot.conformed_snapshot(spark, dataset_dir("sf0.01")))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
