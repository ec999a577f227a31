"""Publish a fully built table version so that readers never see a missing or
half-built table.

Each version of the table lives in its own folder and is written completely
before it is published.  Readers reach the table through a catalog view;
publishing replaces the view's definition in one catalog update, so a reader
resolves either the old complete version or the new one.  The old version's
files stay in place (readers that resolved it may still be scanning), and
removing superseded versions is left to a retention job.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tablesync.functions.conform import stamp
from tablesync.operators.enrich import conformed_snapshot
from tablesync.plans.jobs import FULL_REFRESH_RESULT_SQL
from tablesync.plans.runs import utc
from tablesync.plans.snapshot import RUN_TIME
from tablesync.plans.store import MonthStore, workspace
from tablesync.sources import tables

# After the swap readers see the fully refreshed table (inner join, conformed, stamped).
ATOMIC_TABLE_SWAP_SQL = FULL_REFRESH_RESULT_SQL

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def publish_version(spark: SparkSession, view: str, version_path: str) -> None:
    """Point ``view`` at a complete table version in one catalog update."""
    if not _NAME.match(view):
        raise ValueError(f"not a plain view name: {view!r}")
    location = version_path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{location}`")


def current_version(spark: SparkSession, view: str) -> str | None:
    """The folder the view reads, or None when it is not published yet."""
    if not spark.catalog.tableExists(view):
        return None
    text = spark.sql(f"SHOW CREATE TABLE {view}").collect()[0][0]
    found = re.search(r"parquet\.`(.*)`", text)
    return found.group(1).replace("``", "`") if found else None


def build_version(store_root: str, spark: SparkSession, rows: DataFrame, version: str) -> MonthStore:
    """Write a complete new version (partitioned by month, sorted) under ``store_root``."""
    store = MonthStore(spark, f"{store_root}/{version}")
    store.adopt(rows)
    return store


def atomic_table_swap(spark: SparkSession, dataset_dir: str, view: str = "sales_current") -> DataFrame:
    """Publish the stored table, then build a fully refreshed version beside it
    and swap readers to it atomically; returns the table as readers now see it."""
    root = workspace(spark, "versions")
    live = build_version(root, spark, tables.read_target(spark, dataset_dir), "v-live")
    publish_version(spark, view, live.data)
    snap = conformed_snapshot(tables.read_lines(spark, dataset_dir), tables.read_accounts(spark, dataset_dir), "inner")
    fresh = build_version(root, spark, stamp(snap, utc(RUN_TIME)), "v-refresh")
    if current_version(spark, view) != live.data:
        raise RuntimeError("the live version changed while the new one was built")
    publish_version(spark, view, fresh.data)
    return spark.table(view).select(*[f.name for f in fresh.schema.fields])
