"""Runnable sync jobs over a dataset folder.

Each job reads the tables of ``dataset_dir``, copies the stored table into a
fresh store under the session's checkpoint folder (the dataset itself is
never written), runs the sync with its staging, manifests, metrics and
journaled publish, and returns the stored table as read back afterwards.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import diff as D
from tablesync.operators.enrich import conformed_snapshot as enrich_conform
from tablesync.plans import runs as R
from tablesync.plans.diffs import CLOSE_SQL, KEY_MATCH, K
from tablesync.plans.snapshot import CONFORMED_INNER_SQL, CONFORMED_SNAPSHOT_SQL, RUN_TIME, load_snapshot
from tablesync.plans.store import MonthStore, workspace
from tablesync.sources import tables
from tablesync.sources.snapshot import stage_parquet, stage_text
from tablesync.spec import SyncSpec

STAMP_SQL = "TIMESTAMPTZ '2025-12-01 05:15:00+00' AS created_at, CAST(year(sold_at) * 100 + month(sold_at) AS INTEGER) AS sale_month"

# The stored table after the daily upsert, by the pairwise definition.
UPSERT_RESULT_SQL = f"""
WITH s AS ({CONFORMED_SNAPSHOT_SQL}),
p AS (SELECT s.account_id, s.document_id, s.line_id, s.cost_price + s.cost_total AS s_cost,
             t.cost_price + t.cost_total AS t_cost
      FROM s JOIN shop_target t ON {KEY_MATCH}),
ch AS (SELECT DISTINCT {K} FROM p WHERE NOT {CLOSE_SQL}),
kept AS (SELECT * FROM shop_target t WHERE NOT EXISTS (SELECT 1 FROM ch s WHERE {KEY_MATCH}))
SELECT * FROM kept
UNION ALL
SELECT s.*, {STAMP_SQL} FROM s WHERE NOT EXISTS (SELECT 1 FROM kept t WHERE {KEY_MATCH})
"""

INSERT_ONLY_RESULT_SQL = f"""
WITH s AS ({CONFORMED_INNER_SQL})
SELECT * FROM shop_target
UNION ALL
SELECT s.*, {STAMP_SQL} FROM s WHERE NOT EXISTS (SELECT 1 FROM shop_target t WHERE {KEY_MATCH})
"""

FULL_REFRESH_RESULT_SQL = f"""
WITH s AS ({CONFORMED_INNER_SQL})
SELECT s.*, {STAMP_SQL} FROM s
"""

FIRST_LOAD_RESULT_SQL = f"""
WITH s AS ({CONFORMED_SNAPSHOT_SQL})
SELECT s.*, {STAMP_SQL} FROM s
"""

DELETE_CHANGED_KEYS_SQL = f"""
WITH s AS ({CONFORMED_SNAPSHOT_SQL}),
p AS (SELECT s.account_id, s.document_id, s.line_id, s.cost_price + s.cost_total AS s_cost,
             t.cost_price + t.cost_total AS t_cost
      FROM s JOIN shop_target t ON {KEY_MATCH}),
ch AS (SELECT DISTINCT {K} FROM p WHERE NOT {CLOSE_SQL})
SELECT * FROM shop_target t WHERE NOT EXISTS (SELECT 1 FROM ch s WHERE {KEY_MATCH})
"""

TARGET_RECLUSTER_SQL = "SELECT * FROM shop_target"

SNAPSHOT_ROUNDTRIP_SQL = CONFORMED_SNAPSHOT_SQL

KEY_MANIFEST_SQL = f"""
WITH s AS ({CONFORMED_SNAPSHOT_SQL}),
p AS (SELECT s.account_id, s.document_id, s.line_id, s.cost_price + s.cost_total AS s_cost,
             t.cost_price + t.cost_total AS t_cost
      FROM s JOIN shop_target t ON {KEY_MATCH})
SELECT DISTINCT 'all' AS key_set, {K} FROM s
UNION ALL
SELECT DISTINCT 'new', {K} FROM s WHERE NOT EXISTS (SELECT 1 FROM shop_target t WHERE {KEY_MATCH})
UNION ALL
SELECT DISTINCT 'changed', {K} FROM p WHERE NOT {CLOSE_SQL}
"""

# Sale times of the partial extract: October and November 2025 (wall clock).
DATE_WINDOW = ("2025-10-01 00:00:00", "2025-12-01 00:00:00")

DATE_LIMITED_UPSERT_SQL = UPSERT_RESULT_SQL.replace(
    "FROM shop_lines l LEFT JOIN",
    "FROM (SELECT * FROM shop_lines WHERE sold_at >= TIMESTAMP '2025-10-01 00:00:00' "
    "AND sold_at < TIMESTAMP '2025-12-01 00:00:00') l LEFT JOIN",
)

# All-column change test: measures with the tolerance, other columns exactly.
_ALL_COLUMN_DIFF = " OR ".join(
    [f"NOT (s.{c} = t.{c} OR (isfinite(t.{c}) AND abs(s.{c} - t.{c}) <= 0.01 + 1e-9 * abs(t.{c})))"
     for c in ("quantity", "price", "cost_price", "price_total", "cost_total")]
    + [f"s.{c} <> t.{c}" for c in ("sold_at", "doc_number", "account_name", "is_main", "status", "item_code",
                                  "item_title", "document_url", "client_id", "employee_id")]
)

UPSERT_ALL_COLUMNS_SQL = f"""
WITH s AS ({CONFORMED_SNAPSHOT_SQL}),
ch AS (SELECT DISTINCT s.account_id, s.document_id, s.line_id FROM s JOIN shop_target t ON {KEY_MATCH}
       WHERE {_ALL_COLUMN_DIFF}),
kept AS (SELECT * FROM shop_target t WHERE NOT EXISTS (SELECT 1 FROM ch s WHERE {KEY_MATCH}))
SELECT * FROM kept
UNION ALL
SELECT s.*, {STAMP_SQL} FROM s WHERE NOT EXISTS (SELECT 1 FROM kept t WHERE {KEY_MATCH})
"""


def store_from_target(spark: SparkSession, dataset_dir: str, name: str) -> MonthStore:
    """A writable store holding a copy of the dataset's stored table."""
    store = MonthStore(spark, workspace(spark, name) + "/sales")
    store.adopt(tables.read_target(spark, dataset_dir), cluster=False)
    return store


def upsert_sync_run(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Daily upsert of the whole snapshot into the stored table; returns the table after."""
    store = store_from_target(spark, dataset_dir, "upsert")
    R.run_upsert(spark, tables.read_lines(spark, dataset_dir), tables.read_accounts(spark, dataset_dir), store, RUN_TIME)
    return store.read()


RUN_LOG_COLUMNS = (
    "run_id", "total_count", "warning_level", "extracted_rows", "source_keys", "new_keys", "new_rows",
    "changed_keys", "deleted_rows", "inserted_rows", "target_rows_before", "target_rows_after", "has_new",
    "has_changes",
)


def upsert_run_log(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The record a daily upsert leaves behind: its volume class and metrics, read back from the run's state."""
    store = store_from_target(spark, dataset_dir, "runlog")
    R.run_upsert(spark, tables.read_lines(spark, dataset_dir), tables.read_accounts(spark, dataset_dir), store, RUN_TIME)
    volume = store.read_state("volume", "total_count long, warning_level string, checked_at string, run_id string", "json")
    metrics = store.read_state("upsert_metrics", (
        "extracted_rows long, source_keys long, new_keys long, new_rows long, changed_keys long, deleted_rows long, "
        "inserted_rows long, target_rows_before long, target_rows_after long, has_new boolean, has_changes boolean, "
        "run_id string"), "json")
    return volume.join(metrics, "run_id").select(*RUN_LOG_COLUMNS)


def insert_only_sync_run(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Incremental insert-only sync (inner enrichment); returns the table after."""
    store = store_from_target(spark, dataset_dir, "insert")
    R.run_insert_only(spark, tables.read_lines(spark, dataset_dir), tables.read_accounts(spark, dataset_dir), store, RUN_TIME)
    return store.read()


def full_refresh_run(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Periodic full refresh swapped in over the existing table; returns the new table."""
    store = MonthStore(spark, workspace(spark, "full") + "/sales")
    store.create()  # no old row survives a full refresh, so none is copied
    R.run_full_refresh(spark, tables.read_lines(spark, dataset_dir), tables.read_accounts(spark, dataset_dir), store, RUN_TIME)
    return store.read()


def first_load_run(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """First load into a missing table: create it and load the left-joined snapshot."""
    store = MonthStore(spark, workspace(spark, "first") + "/sales")
    R.run_first_load(spark, tables.read_lines(spark, dataset_dir), tables.read_accounts(spark, dataset_dir), store, RUN_TIME)
    return store.read()


def refresh_state_write(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Refresh state saved after a published full refresh, read back as written."""
    store = MonthStore(spark, workspace(spark, "state") + "/sales")
    store.create()  # no old row survives a full refresh, so none is copied
    R.run_full_refresh(spark, tables.read_lines(spark, dataset_dir), tables.read_accounts(spark, dataset_dir), store, RUN_TIME,
                       dataset="sales_main")
    state = spark.read.text(R.refresh_state_path(store, "sales_main"), wholetext=True)
    return state.select(
        F.lit("sales_main").alias("dataset"),
        F.get_json_object("value", "$.last_resync_date").alias("last_resync_date"),
        F.trim(F.col("value")).alias("state_json"),
    )


def scheduled_sync_run(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Scheduled entry point for 'sales_main': refresh rule, then full refresh or insert-only."""
    store = store_from_target(spark, dataset_dir, "scheduled")
    R.run_scheduled(spark, tables.read_runs(spark, dataset_dir), tables.read_lines(spark, dataset_dir),
                    tables.read_accounts(spark, dataset_dir), store, "sales_main")
    return store.read()


#: A week of daily runs, and the last full refresh before it.
SERIES = [_dt.datetime(2025, 12, day, 13, 15, tzinfo=_dt.timezone.utc) for day in range(2, 9)]
LAST_REFRESH = _dt.datetime(2025, 11, 4, 13, 15, tzinfo=_dt.timezone.utc)


def scheduled_series_run(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Stored table after a week of scheduled syncs, while extracts keep arriving at the source."""
    store = store_from_target(spark, dataset_dir, "series")
    store.fs.write_text(R.refresh_state_path(store, "sales_main"), R.refresh_state_text(LAST_REFRESH))
    R.run_series(spark, SERIES, tables.read_lines(spark, dataset_dir), tables.read_feed(spark, dataset_dir),
                 tables.read_accounts(spark, dataset_dir), store)
    return store.read()


def delete_changed_keys(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Stored table after removing every row of a changed key (touched months rewritten)."""
    store = store_from_target(spark, dataset_dir, "delete")
    src = load_snapshot(spark, dataset_dir)
    tgt = store.read()
    run = "delete-" + RUN_TIME.strftime("%Y%m%dT%H%M%S")
    keys = R.write_manifest(f"{store.new_attempt(run)}/keys", {"changed": D.changed_keys(src, tgt)})
    R.delete_keys(store, R.manifest_set(keys, "changed"), run)
    return store.read()


def target_recluster(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Stored table rewritten by month and sorted by sale time, number and line id."""
    store = MonthStore(spark, workspace(spark, "recluster") + "/sales")
    store.adopt(tables.read_target(spark, dataset_dir), cluster=False)
    R.recluster(store, "recluster-" + RUN_TIME.strftime("%Y%m%dT%H%M%S"))
    return store.read()


def snapshot_parquet_roundtrip(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Conformed snapshot staged once as Snappy Parquet and read back."""
    path = workspace(spark, "snapshot") + "/snapshot"
    return stage_parquet(load_snapshot(spark, dataset_dir), path)


def snapshot_text_roundtrip(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Conformed snapshot staged as headed CSV and read back with the declared schema."""
    path = workspace(spark, "snapshot-text") + "/snapshot"
    return stage_text(load_snapshot(spark, dataset_dir), path)


def key_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The run's all, new and changed key sets saved as one manifest and read back."""
    src = load_snapshot(spark, dataset_dir)
    tgt = tables.read_target(spark, dataset_dir)
    path = workspace(spark, "manifest") + "/keys"
    return R.write_manifest(path, {
        "all": D.distinct_keys(src), "new": D.new_keys(src, tgt), "changed": D.changed_keys(src, tgt),
    })


def date_limited_upsert(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Upsert from an extract of recent sales only (October and November 2025)."""
    store = store_from_target(spark, dataset_dir, "window")
    lo, hi = DATE_WINDOW
    lines = tables.read_lines(spark, dataset_dir).filter((F.col("sold_at") >= F.lit(lo).cast("timestamp_ntz"))
                                                         & (F.col("sold_at") < F.lit(hi).cast("timestamp_ntz")))
    R.run_upsert(spark, lines, tables.read_accounts(spark, dataset_dir), store, RUN_TIME)
    return store.read()


def upsert_all_columns(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Upsert whose change test compares every stored column."""
    store = store_from_target(spark, dataset_dir, "allcols")
    R.run_upsert(spark, tables.read_lines(spark, dataset_dir), tables.read_accounts(spark, dataset_dir), store, RUN_TIME,
                 spec=SyncSpec().all_columns(), record_columns=True)
    return store.read()


def monthly_backfill_upsert(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Upsert month by month, oldest first, each step with that month's source lines."""
    store = store_from_target(spark, dataset_dir, "backfill")
    run_backfill(spark, tables.read_lines(spark, dataset_dir), tables.read_accounts(spark, dataset_dir), store, RUN_TIME)
    return store.read()


def run_backfill(spark: SparkSession, lines: DataFrame, accounts: DataFrame, store: MonthStore,
                 loaded_at: _dt.datetime, spec: SyncSpec = SyncSpec(), months_per_publish: int = 12) -> list[int]:
    """Apply the upsert one source month at a time, oldest first.

    Months are applied in order, each against the table the earlier months
    left (``tablesync.operators.sequential``).  Every ``months_per_publish``
    months are published together, and the publish records each of its
    months as done, so a stopped backfill resumes at the first month not done.
    """
    loaded_at = R.utc(loaded_at)
    base = R.run_id_for("backfill", loaded_at)
    with store.lock(base):
        store.recover()
        if not store.exists():
            store.create()
        with store.tasks_for(max(lines.count(), sum(store.month_rows().values()))):
            return _backfill_months(store, lines, accounts, loaded_at, base, spec, months_per_publish)


def _backfill_months(store: MonthStore, lines: DataFrame, accounts: DataFrame, loaded_at: _dt.datetime, base: str,
                     spec: SyncSpec, months_per_publish: int) -> list[int]:
    attempt = store.new_attempt(base)
    src = R.stage_snapshot(store, attempt, enrich_conform(lines, accounts, spec.how))
    month = (F.year("sold_at") * 100 + F.month("sold_at")).cast("int")
    months = sorted(r[0] for r in src.select(month.alias("m")).distinct().collect())
    progress = store.state_dir(f"backfill/{base}")
    pending = [m for m in months if not store.fs.exists(f"{progress}/{m}.done")]
    if spec.exact or spec.tolerant:  # column-wise change tests need each month's own comparison
        for m in pending:
            R.apply_upsert(store, src.filter(month == m), loaded_at, f"{base}-{m}", spec, (f"{progress}/{m}.done", "done"))
        pending = []
    for i in range(0, len(pending), max(1, months_per_publish)):
        chunk = pending[i:i + months_per_publish]
        run_id = f"{base}-{chunk[0]}-{chunk[-1]}"
        steps = src.withColumn("_month", month).filter(F.col("_month").isin(chunk)) \
            .withColumn("_loaded_at", F.lit(loaded_at).cast("timestamp"))
        markers = {m: (f"{progress}/{m}.done", "done") for m in chunk}
        R.apply_sequential(store, steps, "_month", "_loaded_at", run_id, "upsert", spec, markers)
    store.cleanup(attempt)
    return months




def _run_log_sql() -> str:
    from tablesync.plans.diffs import UPSERT_METRICS_SQL
    from tablesync.plans.snapshot import VOLUME_CHECK_SQL

    return f"""
WITH v AS ({VOLUME_CHECK_SQL}), m AS ({UPSERT_METRICS_SQL})
SELECT 'upsert-20251201T051500' AS run_id, v.total_count, v.warning_level, m.* FROM v, m
"""


UPSERT_RUN_LOG_SQL = _run_log_sql()
