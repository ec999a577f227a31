"""Correct what earlier loads left in the stored table, or take a load back.

Each correction finds the months it changes, rewrites only those, and publishes
them through the store's journal, so a stopped one is rolled forward by the
next run on the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.conform import stamp
from tablesync.operators.enrich import fits_broadcast
from tablesync.plans import runs as R
from tablesync.plans.diffs import CLOSE_SQL, KEY_MATCH, K
from tablesync.plans.jobs import STAMP_SQL, store_from_target
from tablesync.plans.snapshot import CONFORMED_SNAPSHOT_SQL, RUN_TIME, load_snapshot
from tablesync.plans.store import MonthStore, workspace
from tablesync.sources import tables
from tablesync.spec import KEY, TARGET_SCHEMA

COLUMNS = [f.name for f in TARGET_SCHEMA.fields]
LINE = [c for c in COLUMNS if c != "created_at"]

STORED_ACCOUNT_REFRESH_SQL = """
WITH listed AS (SELECT DISTINCT account_id, coalesce(account_name, '') AS n, coalesce(is_main, 0) AS m, coalesce(status, 0) AS s
                FROM shop_accounts WHERE account_id <> ''),
one AS (SELECT account_id, min(n) AS n, min(m) AS m, min(s) AS s FROM listed GROUP BY account_id HAVING count(*) = 1)
SELECT t.* REPLACE (coalesce(one.n, t.account_name) AS account_name, coalesce(one.m, t.is_main) AS is_main,
                    coalesce(one.s, t.status) AS status)
FROM shop_target t LEFT JOIN one ON t.account_id = one.account_id
"""

REPEATED_LOAD_CLEANUP_SQL = f"""
SELECT * EXCLUDE first_load
FROM (SELECT *, min(created_at) OVER (PARTITION BY {', '.join(LINE)}) AS first_load FROM shop_target)
WHERE created_at = first_load
"""

UNDO_UPSERT_SQL = "SELECT * FROM shop_target"

MARGIN_RESTATEMENT_SQL = f"""
WITH s AS ({CONFORMED_SNAPSHOT_SQL}),
p AS (SELECT s.account_id, s.document_id, s.line_id, s.cost_price + s.cost_total AS s_cost,
             t.cost_price + t.cost_total AS t_cost
      FROM s JOIN shop_target t ON {KEY_MATCH}),
ch AS (SELECT DISTINCT {K} FROM p WHERE NOT {CLOSE_SQL}),
kept AS (SELECT * FROM shop_target t WHERE NOT EXISTS (SELECT 1 FROM ch s WHERE {KEY_MATCH})),
moved AS (
  SELECT sale_month, account_id, price_total, cost_total, 1 AS old, 1 AS now, 0 AS moves FROM kept
  UNION ALL
  SELECT sale_month, account_id, price_total, cost_total, 1, 0, 1 FROM shop_target t
  WHERE EXISTS (SELECT 1 FROM ch s WHERE {KEY_MATCH})
  UNION ALL
  SELECT sale_month, account_id, price_total, cost_total, 0, 1, 1
  FROM (SELECT s.*, {STAMP_SQL} FROM s WHERE NOT EXISTS (SELECT 1 FROM kept t WHERE {KEY_MATCH}))),
sums AS (SELECT sale_month, account_id,
  coalesce(sum(price_total) FILTER (old = 1), 0) AS pb, coalesce(sum(price_total) FILTER (now = 1), 0) AS pa,
  coalesce(sum(cost_total) FILTER (old = 1), 0) AS cb, coalesce(sum(cost_total) FILTER (now = 1), 0) AS ca
  FROM moved GROUP BY ALL HAVING max(moves) = 1)
SELECT sale_month, account_id, round(pb, 3) AS price_total_before, round(pa, 3) AS price_total_after,
       round(cb, 3) AS cost_total_before, round(ca, 3) AS cost_total_after, round((pa - ca) - (pb - cb), 3) AS margin_change
FROM sums
"""


def _replace_months(store: MonthStore, run_id: str, work: str, rows: DataFrame, months: list[int]) -> None:
    """Publish ``rows`` as the whole content of ``months``."""
    held = store.month_rows(months)
    tasks = R.write_tasks(sum(held.values()), len(months), store.spark.sparkContext.defaultParallelism)
    store.write_months(rows, f"{work}/staged", tasks=tasks, slices=R.write_slices(max(held.values())))
    moves, months = store.month_moves(work, f"{work}/staged", months)
    store.finish_publish(store.begin_publish(run_id, "files", work, moves=moves, months=months))
    store.cleanup(work)


def refresh_accounts(store: MonthStore, accounts: DataFrame, run_id: str) -> None:
    """Give stored lines the account names and flags that the account table lists now.

    Accounts listed with differing values change nothing; they are recorded in
    the ``differing_accounts`` state table.
    """
    with store.lock(run_id):
        if store.recover() == run_id:
            return
        work = store.new_attempt(run_id)
        values = {"account_name": "", "is_main": 0, "status": 0}
        listed = accounts.where("account_id != ''").select("account_id", *[
            F.coalesce(c, F.lit(v).cast(TARGET_SCHEMA[c].dataType)).alias(f"new_{c}") for c, v in values.items()]).distinct()
        counted = listed.groupBy("account_id").agg(F.count("*").alias("n_values"), *[F.min(f"new_{c}").alias(f"new_{c}") for c in values])
        store.write_state("differing_accounts", counted.where("n_values > 1").select("account_id", "n_values"), run_id)
        agreed = counted.where("n_values = 1").drop("n_values")
        if fits_broadcast(agreed):
            agreed = F.broadcast(agreed)
        stored = store.read().join(agreed, "account_id", "left")
        stale = reduce(lambda a, b: a | b, [F.col(c) != F.col(f"new_{c}") for c in values])
        months = [r[0] for r in stored.where(stale).select(store.partition).distinct().collect()]
        if months:
            fresh = stored.where(F.col(store.partition).isin(months)).withColumns(
                {c: F.coalesce(f"new_{c}", c) for c in values}).select(*COLUMNS)
            _replace_months(store, run_id, work, fresh, months)


def remove_repeated_loads(store: MonthStore, run_id: str) -> None:
    """Of lines that are equal in all but ``created_at``, keep only what the first load brought.

    The rows each month lost are recorded in the ``removed_repeats`` state table.
    """
    with store.lock(run_id):
        if store.recover() == run_id:
            return
        work, stored = store.new_attempt(run_id), store.read()
        loads = stored.groupBy(*LINE).agg(F.min("created_at").alias("first_load"), F.max("created_at").alias("last_load"))
        R.save_ledger(loads.where("first_load < last_load").drop("last_load"), f"{work}/repeats")
        repeats = store.spark.read.parquet(f"{work}/repeats").select(*[F.col(c).alias(f"r_{c}") for c in LINE], "first_load")
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"r_{c}")) for c in LINE])
        months = [r[0] for r in repeats.select(f"r_{store.partition}").distinct().collect()]
        if not months:
            return
        marked = stored.where(F.col(store.partition).isin(months)).join(repeats, same, "left")
        store.write_state("removed_repeats", marked.where("created_at > first_load").groupBy(store.partition).agg(
            F.count("*").alias("removed_rows")), run_id)
        kept = marked.where("first_load is null or created_at = first_load").select(*COLUMNS)
        _replace_months(store, run_id, work, kept, months)


def undo_last_load(store: MonthStore, run_id: str) -> str | None:
    """Put the table back as it was before its last load; returns the load's run id.

    The months that the load replaced come back from its trash, and the files it
    added go to the undo's own trash.  So does the load's "applied" marker, if it
    was an extract of a stream, which may then be applied again.  The undo is the
    table's last publish afterwards, so undoing again changes nothing.  A load
    that changed no row counts as the last one too.
    """
    with store.lock(run_id):
        if store.recover() == run_id:
            return None
        last = store.last_publish()
        if last is None or last["kind"] == "undo":
            return None
        if last["kind"] != "files":
            raise ValueError(f"run {last['run_id']} was not published month by month and cannot be undone so")
        work = store.new_attempt(run_id)
        moves = []
        for source, target in reversed(last["moves"]):
            live = target.startswith(f"{store.data}/")
            moves.append([target, f"{work}/trash{target[len(store.data):]}" if live else source])
        moves += [[path, f"{work}/trash/_markers/{k}"] for k, (path, _) in enumerate(last["markers"])]
        marker = (f"{store.state_dir('undone')}/{last['run_id']}.done", run_id)
        store.finish_publish(store.begin_publish(run_id, "undo", work, moves=moves, months=last["months"], marker=marker))
        return last["run_id"]


def stored_account_refresh(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Stored table after its account names and flags were brought up to date."""
    store = store_from_target(spark, dataset_dir, "accounts")
    refresh_accounts(store, tables.read_accounts(spark, dataset_dir), R.run_id_for("accounts", RUN_TIME))
    return store.read()


def repeated_load_cleanup(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Stored table without lines that a later load brought again."""
    store = store_from_target(spark, dataset_dir, "repeats")
    remove_repeated_loads(store, R.run_id_for("repeats", RUN_TIME))
    return store.read()


def undo_upsert_run(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Stored table after a daily upsert and its undo."""
    store = store_from_target(spark, dataset_dir, "undo")
    R.run_upsert(spark, tables.read_lines(spark, dataset_dir), tables.read_accounts(spark, dataset_dir), store, RUN_TIME)
    undo_last_load(store, R.run_id_for("undo", RUN_TIME))
    return store.read()


def margin_restatement(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Sales and cost per month and shop before and after the daily upsert, where it changes any row."""
    src, tgt = load_snapshot(spark, dataset_dir), tables.read_target(spark, dataset_dir)
    ledger = R.save_ledger(R.upsert_ledger(src, tgt), f"{workspace(spark, 'margin')}/keys")
    changed = ledger.where("changed").select(*KEY, F.lit(True).alias("moves"))
    added = stamp(src.join(ledger.where("changed or t_rows is null").select(*KEY), list(KEY), "left_semi"), RUN_TIME)
    sums = ["sale_month", "account_id", "price_total", "cost_total"]
    old = tgt.join(changed, list(KEY), "left").select(*sums, F.lit(True).alias("old"), F.coalesce("moves", F.lit(False)).alias("moves"))
    rows = old.unionByName(added.select(*sums, F.lit(False).alias("old"), F.lit(True).alias("moves")))
    before, after = F.col("old"), ~F.col("old") | ~F.col("moves")

    def total(column: str, side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col(column))), F.lit(0.0))

    totals = rows.groupBy("sale_month", "account_id").agg(
        F.bool_or("moves").alias("moves"), total("price_total", before).alias("pb"), total("price_total", after).alias("pa"),
        total("cost_total", before).alias("cb"), total("cost_total", after).alias("ca")).where("moves")
    return totals.select(
        "sale_month", "account_id", F.round("pb", 3).alias("price_total_before"), F.round("pa", 3).alias("price_total_after"),
        F.round("cb", 3).alias("cost_total_before"), F.round("ca", 3).alias("cost_total_after"),
        F.round(F.expr("(pa - ca) - (pb - cb)"), 3).alias("margin_change"))
