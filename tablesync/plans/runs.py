"""Sync runs against a month-partitioned store.

Each run reads the source, classifies its volume, stages the conformed
snapshot once, saves its key manifest, computes the new files for the rows it
changes from one view of the stored table, records its metrics, and only then
publishes through the store's journal.  A stopped run is rolled
forward by the next run on the same table.
"""

from __future__ import annotations

import datetime as _dt
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.conform import stamp
from tablesync.functions.refresh import last_refresh, refresh_decision
from tablesync.operators import diff as D
from tablesync.operators.audit import volume_check
from tablesync.operators.diff import upsert_ledger
from tablesync.operators.enrich import conformed_snapshot
from tablesync.operators.lookup import rows_with, split
from tablesync.plans.store import ROWS_PER_WRITE_TASK, MonthStore
from tablesync.sources.snapshot import stage_parquet
from tablesync.spec import KEY, KEY_SCHEMA, RUNS_SCHEMA, SyncSpec

def run_id_for(kind: str, at: _dt.datetime) -> str:
    return f"{kind}-{at.strftime('%Y%m%dT%H%M%S')}"


def utc(at: _dt.datetime) -> _dt.datetime:
    return at if at.tzinfo else at.replace(tzinfo=_dt.timezone.utc)


# -- key manifests ----------------------------------------------------------

def write_manifest(path: str, sets: dict[str, DataFrame], key: tuple[str, ...] = KEY) -> DataFrame:
    """Save named key sets as one manifest (``key_set`` plus key columns) and
    return it read back, so later steps reuse the saved keys."""
    frames = [df.select(F.lit(name).alias("key_set"), *key) for name, df in sets.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    spark = out.sparkSession
    out.write.mode("errorifexists").parquet(path)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    schema = "key_set string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in KEY_SCHEMA.fields)
    return spark.read.schema(schema).parquet(path)


def manifest_set(manifest: DataFrame, name: str, key: tuple[str, ...] = KEY) -> DataFrame:
    return manifest.filter(F.col("key_set") == name).select(*key)


# -- applying a staged snapshot ----------------------------------------------

def write_slices(rows: int) -> int:
    """Files to write for a month of ``rows`` rows."""
    return max(1, -(-int(rows) // ROWS_PER_WRITE_TASK))


def write_tasks(rows: int, months: int = 1, parallelism: int = 1) -> int:
    """Write tasks for ``rows`` rows over ``months`` months: enough for the row
    count, and spread over the cluster's parallelism when many months are touched."""
    return max(1, -(-int(rows) // ROWS_PER_WRITE_TASK), min(int(months), int(parallelism)))


def save_ledger(ledger: DataFrame, path: str) -> DataFrame:
    """Save the run's key manifest (every source key with its new/changed status) and read it back."""
    ledger.write.mode("errorifexists").parquet(path)
    return ledger.sparkSession.read.schema(ledger.schema).parquet(path)


def ledger_sets(ledger: DataFrame, key: tuple[str, ...] = KEY) -> dict[str, DataFrame]:
    """The all, new and changed key sets held in a saved ledger."""
    return {
        "all": ledger.select(*key),
        "new": ledger.filter(F.col("t_rows").isNull()).select(*key),
        "changed": ledger.filter(F.col("changed")).select(*key),
    }


def apply_upsert(store: MonthStore, src: DataFrame, loaded_at: _dt.datetime, run_id: str,
                 spec: SyncSpec = SyncSpec(), marker: tuple[str, str] | None = None,
                 record_columns: bool = False, work: str | None = None,
                 month_rows: dict[int, int] | None = None, few_keys: bool = False) -> dict:
    """Apply a conformed snapshot to the store as an upsert.

    Only the months holding rows of changed keys are rewritten (without those
    rows); rows inserted into other months are appended as new files.  Returns
    the run metrics, which are also stored in the ``upsert_metrics`` state table.
    ``month_rows`` are the stored rows per month, if the caller knows them; they
    are brought up to date, for its next load.
    """
    work = work or store.new_attempt(run_id)
    if not store.exists():
        store.create()
    k = list(spec.key)
    tgt = store.read()
    month_rows = store.month_rows() if month_rows is None else month_rows
    with store.tasks_for(sum(month_rows.values())):
        ledger = save_ledger(upsert_ledger(src, tgt, spec, few_keys), f"{work}/keys")
    changed = ledger_sets(ledger, spec.key)["changed"]
    if record_columns:
        store.write_state("changed_columns", D.changed_keys_by_column(
            rows_with(src, changed, spec.key, few_keys), rows_with(tgt, changed, spec.key, few_keys), spec), run_id)
    insert_keys = ledger.filter(F.col("t_rows").isNull() | F.col("changed")).select(*k)
    inserted = stamp(rows_with(src, insert_keys, spec.key, few_keys), loaded_at)
    hits = [r[0] for r in ledger.where("changed").select(F.explode("t_months")).distinct().collect()]
    metrics = ledger_metrics(ledger, sum(month_rows.values()))
    store.write_state_row("upsert_metrics", metrics, run_id)
    if not hits and not metrics["inserted_rows"]:
        _publish_nothing(store, run_id, work, marker)
        return metrics
    unmoved, dealt = store.survivors(tgt, hits, changed, spec.key, few_keys) if hits else (None, None)
    content = dealt.unionByName(inserted) if hits else inserted
    stay = [month_rows[m] for m in hits] if unmoved is None else []
    staged = f"{work}/staged"
    store.write_months(content, staged, slices=write_slices(max(stay, default=0) + metrics["inserted_rows"]), tasks=write_tasks(
        metrics["inserted_rows"] + sum(stay), len(month_rows), store.spark.sparkContext.defaultParallelism), unmoved=unmoved, unmoved_rows=sum(month_rows[m] for m in hits))
    moves, months = store.month_moves(work, staged, hits)
    entry = store.begin_publish(run_id, "files", work, moves=moves, months=months, marker=marker)
    store.finish_publish(entry)
    store.cleanup(work)
    _recount(store, month_rows, months)
    return metrics


def _publish_nothing(store: MonthStore, run_id: str, work: str, marker: tuple[str, str] | None) -> None:
    """Record a load that changes no row as the table's last one, so that an undo finds it and not the one before."""
    store.finish_publish(store.begin_publish(run_id, "files", work, marker=marker))
    store.cleanup(work)


def _recount(store: MonthStore, month_rows: dict[int, int], months: list[int]) -> None:
    """Bring the row counts of the given months up to date."""
    now = store.month_rows(months)
    for m in months:
        month_rows.pop(m, None)
    month_rows.update(now)


def apply_sequential(store: MonthStore, batch: DataFrame, step: str, loaded_at: str, run_id: str,
                     mode: str = "upsert", spec: SyncSpec = SyncSpec(),
                     markers: dict[int, tuple[str, str]] | None = None) -> list[dict]:
    """Apply every step of ``batch`` in ascending order with one publish.

    The result equals applying the steps one after another (see
    ``tablesync.operators.sequential``); each step's metrics are stored under
    its own run id and each step's marker is written in the same commit.
    """
    from tablesync.operators.sequential import sequential_insert, sequential_upsert

    tgt = store.read()
    work = store.new_attempt(run_id)
    if mode == "upsert":
        plan = sequential_upsert(tgt, batch, step, loaded_at, spec, lambda keys: save_ledger(keys, f"{work}/keys"))
    else:
        plan = sequential_insert(tgt, batch, step, loaded_at, spec.key)
    removed = save_ledger(plan.removed_keys, f"{work}/removed_keys")
    month_rows, hits = store.month_plan(tgt, removed, spec.key)
    before = sum(month_rows.values())
    steps = [r.asDict() for r in plan.step_metrics.orderBy(step).collect()]
    name = "upsert_metrics" if mode == "upsert" else "insert_only_metrics"
    for m in steps:
        n = m.pop(step)
        m["target_rows_before"] = before + m["net_rows"] - m["inserted_rows"] + m.get("deleted_rows", 0)
        m["target_rows_after"] = before + m.pop("net_rows")
        m["has_new"] = m["new_keys"] > 0
        if mode == "upsert":
            m["has_changes"] = m["changed_keys"] > 0
        m[step] = n
        store.write_state_row(name, m, f"{run_id}-{n:06d}")
    inserted = plan.inserted
    rows_in = sum(m["inserted_rows"] for m in steps)
    unmoved, strays = store.survivors(tgt, hits, removed, spec.key) if hits else (None, None)
    content = strays.unionByName(inserted) if hits else inserted
    staged = f"{work}/staged"
    store.write_months(content, staged, slices=write_slices(rows_in), unmoved=unmoved, unmoved_rows=sum(month_rows[m] for m in hits),
                       tasks=write_tasks(rows_in, len(month_rows), store.spark.sparkContext.defaultParallelism))
    moves, months = store.month_moves(work, staged, hits)
    entry = store.begin_publish(run_id, "files", work, moves=moves, months=months, markers=list((markers or {}).values()))
    store.finish_publish(entry)
    store.cleanup(work)
    return steps


def ledger_metrics(ledger: DataFrame, target_rows_before: int) -> dict:
    """Upsert metrics from a saved ledger and the stored row count."""
    t_in = F.col("t_rows").isNotNull()
    ch = F.col("changed")
    row = ledger.agg(
        F.coalesce(F.sum("s_rows"), F.lit(0)).alias("extracted_rows"),
        F.count(F.lit(1)).alias("source_keys"),
        F.count_if(~t_in).alias("new_keys"),
        F.coalesce(F.sum(F.when(~t_in, F.col("s_rows"))), F.lit(0)).alias("new_rows"),
        F.count_if(ch).alias("changed_keys"),
        F.coalesce(F.sum(F.when(ch, F.col("t_rows"))), F.lit(0)).alias("deleted_rows"),
        F.coalesce(F.sum(F.when(~t_in | ch, F.col("s_rows"))), F.lit(0)).alias("inserted_rows"),
    ).collect()[0].asDict()
    m = {c: int(v) for c, v in row.items()}
    m["target_rows_before"] = int(target_rows_before)
    m["target_rows_after"] = m["target_rows_before"] - m["deleted_rows"] + m["inserted_rows"]
    m["has_new"] = m["new_keys"] > 0
    m["has_changes"] = m["changed_keys"] > 0
    return m


def apply_insert_only(store: MonthStore, src: DataFrame, loaded_at: _dt.datetime, run_id: str,
                      key: tuple[str, ...] = KEY, marker: tuple[str, str] | None = None, work: str | None = None,
                      month_rows: dict[int, int] | None = None, few_keys: bool = False) -> dict:
    """Append the rows of unseen keys into their month partitions; returns the run metrics.

    ``month_rows`` and ``few_keys`` are as in :func:`apply_upsert`.
    """
    work = work or store.new_attempt(run_id)
    if not store.exists():
        store.create()
    k = list(key)
    tgt = store.read()
    s_counts = D.key_counts(src, key, "s_rows")
    # Both sides are reduced to one row per key before they are shuffled, and each is shuffled once.
    stored = tgt.select(*k).join(F.broadcast(src.select(*k).distinct()), k, "left_semi") if few_keys else tgt.select(*k)
    stored = stored.distinct().withColumn("t_rows", F.lit(1).cast("bigint"))
    ledger = s_counts.join(stored, k, "left").withColumn("changed", F.lit(False))
    month_rows = store.month_rows() if month_rows is None else month_rows
    with store.tasks_for(sum(month_rows.values())):
        ledger = save_ledger(ledger.select(*k, F.col("s_rows").cast("bigint").alias("s_rows"), "t_rows", "changed"), f"{work}/keys")
    new = ledger_sets(ledger, key)["new"]
    inserted = stamp(rows_with(src, new, key, few_keys), loaded_at)
    before = sum(month_rows.values())
    full = ledger_metrics(ledger, before)
    metrics = {c: full[c] for c in ("extracted_rows", "source_keys", "new_keys")}
    metrics.update(inserted_rows=full["new_rows"], target_rows_before=before,
                   target_rows_after=before + full["new_rows"], has_new=full["new_keys"] > 0)
    store.write_state_row("insert_only_metrics", metrics, run_id)
    if not metrics["inserted_rows"]:
        _publish_nothing(store, run_id, work, marker)
        return metrics
    staged = f"{work}/staged"
    rows_in = metrics["inserted_rows"]
    store.write_months(inserted, staged, tasks=write_tasks(rows_in), slices=write_slices(rows_in))
    moves, months = store.month_moves(work, staged)
    entry = store.begin_publish(run_id, "files", work, moves=moves, months=months, marker=marker)
    store.finish_publish(entry)
    store.cleanup(work)
    _recount(store, month_rows, months)
    return metrics


def stage_snapshot(store: MonthStore, work: str, snapshot: DataFrame) -> DataFrame:
    """Write the conformed snapshot once for this attempt; later steps read the staged files."""
    return stage_parquet(snapshot, f"{work}/snapshot")


def record_volume(store: MonthStore, lines: DataFrame, at: _dt.datetime, run_id: str, **thresholds) -> dict:
    """Classify the source volume (rows before the join) and record it."""
    row = volume_check(lines, at, **thresholds).collect()[0].asDict()
    row["checked_at"] = row["checked_at"].isoformat()
    store.write_state_row("volume", row, run_id)
    return row


# -- runs ----------------------------------------------------------------------

def run_upsert(spark: SparkSession, lines: DataFrame, accounts: DataFrame, store: MonthStore,
               loaded_at: _dt.datetime, run_id: str | None = None, spec: SyncSpec = SyncSpec(),
               record_columns: bool = False) -> None:
    """Daily upsert: replace stored rows of changed keys, add unseen keys, keep all else."""
    loaded_at = utc(loaded_at)
    run_id = run_id or run_id_for("upsert", loaded_at)
    with store.lock(run_id):
        if store.recover() == run_id:
            return  # the same run had stopped while publishing; it is now complete
        rows = record_volume(store, lines, loaded_at, run_id)["total_count"]
        work = store.new_attempt(run_id)
        snap = conformed_snapshot(lines, accounts, spec.how, max_broadcast_rows=spec.max_broadcast_rows)
        with store.tasks_for(rows):
            src = stage_snapshot(store, work, snap)
            apply_upsert(store, src, loaded_at, run_id, spec, record_columns=record_columns, work=work)


def run_insert_only(spark: SparkSession, lines: DataFrame, accounts: DataFrame, store: MonthStore,
                    loaded_at: _dt.datetime, run_id: str | None = None, how: str = "inner") -> None:
    """Incremental insert-only sync: append rows of unseen keys; never update or delete."""
    loaded_at = utc(loaded_at)
    run_id = run_id or run_id_for("insert", loaded_at)
    with store.lock(run_id):
        if store.recover() == run_id:
            return
        rows = record_volume(store, lines, loaded_at, run_id)["total_count"]
        work = store.new_attempt(run_id)
        with store.tasks_for(rows):
            src = stage_snapshot(store, work, conformed_snapshot(lines, accounts, how))
            apply_insert_only(store, src, loaded_at, run_id, work=work)


def refresh_state_path(store: MonthStore, dataset: str) -> str:
    return f"{store.state_dir('refresh_state')}/{dataset}.json"


def refresh_state_text(run_at: _dt.datetime, written_at: _dt.datetime | None = None) -> str:
    """The JSON state document saved after a published full refresh."""
    written_at = written_at or _dt.datetime.now(_dt.timezone.utc)
    return json.dumps({
        "last_resync_date": run_at.replace(tzinfo=None).strftime("%Y-%m-%dT%H:%M:%S"),
        "updated_at": written_at.isoformat(),
    })


def run_full_refresh(spark: SparkSession, lines: DataFrame, accounts: DataFrame, store: MonthStore,
                     run_at: _dt.datetime, run_id: str | None = None, dataset: str = "sales_main",
                     how: str = "inner", allow_empty: bool = False, save_state: bool = True) -> None:
    """Rebuild the table from the snapshot in a staging folder and swap it in.

    The old table stays in place until the new one is complete, is restored if
    the swap fails, and the refresh state is saved only after the swap.
    """
    run_at = utc(run_at)
    run_id = run_id or run_id_for("full", run_at)
    with store.lock(run_id):
        if store.recover() == run_id:
            return
        rows = record_volume(store, lines, run_at, run_id)["total_count"]
        snap = stamp(conformed_snapshot(lines, accounts, how), run_at)
        work = store.new_attempt(run_id)
        staged = f"{work}/staged"
        written = store.write_months(snap, staged, slices=write_slices(rows))
        if not written and not allow_empty:
            raise RuntimeError("the snapshot is empty; pass allow_empty=True to publish an empty table")
        store.fs.mkdirs(staged)
        if not store.exists():
            store.create()
        marker = (refresh_state_path(store, dataset), refresh_state_text(run_at)) if save_state else None
        entry = store.begin_publish(run_id, "swap", work, marker=marker)
        store.finish_publish(entry)


def run_first_load(spark: SparkSession, lines: DataFrame, accounts: DataFrame, store: MonthStore,
                   loaded_at: _dt.datetime, run_id: str | None = None, how: str = "left") -> None:
    """Create a missing (or load an empty) table with the whole snapshot."""
    if store.exists() and store.months():
        raise RuntimeError("the table already holds rows; run a sync instead")
    run_full_refresh(spark, lines, accounts, store, loaded_at, run_id or run_id_for("first", utc(loaded_at)),
                     how=how, allow_empty=True, save_state=False)


def decide_latest_run(runs: DataFrame, dataset: str, saved_state: str | None = None) -> dict:
    """The latest scheduled run of ``dataset`` and its refresh decision (one row).

    The last refresh comes from ``saved_state``, the document that a full refresh
    left behind, or without one from the run's own record.
    """
    mine = runs.filter(F.col("dataset") == dataset)
    latest = mine.orderBy(F.col("run_at").desc(), F.col("run_id").desc()).limit(1)
    last = last_refresh(F.col("state_json") if saved_state is None else F.lit(saved_state))
    mode, reason, days = refresh_decision(F.col("force"), F.col("run_at"), last)
    rows = latest.select("run_id", "dataset", "run_at", mode.alias("mode"), reason.alias("reason"),
                         days.alias("days_since")).collect()
    if not rows:
        raise RuntimeError(f"no scheduled run of {dataset}")
    return rows[0].asDict()


def run_scheduled(spark: SparkSession, runs: DataFrame, lines: DataFrame, accounts: DataFrame,
                  store: MonthStore, dataset: str = "sales_main") -> dict:
    """Decide full refresh or incremental insert for the latest run, record it, run it."""
    decision = decide_latest_run(runs, dataset, store.fs.read_text(refresh_state_path(store, dataset)))
    run_at = utc(decision["run_at"])
    run_id = run_id_for(decision["mode"], run_at)
    record = {k: v for k, v in decision.items() if k != "run_id"}
    record.update(scheduled_run_id=decision["run_id"], run_at=decision["run_at"].isoformat())
    store.write_state_row("decisions", record, run_id)
    if decision["mode"] == "full":
        run_full_refresh(spark, lines, accounts, store, run_at, run_id, dataset)
    else:
        run_insert_only(spark, lines, accounts, store, run_at, run_id)
    return decision


def source_at(lines: DataFrame, feed: DataFrame, at: _dt.datetime, key: tuple[str, ...] = KEY) -> DataFrame:
    """The source as known at a given time: for every key all rows of its latest delivery.

    The first delivery are the ``lines``; each extract of the ``feed`` that had arrived by then is a later one.
    Keys are compared as delivered, and missing parts are equal.  Only keys of the feed are grouped; all
    other lines pass unchanged.
    """
    arrived = feed.where(F.col("extracted_at") <= F.lit(utc(at)))
    latest = arrived.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.max("extract_no").alias("_latest"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
    newest = arrived.join(latest, same & (F.col("extract_no") == F.col("_latest")), "left_semi")
    perhaps, others = split(lines, latest.select(*[F.col(f"_{c}").alias(c) for c in key]), key, nulls_match=True)
    return others.unionByName(perhaps.join(latest, same, "left_anti")).unionByName(newest.select(*lines.columns))


def run_series(spark: SparkSession, times: list[_dt.datetime], lines: DataFrame, feed: DataFrame, accounts: DataFrame,
               store: MonthStore, dataset: str = "sales_main") -> list[dict]:
    """The scheduled syncs of a table at the given times, in order, each over the source as it was then.

    Each run reads the saved refresh state anew, decides between full refresh and incremental insert, and records
    its mode and reason.  Returns the decisions.
    """
    decisions = []
    for n, at in enumerate(times, 1):
        run = spark.createDataFrame([(n, dataset, at.replace(tzinfo=None), None, None)], RUNS_SCHEMA)
        decisions.append(run_scheduled(spark, run, source_at(lines, feed, at), accounts, store, dataset))
    return decisions


def delete_keys(store: MonthStore, keys: DataFrame, run_id: str, key: tuple[str, ...] = KEY) -> None:
    """Remove every stored row whose key is listed, rewriting only the months that hold them."""
    with store.lock(run_id):
        if store.recover() == run_id:
            return
        tgt = store.read()
        month_rows, hits = store.month_plan(tgt, keys, key)
        if not hits:
            return
        work = store.new_attempt(run_id)
        staged = f"{work}/staged"
        unmoved, strays = store.survivors(tgt, hits, keys, key)
        store.write_months(strays, staged, unmoved=unmoved, unmoved_rows=sum(month_rows[m] for m in hits))
        moves, months = store.month_moves(work, staged, hits)
        store.finish_publish(store.begin_publish(run_id, "files", work, moves=moves, months=months))
        store.cleanup(work)


def recluster(store: MonthStore, run_id: str) -> None:
    """Rewrite the whole table partitioned by month and sorted; swap when complete."""
    with store.lock(run_id):
        if store.recover() == run_id:
            return
        work = store.new_attempt(run_id)
        staged = f"{work}/staged"
        store.write_months(store.read(), staged, slices=write_slices(max(store.month_rows().values(), default=0)))
        store.fs.mkdirs(staged)
        entry = store.begin_publish(run_id, "swap", work)
        store.finish_publish(entry)
