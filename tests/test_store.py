"""Storage behaviour: touched months only, restartable publish, swap and restore, stream restarts."""

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from tablesync.operators.enrich import conformed_snapshot
from tablesync.plans import jobs
from tablesync.plans import runs as R
from tablesync.plans.store import MonthStore, TableBusy, workspace
from tablesync.spec import SyncSpec
from tests.helpers import accounts_df, line, lines_df, stored, target_df

NOW = dt.datetime(2025, 12, 1, 5, 15, tzinfo=dt.timezone.utc)
JAN, FEB, MAR = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5), dt.datetime(2024, 3, 5)


def new_store(spark, rows, name="store"):
    store = MonthStore(spark, workspace(spark, name) + "/sales")
    store.adopt(target_df(spark, rows))
    return store


def multiset(df):
    return sorted(tuple(r) for r in df.drop("created_at").collect())


def test_upsert_rewrites_only_files_with_changed_rows(spark):
    store = new_store(spark, [stored(doc=1, sold_at=JAN), stored(doc=2, sold_at=FEB)])
    feb_files = store.fs.children(store.month_dir(store.data, 202402))
    src = lines_df(spark, [line(doc=1, cost_total=50, sold_at=JAN), line(doc=2, sold_at=FEB)])
    R.run_upsert(spark, src, accounts_df(spark), store, NOW)
    assert store.fs.children(store.month_dir(store.data, 202402)) == feb_files
    assert store.read().filter(F.col("document_id") == 1).collect()[0].cost_total == 50.0


def test_stopped_publish_is_rolled_forward(spark):
    rows = [stored(doc=1, sold_at=JAN), stored(doc=2, sold_at=FEB), stored(doc=3, sold_at=MAR)]
    src = lines_df(spark, [line(doc=d, cost_total=70, sold_at=s) for d, s in ((1, JAN), (2, FEB), (3, MAR))])
    clean = new_store(spark, rows, "clean")
    R.run_upsert(spark, src, accounts_df(spark), clean, NOW)

    store = new_store(spark, rows, "stopped")
    run_id = R.run_id_for("upsert", NOW)
    snap = R.stage_snapshot(store, store.new_attempt(run_id), conformed_snapshot(src, accounts_df(spark)))
    finish = store.finish_publish

    def stop_after_one_month(entry):
        store.apply_moves(entry, 2)
        raise KeyboardInterrupt

    store.finish_publish = stop_after_one_month
    with pytest.raises(KeyboardInterrupt):
        R.apply_upsert(store, snap, NOW, run_id)
    store.finish_publish = finish
    assert store.pending() is not None
    R.run_upsert(spark, src, accounts_df(spark), store, NOW, run_id)
    assert store.pending() is None
    assert multiset(store.read()) == multiset(clean.read())


def test_failed_swap_restores_the_old_table(spark):
    store = new_store(spark, [stored(doc=1)], "swap")
    staged = f"{store.run_dir('broken')}/staged"
    entry = {"staged": staged, "trash": f"{store.run_dir('broken')}/trash"}
    store.fs.mkdirs(staged)
    original = store.fs.rename
    calls = []

    def failing_rename(src, dst):
        calls.append(src)
        if src == staged:
            raise OSError("disk gone")
        original(src, dst)

    store.fs.rename = failing_rename
    with pytest.raises(OSError):
        store._swap(entry)
    store.fs.rename = original
    assert store.read().count() == 1


def test_one_run_at_a_time(spark):
    store = new_store(spark, [stored(doc=1)], "lock")
    with store.lock("first"):
        with pytest.raises(TableBusy):
            with store.lock("second"):
                pass


def test_recluster_keeps_rows_and_sorts_files(spark):
    rows = [stored(doc=d, line_id=d, sold_at=dt.datetime(2024, 1, 28 - d)) for d in range(1, 6)]
    store = MonthStore(spark, workspace(spark, "recluster") + "/sales")
    store.adopt(target_df(spark, rows), cluster=False)
    R.recluster(store, "recluster-test")
    assert multiset(store.read()) == multiset(target_df(spark, rows))
    files = [f for f in store.fs.children(store.month_dir(store.data, 202401)) if f.endswith(".parquet")]
    for f in files:
        got = spark.read.parquet(f"{store.month_dir(store.data, 202401)}/{f}").select("sold_at").collect()
        assert [r.sold_at for r in got] == sorted(r.sold_at for r in got)


def test_view_swap_publishes_complete_versions_only(spark):
    from tablesync.plans.swap import build_version, current_version, publish_version

    root = workspace(spark, "versions-test")
    old = build_version(root, spark, target_df(spark, [stored(doc=1), stored(doc=2)]), "v1")
    publish_version(spark, "sales_swap_test", old.data)
    before = spark.table("sales_swap_test")
    assert before.count() == 2
    new = build_version(root, spark, target_df(spark, [stored(doc=3)]), "v2")
    assert spark.table("sales_swap_test").count() == 2  # building the new version changes nothing for readers
    publish_version(spark, "sales_swap_test", new.data)
    assert current_version(spark, "sales_swap_test") == new.data
    assert [r.document_id for r in spark.table("sales_swap_test").collect()] == [3]
    assert old.read().count() == 2  # the superseded version stays for readers still scanning it


def test_text_staging_keeps_every_value(spark):
    from tablesync.sources.snapshot import stage_text
    from tablesync.spec import STORED_SCHEMA

    # Made-up values chosen to break naive CSV handling.
    odd = stored(doc=1, title=' "quoted", with comma\nand a line break ', name="", item_code="0000948",
                 doc_number=" a ", account_id="ACC-0007'B")
    rows = [tuple(odd[f.name] for f in STORED_SCHEMA.fields)]
    df = spark.createDataFrame(rows, STORED_SCHEMA)
    back = stage_text(df, workspace(spark, "csv") + "/snap")
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in df.collect()]


def test_undo_restores_the_table_also_after_a_stop(spark):
    from tablesync.plans.corrections import undo_last_load

    rows = [stored(doc=1, sold_at=JAN), stored(doc=2, sold_at=JAN), stored(doc=3, sold_at=FEB)]
    src = lines_df(spark, [line(doc=1, cost_total=70, sold_at=JAN), line(doc=8, sold_at=FEB), line(doc=9, sold_at=MAR)])
    store = new_store(spark, rows, "undo")
    before = sorted(map(tuple, store.read().collect()))
    R.run_upsert(spark, src, accounts_df(spark), store, NOW)
    assert store.months() == [202401, 202402, 202403]
    finish = store.finish_publish

    def stop(entry):
        store.apply_moves(entry, 2)
        raise KeyboardInterrupt

    store.finish_publish = stop
    with pytest.raises(KeyboardInterrupt):
        undo_last_load(store, "undo-1")
    store.finish_publish = finish
    for run_id in ("undo-1", "undo-2"):  # the second one finds nothing left to undo
        undo_last_load(store, run_id)
        assert sorted(map(tuple, store.read().collect())) == before
        assert sorted(store.months()) == [202401, 202402]


def test_written_rows_are_computed_once_and_sorted_in_each_file(spark):
    store = new_store(spark, [], "once")
    seen = spark.sparkContext.accumulator(0)

    def count(title):
        seen.add(1)
        return title

    rows = target_df(spark, [stored(doc=d, sold_at=dt.datetime(2024, 1 + d % 3, 1 + d * 7 % 28)) for d in range(60)])
    path = store.new_attempt("once") + "/staged"
    store.write_months(rows.withColumn("item_title", F.udf(count, "string")("item_title")), path, tasks=2, slices=2)
    assert seen.value == 60
    back = spark.read.parquet(path).select("sold_at", F.input_file_name().alias("f"), F.monotonically_increasing_id().alias("i"))
    files = {}
    for r in sorted(back.collect(), key=lambda r: r.i):
        files.setdefault(r.f, []).append(r.sold_at)
    assert len(files) >= 3 and all(v == sorted(v) for v in files.values())


def test_rows_that_stay_in_a_rewritten_month_are_not_shuffled(spark):
    store = new_store(spark, [stored(doc=d, sold_at=JAN + dt.timedelta(days=d * 7 % 20)) for d in range(40)], "stay")
    dealt = []
    clustered = store.clustered

    def watch(df, *args):
        dealt.append(df.count())
        return clustered(df, *args)

    store.clustered = watch
    R.run_upsert(spark, lines_df(spark, [line(doc=1, cost_total=70, sold_at=JAN)]), accounts_df(spark), store, NOW)
    assert dealt == [1]
    rows = store.read().withColumn("file", F.input_file_name()).collect()
    assert sorted((r.document_id, r.cost_total) for r in rows) == [(d, 70.0 if d == 1 else 20.0) for d in range(40)]
    for file in {r.file for r in rows}:
        times = [r.sold_at for r in rows if r.file == file]
        assert times == sorted(times)


def test_heavily_changed_month_is_swapped_whole_and_restart_is_safe(spark):
    rows = [stored(doc=d, sold_at=JAN) for d in range(1, 5)] + [stored(doc=9, sold_at=FEB)]
    src = lines_df(spark, [line(doc=d, cost_total=70, sold_at=JAN) for d in range(1, 4)])
    clean = new_store(spark, rows, "whole-clean")
    R.run_upsert(spark, src, accounts_df(spark), clean, NOW)
    tgt = clean.read()
    assert sorted(r.cost_total for r in tgt.filter(F.col("sale_month") == 202401).collect()) == [20.0, 70.0, 70.0, 70.0]

    store = new_store(spark, rows, "whole-stopped")
    run_id = R.run_id_for("upsert", NOW)
    snap = R.stage_snapshot(store, store.new_attempt(run_id), conformed_snapshot(src, accounts_df(spark)))
    finish = store.finish_publish

    def stop_after_first_move(entry):
        store.apply_moves(entry, 1)  # the live month has gone to trash, the new one is not in place
        raise KeyboardInterrupt

    store.finish_publish = stop_after_first_move
    with pytest.raises(KeyboardInterrupt):
        R.apply_upsert(store, snap, NOW, run_id)
    store.finish_publish = finish
    R.run_upsert(spark, src, accounts_df(spark), store, NOW, run_id)
    assert multiset(store.read()) == multiset(clean.read())
    store.recover()  # nothing pending: repeating recovery changes nothing
    assert multiset(store.read()) == multiset(clean.read())


def test_failed_full_refresh_writes_no_refresh_state(spark):
    store = new_store(spark, [stored(doc=1)], "state-fail")
    with pytest.raises(RuntimeError):
        R.run_full_refresh(spark, lines_df(spark, []), accounts_df(spark), store, NOW, dataset="sales_main")
    assert not store.fs.exists(R.refresh_state_path(store, "sales_main"))
    R.run_full_refresh(spark, lines_df(spark, [line()]), accounts_df(spark), store, NOW, run_id="second",
                       dataset="sales_main")
    assert '"last_resync_date": "2025-12-01T05:15:00"' in store.fs.read_text(R.refresh_state_path(store, "sales_main"))


def test_scheduled_run_records_its_decision(spark):
    store = new_store(spark, [stored(doc=1)], "scheduled")
    # Made-up schedule: the latest run of the dataset is forced.
    runs = spark.createDataFrame(
        [(1, "sales_main", dt.datetime(2025, 12, 3, 5, 15), False, '{"last_resync_date": "2025-12-01T05:15:00"}'),
         (2, "sales_main", dt.datetime(2025, 12, 3, 7, 15), True, None),
         (3, "other", dt.datetime(2025, 12, 9, 7, 15), False, None)],
        "run_id long, dataset string, run_at timestamp_ntz, force boolean, state_json string")
    decision = R.run_scheduled(spark, runs, lines_df(spark, [line(doc=5)]), accounts_df(spark), store)
    assert (decision["run_id"], decision["mode"], decision["reason"]) == (2, "full", "forced")
    recorded = store.read_state("decisions", "scheduled_run_id long, dataset string, mode string, reason string, run_id string",
                                "json").collect()
    assert [(r.scheduled_run_id, r.mode, r.reason) for r in recorded] == [(2, "full", "forced")]
    assert [r.document_id for r in store.read().collect()] == [5]


def test_all_column_upsert_records_changed_keys_per_column(spark):
    from tablesync.spec import SyncSpec

    store = new_store(spark, [stored(doc=1, title="old"), stored(doc=2), stored(doc=3, cost_total=20.0)], "allcols")
    src = lines_df(spark, [line(doc=1, title="new"), line(doc=2), line(doc=3, cost_total=25)])
    R.run_upsert(spark, src, accounts_df(spark), store, NOW, spec=SyncSpec().all_columns(), record_columns=True)
    recorded = {r.document_id: sorted(r.changed_columns) for r in store.read_state("changed_columns").collect()}
    assert recorded == {1: ["item_title"], 3: ["cost_total"]}
    assert {r.document_id: r.item_title for r in store.read().collect()}[1] == "new"


def leave_lock(store, seconds_ago, run_id="dead"):
    """The lock file that a run leaves behind when its process dies."""
    store.fs.create_new(store.lock_path, json.dumps(
        {"run_id": run_id, "owner": "gone", "renewed": time.time() - seconds_ago}))


def test_lock_of_a_dead_run_is_taken_over_and_its_publish_finished(spark):
    src = lines_df(spark, [line(doc=1, cost_total=70, sold_at=JAN), line(doc=2, cost_total=70, sold_at=FEB)])
    store = new_store(spark, [stored(doc=1, sold_at=JAN), stored(doc=2, sold_at=FEB)], "dead")
    finish = store.finish_publish

    def die(entry):
        store.apply_moves(entry, 1)
        raise KeyboardInterrupt

    store.finish_publish = die
    with pytest.raises(KeyboardInterrupt):
        R.run_upsert(spark, src, accounts_df(spark), store, NOW)
    store.finish_publish = finish
    leave_lock(store, 3600)
    later = lines_df(spark, [line(doc=3, sold_at=MAR)])
    R.run_upsert(spark, later, accounts_df(spark), store, NOW + dt.timedelta(hours=2))
    assert sorted((r.document_id, r.cost_total) for r in store.read().collect()) == [(1, 70.0), (2, 70.0), (3, 20.0)]
    assert not store.fs.exists(store.lock_path)


def test_second_run_during_a_publish_changes_nothing(spark):
    store = new_store(spark, [stored(doc=1, sold_at=JAN)], "busy")
    leave_lock(store, 0, "alive")
    store.fs.write_text(store.journal, "{}")  # a publish in progress, which must not be touched
    run = R.run_id_for("upsert", NOW)
    for start in (lambda: R.run_upsert(spark, lines_df(spark, [line()]), accounts_df(spark), store, NOW),
                  lambda: R.delete_keys(store, store.read().select("account_id", "document_id", "line_id"), run)):
        with pytest.raises(TableBusy):
            start()
    assert store.fs.read_text(store.journal) == "{}"
    assert store.months() == [202401]


def test_a_living_run_renews_its_lock(spark):
    store = new_store(spark, [stored(doc=1, sold_at=JAN)], "renew")
    store.lock_seconds = 1
    with store.lock("long"):
        time.sleep(2.5)
        with pytest.raises(TableBusy):
            with store.lock("other"):
                pass


def test_a_run_can_read_its_lock_while_renewing_it(spark):
    store = new_store(spark, [stored(doc=1, sold_at=JAN)], "renew-read")
    store.lock_seconds = 0.01
    with store.lock("long"):
        end = time.time() + 4
        while time.time() < end:
            assert store._lock_state()["owner"] == store._owner


def test_a_half_written_lock_is_busy_at_first_and_taken_over_later(spark):
    store = new_store(spark, [stored(doc=1, sold_at=JAN)], "torn")
    leave_lock(store, 0)
    with open(store.lock_path.removeprefix("file:"), "r+") as f:
        f.write("[")  # its check sum no longer fits
    with pytest.raises(TableBusy):
        with store.lock("early"):
            pass
    store.lock_seconds = 0.5
    time.sleep(1)
    with store.lock("late"):
        assert store._lock_state()["run_id"] == "late"


def test_backfill_honours_exact_columns(spark):
    store = new_store(spark, [stored(doc=1, sold_at=JAN, title="old")], "exact")
    jobs.run_backfill(spark, lines_df(spark, [line(doc=1, sold_at=JAN, title="new")]), accounts_df(spark), store, NOW,
                      SyncSpec(exact=("item_title",)))
    assert [r.item_title for r in store.read().collect()] == ["new"]


def test_scheduled_run_reads_the_state_that_a_full_refresh_saved(spark):
    store = new_store(spark, [stored(doc=1, sold_at=JAN)], "scheduled")
    src = lines_df(spark, [line(doc=2, sold_at=FEB)])
    R.run_full_refresh(spark, src, accounts_df(spark), store, dt.datetime(2025, 11, 20), dataset="sales_main")
    runs = spark.createDataFrame([(1, "sales_main", dt.datetime(2025, 12, 5, 5, 15), False, None)],
                                 "run_id long, dataset string, run_at timestamp_ntz, force boolean, state_json string")
    decision = R.run_scheduled(spark, runs, lines_df(spark, [line(doc=3, sold_at=MAR)]), accounts_df(spark), store)
    assert (decision["mode"], decision["days_since"]) == ("incremental", 15)
    assert sorted(r.document_id for r in store.read().collect()) == [2, 3]


def test_staged_snapshot_goes_once_the_run_is_published(spark):
    store = new_store(spark, [stored(doc=1, sold_at=JAN)], "staged")
    R.run_upsert(spark, lines_df(spark, [line(doc=2, sold_at=FEB)]), accounts_df(spark), store, NOW)
    run = store.run_dir(R.run_id_for("upsert", NOW))
    assert all("snapshot" not in store.fs.children(f"{run}/{a}") for a in store.fs.children(run))


def test_hot_stored_key_is_counted_before_its_shuffle(spark):
    store = new_store(spark, [stored(doc=1, sold_at=JAN)], "hot")
    plan = R.upsert_ledger(conformed_snapshot(lines_df(spark, [line()]), accounts_df(spark)), store.read())
    text = plan._jdf.queryExecution().executedPlan().toString()
    scan = text.index("FileScan parquet")
    assert "partial_count" in text[text.rindex("Exchange", 0, scan):scan]


def test_more_stored_rows_are_sorted_by_more_tasks(spark, monkeypatch):
    rows = [stored(doc=d, sold_at=dt.datetime(2022 + m // 12, 1 + m % 12, 5)) for m in range(48) for d in (2 * m, 2 * m + 1)]
    store = new_store(spark, rows, "tasks")
    monkeypatch.setattr("tablesync.plans.store.ROWS_PER_WRITE_TASK", 2, raising=False)
    changed = lines_df(spark, [line(doc=2 * m, cost_total=70, sold_at=dt.datetime(2022 + m // 12, 1 + m % 12, 5)) for m in range(48)])
    R.run_upsert(spark, changed, accounts_df(spark), store, NOW)
    kept = store.read().where("cost_total = 20").select("document_id", F.input_file_name().alias("file")).collect()
    assert sorted(r.document_id for r in kept) == list(range(1, 96, 2))
    assert len({r.file.rsplit("/", 1)[1].split("-")[1] for r in kept}) == 48  # files are numbered by task
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_months_written_side_by_side_keep_all_rows(spark):
    store = MonthStore(spark, workspace(spark, "adopt") + "/sales")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    rows = [stored(doc=d, sold_at=dt.datetime(2024, 1 + d % 12, 5)) for d in range(30)]
    store.adopt(target_df(spark, rows).coalesce(1), cluster=False)
    assert multiset(store.read()) == multiset(target_df(spark, rows))
    assert len(store.months()) == 12
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_keys_of_more_rows_are_compared_by_more_tasks(spark, monkeypatch):
    store = new_store(spark, [stored(doc=d, sold_at=JAN) for d in range(300)], "key-tasks")
    monkeypatch.setattr("tablesync.plans.store.ROWS_PER_WRITE_TASK", 1, raising=False)
    seen, save = [], R.save_ledger

    def watch(ledger, path):
        seen.append(spark.conf.get("spark.sql.files.minPartitionNum", None))
        return save(ledger, path)

    monkeypatch.setattr(R, "save_ledger", watch)
    R.run_upsert(spark, lines_df(spark, [line(doc=1, cost_total=70, sold_at=JAN)]), accounts_df(spark), store, NOW)
    R.run_insert_only(spark, lines_df(spark, [line(doc=400, sold_at=JAN)]), accounts_df(spark), store, NOW)
    assert seen == ["300", "300"]
    assert store.read().count() == 301
