"""A week of scheduled syncs, refresh by difference, line history, loads that change nothing, and undo of the right load."""

import datetime as dt
import json

import pandas as pd

from tablesync.plans import corrections, difference, history, jobs
from tablesync.plans import runs as R
from tablesync.plans.store import MonthStore, workspace
from tablesync.plans.versions import VersionedStore
from tablesync.spec import FEED_SCHEMA
from tests import brute_force as ref
from tests.duckdb_check import dataset_dir, frames_equal
from tests.helpers import accounts_df, line, lines_df, stored, target_df

NOW = dt.datetime(2025, 12, 1, 5, 15, tzinfo=dt.timezone.utc)
KEYS = ["account_id", "document_id", "line_id"]


def new_store(spark, rows, name):
    store = MonthStore(spark, workspace(spark, name) + "/t")
    store.adopt(target_df(spark, rows))
    return store


def held(store):
    return sorted(map(tuple, store.read().collect()))


def test_a_week_of_scheduled_syncs(spark):
    folder = dataset_dir("sf0.01")
    lines, extracts, accounts, table = (ref.read(folder, n) for n in ("shop_lines", "line_feed", "shop_accounts", "shop_target"))
    everything = pd.concat([lines.assign(extract_no=0, extracted_at=pd.Timestamp(0, tz="UTC")), extracts], ignore_index=True)
    for day in range(2, 9):
        at = pd.Timestamp(f"2025-12-{day:02d} 13:15", tz="UTC")
        known = everything[everything.extracted_at <= at]
        latest = known.groupby(KEYS, dropna=False).extract_no.transform("max")
        source = ref.conform(ref.enrich(known[known.extract_no == latest][lines.columns], accounts, "inner"))
        table = ref.stamp(source, at) if day == 4 else ref.insert_only(source, table, at)
    got = jobs.scheduled_series_run(spark, folder).toPandas()
    ok, message = frames_equal(got, table[list(got.columns)])
    assert ok, message


def test_the_source_at_a_time_holds_the_latest_delivery_of_each_key(spark):
    lines = lines_df(spark, [line(doc=1), line(doc=1), line(doc=2), line(doc=None, title="no document")])
    rows = [(1, NOW, line(doc=1, title="later")), (2, NOW + dt.timedelta(days=1), line(doc=2, title="too late")),
            (1, NOW, line(doc=None, title="sent again")), (1, NOW, line(doc=None, title="twice"))]
    arriving = spark.createDataFrame([(n, at, *[r[f.name] for f in FEED_SCHEMA.fields[2:]]) for n, at, r in rows], FEED_SCHEMA)
    found = R.source_at(lines, arriving, NOW).select("document_id", "item_title").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, "later"), (2, "item"), (None, "sent again"), (None, "twice")], key=str)


def test_each_run_of_a_series_reads_the_saved_state(spark):
    store = new_store(spark, [stored(doc=1)], "series")
    times = [dt.datetime(2025, 3, day, 13, 15, tzinfo=dt.timezone.utc) for day in (2, 3)] + [
        dt.datetime(2025, 4, day, 13, 15, tzinfo=dt.timezone.utc) for day in (1, 2)]
    decisions = R.run_series(spark, times, lines_df(spark, [line(doc=1), line(doc=2)]), spark.createDataFrame([], FEED_SCHEMA),
                             accounts_df(spark), store)
    assert [(d["mode"], d["reason"]) for d in decisions] == [
        ("full", "no_state"), ("incremental", "none"), ("full", "first_day"), ("incremental", "none")]
    state = json.loads(store.fs.read_text(R.refresh_state_path(store, "sales_main")))
    assert state["last_resync_date"] == "2025-04-01T13:15:00"


def test_undo_of_a_load_without_changes_keeps_the_load_before(spark):
    store, lines = new_store(spark, [stored(doc=1)], "undo-same"), lines_df(spark, [line(doc=1, cost_total=70), line(doc=2)])
    R.run_upsert(spark, lines, accounts_df(spark), store, NOW)
    loaded = held(store)
    R.run_upsert(spark, lines, accounts_df(spark), store, NOW + dt.timedelta(days=1))
    assert corrections.undo_last_load(store, "undo") == R.run_id_for("upsert", NOW + dt.timedelta(days=1))
    assert held(store) == loaded


def test_refresh_by_difference_keeps_the_oldest_equal_rows_and_settles(spark):
    early, late = NOW - dt.timedelta(days=300), NOW - dt.timedelta(days=200)
    old = dt.datetime(2024, 1, 5)
    rows = [stored(doc=1, created_at=late), stored(doc=1, created_at=early), stored(doc=2, created_at=early), stored(doc=3, sold_at=old)]
    store = new_store(spark, rows, "difference")
    lines = lines_df(spark, [line(doc=1), line(doc=2), line(doc=2), line(doc=4)])
    untouched = None
    for day in range(2):
        difference.refresh_by_difference(spark, lines, accounts_df(spark), store, NOW + dt.timedelta(days=day))
        now = sorted((r.document_id, r.created_at.astimezone(dt.timezone.utc)) for r in store.read().collect())
        assert now == [(1, early), (2, early), (2, NOW), (4, NOW)]
        files = store.data_files(store.month_dir(store.data, 202503))
        assert untouched in (None, files)  # the second refresh finds nothing to write
        untouched = files
    assert store.months() == [202503]
    assert "2025-12-02T05:15:00" in store.fs.read_text(R.refresh_state_path(store, "sales_main"))


def test_line_history_starts_a_version_only_when_the_rows_change(spark):
    lines = lines_df(spark, [line(doc=1), line(doc=1), line(doc=None)])
    sent = [(1, line(doc=1)), (2, line(doc=1, title="new")), (2, line(doc=1)), (3, line(doc=1)), (3, line(doc=None, title=None)), (4, line(doc=1))]
    at = [NOW + dt.timedelta(hours=n) for n in range(5)]
    arriving = spark.createDataFrame([(n, at[n], *[r[f.name] for f in FEED_SCHEMA.fields[2:]]) for n, r in sent], FEED_SCHEMA)
    found = history.line_history(lines, arriving, at[0]).select("document_id", "item_title", "from_delivery", "to_delivery").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, "item", 0, 2), (1, "item", 2, 3), (1, "new", 2, 3), (1, "item", 3, None), (None, "item", 0, 3), (None, None, 3, None)], key=str)


def test_versioned_table_equals_the_plain_one_after_each_kind_of_load(spark):
    rows = [stored(doc=1), stored(doc=2, sold_at=dt.datetime(2024, 1, 5)), stored(doc=3, sold_at=dt.datetime(2024, 2, 5))]
    plain = new_store(spark, rows, "plain")
    table = VersionedStore(spark, workspace(spark, "versions") + "/t")
    table.adopt(target_df(spark, rows))
    first, content = table.read(), held(table)
    lines = lines_df(spark, [line(doc=1, cost_total=70), line(doc=2, cost_total=70), line(doc=4), line(doc=5, sold_at=dt.datetime(2023, 1, 5))])
    more, accounts = lines_df(spark, [line(doc=6)]), accounts_df(spark)
    for store in (plain, table):
        R.run_upsert(spark, lines, accounts, store, NOW)
    second, after = table.read(), held(table)
    assert after == held(plain) and table.months() == [202301, 202402, 202503]
    for store in (plain, table):
        R.run_insert_only(spark, more, accounts, store, NOW)
    assert held(table) == held(plain) and table.month_rows() == plain.month_rows()
    for store in (plain, table):
        R.run_full_refresh(spark, lines, accounts, store, NOW)
    assert held(table) == held(plain)
    assert sorted(map(tuple, first.collect())) == content and sorted(map(tuple, second.collect())) == after
