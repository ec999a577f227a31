"""Queries without result SQL, against brute-force Python versions or exact bounds."""

import datetime as dt

import pandas as pd
import pytest

from tablesync.plans import jobs, reports
from tests import brute_force as ref
from tests.duckdb_check import dataset_dir, duck, frames_equal

RUN_TIME = pd.Timestamp("2025-12-01 05:15:00", tz="UTC")


def test_approximate_key_counts_within_five_percent(spark):
    folder = dataset_dir("sf0.01")
    con = duck(folder)
    est = reports.approx_key_count(spark, folder).toPandas().iloc[0]
    exact = con.execute(reports.EXACT_KEY_COUNT_SQL).df().iloc[0]
    for c in ("source_keys_est", "target_keys_est"):
        assert abs(est[c] - exact[c]) <= 0.05 * exact[c]
    got = reports.approx_month_key_counts(spark, folder).toPandas().set_index("sale_month").sort_index()
    want = con.execute(reports.EXACT_MONTH_KEY_COUNTS_SQL).df().set_index("sale_month").sort_index()
    assert list(got.index) == list(want.index)
    for c in ("source_keys_est", "target_keys_est"):
        assert ((got[c] - want[c]).abs() <= 0.05 * want[c]).all()
        assert ((want[c] == 0) == (got[c] == 0)).all()


def test_scheduled_run_follows_the_decision(spark):
    folder = dataset_dir("sf0.01")
    runs = ref.read(folder, "refresh_runs")
    main = runs[runs.dataset == "sales_main"].sort_values(["run_at", "run_id"]).iloc[-1]
    force = None if pd.isna(main.force) else bool(main.force)
    mode = ref.decide(force, main.run_at, main.state_json)[0]
    loaded = pd.Timestamp(main.run_at).tz_localize("UTC")
    lines, acc, T = ref.read(folder, "shop_lines"), ref.read(folder, "shop_accounts"), ref.read(folder, "shop_target")
    S = ref.conform(ref.enrich(lines, acc, "inner"))
    want = ref.stamp(S, loaded) if mode == "full" else ref.insert_only(S, T, loaded)
    got = jobs.scheduled_sync_run(spark, folder).toPandas()
    ok, msg = frames_equal(got, want[list(got.columns)])
    assert ok, msg
