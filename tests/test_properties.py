"""Properties of change detection and the upsert on generated rows."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablesync.functions.keys import is_close
from tablesync.operators.diff import changed_keys
from tablesync.operators.sync import upsert
from tablesync.spec import STORED_SCHEMA
from tests.helpers import SOLD, stored, target_df

NOW = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
costs = st.one_of(
    st.sampled_from([0.0, -0.0, 100.0, 100.01, 100.02, 1e9, 1e9 + 0.5, float("inf"), float("-inf"), float("nan")]),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda v: round(v, 2)),
)
rows = st.lists(st.tuples(st.integers(1, 4), costs), max_size=12)


def close_py(s, t):
    same = s == t or (math.isnan(s) and math.isnan(t))
    return same or (math.isfinite(t) and abs(s - t) <= 0.01 + 1e-9 * abs(t))


def source_df(spark, pairs):
    data = []
    for doc, cost in pairs:
        r = stored(doc=doc, cost_price=0.0, cost_total=cost)
        data.append(tuple(r[f.name] for f in STORED_SCHEMA.fields))
    return spark.createDataFrame(data, STORED_SCHEMA)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(src=rows, tgt=rows)
def test_changed_keys_equal_the_pairwise_rule(spark, src, tgt):
    S = source_df(spark, src)
    T = target_df(spark, [stored(doc=d, cost_price=0.0, cost_total=c) for d, c in tgt])
    got = {r.document_id for r in changed_keys(S, T).collect()}
    want = {ds for ds, s in src for dt_, t in tgt if ds == dt_ and not close_py(s, t)}
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(pairs=st.lists(st.tuples(st.integers(1, 50), costs.filter(lambda v: math.isfinite(v))), max_size=10,
                      unique_by=lambda p: p[0]),
       stored_pairs=st.lists(st.tuples(st.integers(1, 50), st.floats(0, 1000).map(lambda v: round(v, 2))),
                             max_size=10, unique_by=lambda p: p[0]))
def test_second_upsert_with_unique_keys_changes_nothing(spark, pairs, stored_pairs):
    S = source_df(spark, pairs)
    T = target_df(spark, [stored(doc=d, cost_total=c) for d, c in stored_pairs])
    once = upsert(S, T, NOW)
    twice = upsert(S, once, NOW)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r.document_id for r in S.collect()} <= {r.document_id for r in once.collect()}


def test_is_close_matches_python(spark):
    values = [0.0, -0.0, 1.0, 1.005, 1.02, 100.0, 100.01, 1e9, 1e9 + 1, float("inf"), float("-inf"), float("nan")]
    df = spark.createDataFrame([(s, t) for s in values for t in values], "s double, t double")
    got = df.select("s", "t", is_close(F.col("s"), F.col("t")).alias("c")).collect()
    for r in got:
        assert r.c == close_py(r.s, r.t), (r.s, r.t)


def test_result_does_not_depend_on_partitioning(spark):
    src = source_df(spark, [(d % 7, float(d)) for d in range(40)])
    T = target_df(spark, [stored(doc=d, cost_total=float(d) + (d % 3)) for d in range(7)])
    a = upsert(src, T, NOW)
    b = upsert(src.repartition(5, "line_id"), T.repartition(3), NOW)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert SOLD.year == 2025


def upsert_steps_py(stored_rows, steps):
    """Per-key step-by-step upsert in plain Python: returns {key: (origin, [costs])}."""
    state = {}
    for k, c in stored_rows:
        state.setdefault(k, ("stored", []))[1].append(c)
    for n in sorted({s for _, s, _ in steps}):
        rows = {}
        for k, s, c in steps:
            if s == n:
                rows.setdefault(k, []).append(c)
        for k, costs in rows.items():
            held = state.get(k)
            if held is None or any(not close_py(s, t) for s in costs for t in held[1]):
                state[k] = (n, costs)
    return state


steps_rows = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 4), costs), max_size=14)
