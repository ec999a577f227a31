"""Rows selected by a set of keys equal those of plain joins, and few of them are shuffled."""

import pytest

from tablesync.functions.conform import stamp
from tablesync.operators import lookup
from tablesync.operators.diff import upsert_ledger
from tablesync.operators.enrich import conformed_snapshot
from tablesync.spec import SyncSpec
from tests.helpers import LOADED as NOW, accounts_df, line, lines_df

KEY = ("a", "b")


@pytest.mark.parametrize("places", [1, 1 << 19])
@pytest.mark.parametrize("few", [False, True])
def test_selected_rows_equal_plain_joins(spark, monkeypatch, places, few):
    monkeypatch.setattr(lookup, "PLACES", places)  # one place: many keys share a bit
    rows = spark.createDataFrame([(str(i % 70), i % 40 or None, i) for i in range(600)] + [(None, None, -1)], "a string, b long, n int")
    keys = spark.createDataFrame([(str(i), i % 40) for i in range(0, 70, 3)] + [(None, 5), (None, None)], "a string, b int")
    for ours, how in ((lookup.rows_with, "left_semi"), (lookup.rows_without, "left_anti")):
        expected = rows.join(keys, list(KEY), how).select("n").collect()
        assert sorted(ours(rows, keys, KEY, few).select("n").collect()) == sorted(expected)


def test_rows_of_other_keys_are_split_off(spark):
    rows = spark.range(2000).selectExpr("string(id) a", "id b")
    perhaps, others = lookup.split(rows, rows.where("b < 20"), KEY)
    assert perhaps.where("b < 20").count() == 20 and perhaps.count() < 40 and perhaps.count() + others.count() == 2000


def _snapshot(spark, *lines):
    return conformed_snapshot(lines_df(spark, list(lines)), accounts_df(spark))


def test_all_column_ledger_shuffles_each_side_once(spark):
    src, tgt = _snapshot(spark, line(title="new")), stamp(_snapshot(spark, line(title="old")), NOW)
    ledger = upsert_ledger(src, tgt, SyncSpec().all_columns())
    assert [r.changed for r in ledger.collect()] == [True]
    assert not upsert_ledger(src, stamp(src, NOW), SyncSpec().all_columns()).first().changed
    assert ledger._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 2
