"""The change log of an upsert."""

from tablesync.functions.conform import stamp
from tablesync.operators.enrich import conformed_snapshot
from tablesync.operators.sync import change_log, plan_upsert
from tests.helpers import LOADED as NOW, accounts_df, line, lines_df


def _snapshot(spark, *lines):
    return conformed_snapshot(lines_df(spark, list(lines)), accounts_df(spark))


def test_change_log_works_keys_out_once(spark):
    calls = []
    plan = plan_upsert(_snapshot(spark, line(cost_price=9)), stamp(_snapshot(spark, line()), NOW), NOW,
                       save=lambda keys: calls.append(1) or spark.createDataFrame(keys.collect(), keys.schema))
    assert sorted(r.change for r in change_log(plan).collect()) == ["delete", "insert"] and len(calls) == 1
