"""Large line histories are spread over more tasks."""

from tablesync.plans.history import line_history
from tests.helpers import LOADED as NOW, line, lines_df


def test_history_spreads_many_rows_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("tablesync.plans.history.ROWS_PER_TASK", 1)
    lines = lines_df(spark, [line(line_id=i) for i in range(40)])
    feed = lines.limit(0).selectExpr("1 as extract_no", "timestamp'2025-12-02' as extracted_at", "*")
    history = line_history(lines, feed, NOW)
    assert "hashpartitioning(line" in (plan := history._jdf.queryExecution().toString()) and ", 40)" in plan
    assert history.count() == 40
