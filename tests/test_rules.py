"""Conform, text-parsing, volume and refresh rules on hand-written values (made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tablesync.functions.conform import conform_measure, conform_text, truncate_to_second
from tablesync.operators.audit import volume_level


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_typed_conform(spark):
    df = spark.createDataFrame([(None, Decimal("1234.56"), dt.datetime(2024, 3, 1, 13, 15, 0, 500000)),
                                (" a ", None, dt.datetime(2024, 3, 1, 13, 15))],
                               "t string, m decimal(14,2), s timestamp_ntz")
    got = df.select(conform_text(F.col("t")), conform_measure(F.col("m")), truncate_to_second(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [("", 1234.56, dt.datetime(2024, 3, 1, 13, 15)),
                                       (" a ", 0.0, dt.datetime(2024, 3, 1, 13, 15))]


def test_measure_nan_becomes_zero(spark):
    df = one_column(spark, [float("nan"), 1.5], "double")
    assert [r[0] for r in df.select(conform_measure(F.col("v"))).collect()] == [0.0, 1.5]


@pytest.mark.parametrize("count,level", [(0, "NORMAL"), (5_000_000, "NORMAL"), (5_000_001, "WARNING"),
                                         (10_000_000, "WARNING"), (10_000_001, "CRITICAL")])
def test_volume_levels(spark, count, level):
    assert spark.range(1).select(volume_level(F.lit(count))).collect()[0][0] == level


REFRESH_CASES = [
    (dt.datetime(2024, 3, 15, 5, 15), True, '{"last_resync_date": "2024-03-14T05:15:00"}', "full", "forced"),
    (dt.datetime(2024, 4, 1, 7, 15), False, '{"last_resync_date": "2024-04-01T05:15:00"}', "full", "first_day"),
    (dt.datetime(2024, 3, 31, 5, 15), False, '{"last_resync_date": "2024-03-01T13:15:00"}', "incremental", "none"),
    (dt.datetime(2024, 3, 31, 13, 15), False, '{"last_resync_date": "2024-03-01T13:15:00"}', "full", "interval"),
    (dt.datetime(2024, 3, 31, 10, 15), False, '{"last_resync_date": "2024-03-01T13:15:00+03:00"}', "incremental", "none"),
    (dt.datetime(2024, 3, 15, 5, 15), False, None, "full", "no_state"),
    (dt.datetime(2024, 3, 15, 5, 15), False, "   ", "full", "no_state"),
    (dt.datetime(2024, 3, 15, 5, 15), False, "{broken", "full", "no_state"),
    (dt.datetime(2024, 3, 15, 5, 15), False, '{"updated_at": "x"}', "full", "no_state"),
    (dt.datetime(2024, 3, 15, 5, 15), None, '{"last_resync_date": "2024-03-20T05:15:00"}', "incremental", "none"),
]
