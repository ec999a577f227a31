"""A key carrying a large share of all rows must not blow up change detection."""

import datetime as dt

from pyspark.sql import functions as F

from tablesync.operators.diff import changed_keys, stale_keys
from tablesync.spec import STORED_COLUMNS, TARGET_SCHEMA

N = 20_000  # rows per side on one key: pairing them would give 400 million pairs


def hot_rows(spark, n, cost_shift, extra=()):
    base = spark.range(n).select(
        F.lit(1).cast("bigint").alias("line_id"),
        F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz").alias("sold_at"),
        F.lit("N1").alias("doc_number"), F.lit(1).cast("bigint").alias("document_id"),
        F.lit("ACC-HOT").alias("account_id"), F.lit("Shop").alias("account_name"),
        F.lit(0).cast("smallint").alias("is_main"), F.lit(1).cast("smallint").alias("status"),
        F.lit("0000001").alias("item_code"), F.lit("item").alias("item_title"), F.lit(1.0).alias("quantity"),
        F.lit(2.0).alias("price"), F.lit(0.0).alias("cost_price"), F.lit(2.0).alias("price_total"),
        (F.col("id").cast("double") + cost_shift).alias("cost_total"),
        F.lit("https://example.com/d/1").alias("document_url"), F.lit(7).cast("bigint").alias("client_id"),
        F.lit(3).cast("bigint").alias("employee_id"),
        F.lit(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp").alias("created_at"),
        F.lit(202501).alias("sale_month"),
    )
    return base.select(*[F.col(f.name).cast(f.dataType) for f in TARGET_SCHEMA.fields])


def test_hot_key_change_detection_is_linear(spark):
    src = hot_rows(spark, N, 0.0).select(*STORED_COLUMNS)
    tgt = hot_rows(spark, N, 0.0)
    assert [tuple(r) for r in changed_keys(src, tgt).collect()] == [("ACC-HOT", 1, 1)]
    stale = stale_keys(src, tgt).collect()
    assert stale == []
