"""The history of every source line, from the snapshot and the extracts that followed it.

A line's state in a delivery is the set of its distinct rows there.  States are
compared by order-free hashes, so no line's rows are ever gathered, and full
rows are shuffled only once, to attach the validity times.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.plans.difference import row_hash
from tablesync.sources import tables
from tablesync.spec import KEY, LINE_SCHEMA

SNAPSHOT_TIME = _dt.datetime(2025, 12, 1, tzinfo=_dt.timezone.utc)
#: Rows that one task sorts; more rows are spread over more tasks.
ROWS_PER_TASK = 250_000
VALUES = [f.name for f in LINE_SCHEMA.fields if f.name != "updated_at"]

_V, _K = ", ".join(VALUES), ", ".join(KEY)
LINE_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT {_V}, 0 AS delivery FROM shop_lines UNION ALL SELECT DISTINCT {_V}, extract_no FROM line_feed),
times AS (SELECT 0 AS delivery, TIMESTAMPTZ '2025-12-01 00:00:00+00' AS came
       UNION ALL SELECT extract_no, min(extracted_at) FROM line_feed GROUP BY extract_no),
s AS (SELECT {_K}, delivery, list(CAST(ROW({_V}) AS VARCHAR) ORDER BY CAST(ROW({_V}) AS VARCHAR)) AS state FROM d GROUP BY ALL),
c AS (SELECT *, lag(state) OVER (PARTITION BY {_K} ORDER BY delivery) AS earlier FROM s),
v AS (SELECT {_K}, delivery, lead(delivery) OVER (PARTITION BY {_K} ORDER BY delivery) AS next
      FROM c WHERE state IS DISTINCT FROM earlier)
SELECT {', '.join(f'd.{c}' for c in VALUES)}, v.delivery AS from_delivery, v.next AS to_delivery, a.came AS valid_from, b.came AS valid_to
FROM d JOIN v ON d.delivery = v.delivery AND {' AND '.join(f'd.{c} IS NOT DISTINCT FROM v.{c}' for c in KEY)}
JOIN times a ON a.delivery = v.delivery LEFT JOIN times b ON b.delivery = v.next
"""


def line_history(lines: DataFrame, feed: DataFrame, snapshot_at: _dt.datetime) -> DataFrame:
    """One row per version of a line and row of its state, with the deliveries and times between which it held.

    ``lines`` is delivery 0; each ``extract_no`` of the feed is a later one.  A version starts when a delivery brings
    a line in another state than the line's delivery before.  ``updated_at`` does not count.
    """
    rows = lines.select(*VALUES, F.lit(0).alias("delivery")).unionByName(
        feed.select(*VALUES, F.col("extract_no").cast("int").alias("delivery")))
    rows = rows.withColumns({"line": row_hash(rows, list(KEY)), "row": row_hash(rows, VALUES)})

    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))

    # Dealt by line, the hashes need no further shuffle for the steps up to the versions.
    hashes = rows.select("line", "delivery", "row").repartition(tasks, "line")
    state = F.struct(F.count("*"), F.expr("bit_xor(xxhash64(row))"), F.expr("bit_xor(xxhash64(1, row))"))
    states = hashes.distinct().groupBy("line", "delivery").agg(state.alias("state"))
    in_order = Window.partitionBy("line").orderBy("delivery")
    starts = states.withColumn("earlier", F.lag("state").over(in_order)).where("earlier is null or state != earlier")
    versions = starts.select("line", "delivery", F.lead("delivery").over(in_order).alias("to_delivery"))

    times = feed.groupBy(F.col("extract_no").cast("int").alias("no")).agg(F.min("extracted_at").alias("at")).unionByName(
        feed.sparkSession.createDataFrame([(0, snapshot_at)], "no int, at timestamp"))
    # One row per delivery.  Most versions come from the first, so they are never shuffled by delivery.
    versions = versions.join(F.broadcast(times.select(F.col("no").alias("delivery"), F.col("at").alias("valid_from"))), "delivery").join(
        F.broadcast(times.select(F.col("no").alias("to_delivery"), F.col("at").alias("valid_to"))), "to_delivery", "left")
    return rows.repartition(tasks, "line", "delivery").join(versions, ["line", "delivery"]).dropDuplicates(["line", "delivery", "row"]).select(
        *VALUES, F.col("delivery").alias("from_delivery"), "to_delivery", "valid_from", "valid_to")


def line_history_build(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """History of all source lines."""
    return line_history(tables.read_lines(spark, dataset_dir), tables.read_feed(spark, dataset_dir), SNAPSHOT_TIME)
