"""Full refresh by difference: the stored table becomes equal to the source, but rows that already agree stay.

Both sides are compared by a hash of each row's columns, so only hashes are
shuffled.  Only months that lose or gain a row are rewritten.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.functions.conform import stamp
from tablesync.operators.enrich import conformed_snapshot
from tablesync.plans import runs as R
from tablesync.plans.jobs import FULL_REFRESH_RESULT_SQL, store_from_target
from tablesync.plans.snapshot import RUN_TIME
from tablesync.plans.store import MonthStore
from tablesync.sources import tables
from tablesync.spec import TARGET_SCHEMA

COLUMNS = [f.name for f in TARGET_SCHEMA.fields]
LINE = [c for c in COLUMNS if c != "created_at"]

# Equal rows are numbered on both sides, the oldest stored ones first, and paired by number.
DIFFERENTIAL_REFRESH_SQL = f"""
WITH f AS (SELECT *, row_number() OVER (PARTITION BY {', '.join(LINE)}) AS n FROM ({FULL_REFRESH_RESULT_SQL})),
t AS (SELECT *, row_number() OVER (PARTITION BY {', '.join(LINE)} ORDER BY created_at) AS n FROM shop_target)
SELECT {', '.join(f'coalesce(t.{c}, f.{c}) AS {c}' if c == 'created_at' else c for c in COLUMNS)}
FROM f LEFT JOIN t USING ({', '.join(LINE)}, n)
"""


def row_hash(df: DataFrame, columns: list[str]) -> Column:
    """A 128-bit hash of a row's columns; texts count exactly, nulls and NaN equal themselves, and -0.0 equals 0.0."""
    kinds = dict(df.dtypes)
    texts = [(F.col(c) + F.lit(0.0) if kinds[c] == "double" else F.col(c)).cast("string") for c in columns]
    return F.unhex(F.md5(F.to_json(F.array(*texts))))


def refresh_by_difference(spark: SparkSession, lines: DataFrame, accounts: DataFrame, store: MonthStore, run_at: _dt.datetime,
                          run_id: str | None = None, dataset: str = "sales_main", allow_empty: bool = False) -> None:
    """Make the stored table equal to the source, deletes included, by removing and adding only rows that differ.

    Of equal rows the oldest stay, with their load times; added rows get ``run_at``.  The ``difference`` state table
    records how many rows were kept, removed and added, and the refresh state is saved with the publish.
    """
    run_at = R.utc(run_at)
    run_id = run_id or R.run_id_for("difference", run_at)
    part = store.partition
    with store.lock(run_id):
        if store.recover() == run_id:
            return
        R.record_volume(store, lines, run_at, run_id)
        work = store.new_attempt(run_id)
        src = stamp(R.stage_snapshot(store, work, conformed_snapshot(lines, accounts, "inner")), run_at)
        if not allow_empty and src.isEmpty():
            raise RuntimeError("the snapshot is empty; pass allow_empty=True to publish an empty table")
        if not store.exists():
            store.create()
        src, tgt = (df.withColumn("row", row_hash(df, LINE)) for df in (src, store.read()))
        sides = src.select("row", part, F.lit(1).alias("s"), F.lit(0).alias("t")).unionByName(
            tgt.select("row", part, F.lit(0).alias("s"), F.lit(1).alias("t")))
        counts = sides.groupBy("row", part).agg(F.sum("s").alias("s"), F.sum("t").alias("t"))
        differing = R.save_ledger(counts.where("s != t"), f"{work}/differing")
        by_month = differing.groupBy(part).agg(
            F.sum(F.greatest("s", "t") - F.col("t")).alias("added"), F.sum(F.greatest("s", "t") - F.col("s")).alias("removed")).collect()
        held = store.month_rows()
        added, removed = sum(r.added for r in by_month), sum(r.removed for r in by_month)
        store.write_state_row("difference", {"kept": sum(held.values()) - removed, "removed": removed, "added": added}, run_id)
        months = [r[part] for r in by_month]
        marker = (R.refresh_state_path(store, dataset), R.refresh_state_text(run_at))

        ours = tgt.where(F.col(part).isin(months)).join(differing.drop(part), "row", "left")
        surplus = ours.where("0 < s and s < t").withColumn("n", F.row_number().over(Window.partitionBy("row").orderBy("created_at")))
        missing = src.join(differing.where("s > t").drop(part), "row").dropDuplicates(["row"]).withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.col("s") - F.col("t"))))
        rows = [df.select(*COLUMNS) for df in (ours.where("s is null or s > t"), surplus.where("n <= s"), missing)]
        replaced = [m for m in months if m in held]
        moves = []
        if months:
            size = {r[part]: held.get(r[part], 0) + r.added for r in by_month}
            store.write_months(rows[0].unionByName(rows[1]).unionByName(rows[2]), f"{work}/staged", tasks=R.write_tasks(
                sum(size.values()), len(size), spark.sparkContext.defaultParallelism), slices=R.write_slices(max(size.values())))
            moves, months = store.month_moves(work, f"{work}/staged", replaced)
        store.finish_publish(store.begin_publish(run_id, "files", work, moves=moves, months=months, marker=marker))
        store.cleanup(work)


def differential_refresh_run(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Stored table after a full refresh that touched only what differs from the source."""
    store = store_from_target(spark, dataset_dir, "difference")
    refresh_by_difference(spark, tables.read_lines(spark, dataset_dir), tables.read_accounts(spark, dataset_dir), store, RUN_TIME)
    return store.read()
