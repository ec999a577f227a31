"""The three ways a conformed snapshot ``S`` is applied to the stored table ``T``.

With ``changed`` the keys flagged by the spec's change test::

    insert_only  = T     UNION ALL (S anti join T on K)
    kept         = T anti join changed on K
    upsert       = kept  UNION ALL (S anti join kept on K)
    full_refresh = S

Inserted rows get ``created_at`` = the load time and ``sale_month`` from
``sold_at``; kept rows are untouched.  These are pure DataFrame plans; the
jobs in ``tablesync.plans`` apply them to storage month by month.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.conform import stamp
from tablesync.operators.diff import distinct_keys, upsert_ledger
from tablesync.operators.lookup import rows_with, rows_without
from tablesync.spec import TARGET_COLUMNS, SyncSpec


@dataclass
class UpsertPlan:
    """The pieces of an upsert, all lazy DataFrames over the same inputs."""

    changed: DataFrame      # distinct changed keys
    kept_keys: DataFrame    # distinct stored keys that stay
    deleted: DataFrame      # stored rows with a changed key
    kept: DataFrame         # stored rows that stay, untouched
    inserted: DataFrame     # source rows to add, stamped

    def result(self) -> DataFrame:
        return self.kept.select(*TARGET_COLUMNS).unionByName(self.inserted.select(*TARGET_COLUMNS))


def plan_upsert(src: DataFrame, tgt: DataFrame, loaded_at: _dt.datetime | None, spec: SyncSpec = SyncSpec(),
                save: Callable[[DataFrame], DataFrame] = lambda keys: keys) -> UpsertPlan:
    """The upsert of ``src`` into ``tgt``.  ``save`` may write the keys with their status and return them
    read back, so that they are worked out once and not for each piece."""
    k = list(spec.key)
    keys = save(upsert_ledger(src, tgt, spec))
    changed = keys.where("changed").select(*k)
    kept_keys = distinct_keys(tgt, spec.key).join(changed, k, "left_anti")
    deleted = rows_with(tgt, changed, spec.key)
    kept = rows_without(tgt, changed, spec.key)
    inserted = stamp(rows_with(src, keys.where("changed or t_rows is null"), spec.key), loaded_at)
    return UpsertPlan(changed, kept_keys, deleted, kept, inserted)


def upsert(src: DataFrame, tgt: DataFrame, loaded_at: _dt.datetime | None = None, spec: SyncSpec = SyncSpec()) -> DataFrame:
    """Replace stored rows of changed keys by all their source rows; add new keys."""
    return plan_upsert(src, tgt, loaded_at, spec).result()


def insert_only_rows(src: DataFrame, tgt: DataFrame, loaded_at: _dt.datetime | None = None, key=None) -> DataFrame:
    """Stamped source rows whose key occurs nowhere in the stored table, all copies."""
    k = list(key or SyncSpec().key)
    return stamp(src.join(tgt.select(*k), k, "left_anti"), loaded_at)


def insert_only(src: DataFrame, tgt: DataFrame, loaded_at: _dt.datetime | None = None, key=None) -> DataFrame:
    """Add rows of unseen keys; never update or delete."""
    return tgt.select(*TARGET_COLUMNS).unionByName(insert_only_rows(src, tgt, loaded_at, key))


def full_refresh(src: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """The stored table becomes the snapshot."""
    return stamp(src, loaded_at)


def change_log(plan: UpsertPlan) -> DataFrame:
    """Rows an upsert removes (``delete``) and adds (``insert``), for audit."""
    deleted = plan.deleted.select(F.lit("delete").alias("change"), *TARGET_COLUMNS)
    inserted = plan.inserted.select(F.lit("insert").alias("change"), *TARGET_COLUMNS)
    return deleted.unionByName(inserted)
