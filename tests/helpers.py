"""Small hand-built inputs for sync tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from tablesync.spec import ACCOUNT_SCHEMA, LINE_SCHEMA, TARGET_SCHEMA

SOLD = dt.datetime(2025, 3, 10, 12, 0, 0)
LOADED = dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc)


def dec(v, places=2):
    return None if v is None else Decimal(str(v)).quantize(Decimal(1).scaleb(-places))


def line(account="ACC-1", doc=1, line_id=1, cost_price=10, cost_total=20, sold_at=SOLD, title="item", **kw):
    row = dict(line_id=line_id, sold_at=sold_at, doc_number=f"N{doc}", document_id=doc, account_id=account,
               item_code="0000001", item_title=title, quantity=dec(1, 3), price=dec(15), cost_price=dec(cost_price),
               price_total=dec(15), cost_total=dec(cost_total), document_url=f"https://example.com/d/{doc}",
               client_id=7, employee_id=3, updated_at=sold_at)
    row.update(kw)
    return row


def stored(account="ACC-1", doc=1, line_id=1, cost_price=10.0, cost_total=20.0, sold_at=SOLD, title="item",
           name="Shop 1", created_at=LOADED, **kw):
    row = dict(line_id=line_id, sold_at=sold_at, doc_number=f"N{doc}", document_id=doc, account_id=account,
               account_name=name, is_main=0, status=1, item_code="0000001", item_title=title, quantity=1.0,
               price=15.0, cost_price=cost_price, price_total=15.0, cost_total=cost_total,
               document_url=f"https://example.com/d/{doc}", client_id=7, employee_id=3, created_at=created_at,
               sale_month=sold_at.year * 100 + sold_at.month)
    row.update(kw)
    return row


def lines_df(spark: SparkSession, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in LINE_SCHEMA.fields) for r in rows], LINE_SCHEMA)


def target_df(spark: SparkSession, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in TARGET_SCHEMA.fields) for r in rows], TARGET_SCHEMA)


def accounts_df(spark: SparkSession, rows=None):
    rows = rows if rows is not None else [("ACC-1", "Shop 1", 0, 1)]
    return spark.createDataFrame(rows, ACCOUNT_SCHEMA)
