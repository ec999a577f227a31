"""Schemas, column classes and the sync specification.

The stored sales table has 18 business columns, a load stamp ``created_at``
and the partition column ``sale_month`` (``YYYYMM`` of ``sold_at``).  No
stored column is nullable: absent values are stored as 0, 0.0 or ''.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Business key of a sales line.
KEY: tuple[str, ...] = ("account_id", "document_id", "line_id")

# Columns of a source line, in source order.
LINE_COLUMNS: tuple[str, ...] = (
    "line_id", "sold_at", "doc_number", "document_id", "account_id",
    "item_code", "item_title", "quantity", "price", "cost_price",
    "price_total", "cost_total", "document_url", "client_id", "employee_id",
    "updated_at",
)

# Columns of the account dimension.
ACCOUNT_COLUMNS: tuple[str, ...] = ("account_id", "account_name", "is_main", "status")
ACCOUNT_ATTRIBUTES: tuple[str, ...] = ("account_name", "is_main", "status")

# The 18 stored business columns, in stored order.
STORED_COLUMNS: tuple[str, ...] = (
    "line_id", "sold_at", "doc_number", "document_id", "account_id",
    "account_name", "is_main", "status", "item_code", "item_title",
    "quantity", "price", "cost_price", "price_total", "cost_total",
    "document_url", "client_id", "employee_id",
)

TARGET_COLUMNS: tuple[str, ...] = STORED_COLUMNS + ("created_at", "sale_month")

# Column classes and the stored type of each class.
ID_COLUMNS: tuple[str, ...] = ("line_id", "document_id", "client_id", "employee_id")
FLAG_COLUMNS: tuple[str, ...] = ("is_main", "status")
TEXT_COLUMNS: tuple[str, ...] = (
    "doc_number", "account_id", "account_name", "item_code", "item_title", "document_url",
)
MEASURE_COLUMNS: tuple[str, ...] = ("quantity", "price", "cost_price", "price_total", "cost_total")
TIME_COLUMN = "sold_at"

# Columns that may differ between a source row and a stored row of one key.
COMPARED_COLUMNS: tuple[str, ...] = (
    "sold_at", "doc_number", "account_name", "is_main", "status", "item_code",
    "item_title", "quantity", "price", "cost_price", "price_total", "cost_total",
    "document_url", "client_id", "employee_id",
)


def _stored_type(name: str) -> T.DataType:
    if name in ID_COLUMNS:
        return T.LongType()
    if name in FLAG_COLUMNS:
        return T.ShortType()
    if name in MEASURE_COLUMNS:
        return T.DoubleType()
    if name == TIME_COLUMN:
        return T.TimestampNTZType()
    return T.StringType()


STORED_SCHEMA = T.StructType([T.StructField(c, _stored_type(c), False) for c in STORED_COLUMNS])

TARGET_SCHEMA = T.StructType(
    list(STORED_SCHEMA.fields)
    + [
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("sale_month", T.IntegerType(), False),
    ]
)

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("sold_at", T.TimestampNTZType()),
    T.StructField("doc_number", T.StringType()),
    T.StructField("document_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("item_title", T.StringType()),
    T.StructField("quantity", T.DecimalType(12, 3)),
    T.StructField("price", T.DecimalType(14, 2)),
    T.StructField("cost_price", T.DecimalType(14, 2)),
    T.StructField("price_total", T.DecimalType(16, 2)),
    T.StructField("cost_total", T.DecimalType(16, 2)),
    T.StructField("document_url", T.StringType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

ACCOUNT_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("is_main", T.ShortType()),
    T.StructField("status", T.ShortType()),
])

FEED_SCHEMA = T.StructType(
    [
        T.StructField("extract_no", T.IntegerType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
    + list(LINE_SCHEMA.fields)
)

# A staged text extract holds every source column as text.
TEXT_EXTRACT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LINE_COLUMNS])

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("run_at", T.TimestampNTZType()),
    T.StructField("force", T.BooleanType()),
    T.StructField("state_json", T.StringType()),
])

KEY_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType(), False),
    T.StructField("document_id", T.LongType(), False),
    T.StructField("line_id", T.LongType(), False),
])

# Default thresholds of the source volume classes (rows before the join).
VOLUME_WARNING_ROWS = 5_000_000
VOLUME_CRITICAL_ROWS = 10_000_000

# Default closeness of cost sums: |s - t| <= ATOL + RTOL * |t|.
COST_ATOL = 0.01
COST_RTOL = 1e-9


@dataclass(frozen=True)
class SyncSpec:
    """How a snapshot is compared with, and applied to, the stored table.

    ``compare`` names the measure columns whose sum decides whether a key
    changed (the default compares ``cost_price + cost_total``).  ``exact``
    lists further columns compared by exact equality, and ``tolerant`` further
    measures compared one by one with the tolerance; both are empty by
    default, which reproduces cost-only change detection.
    """

    key: tuple[str, ...] = KEY
    compare: tuple[str, ...] = ("cost_price", "cost_total")
    atol: float = COST_ATOL
    rtol: float = COST_RTOL
    exact: tuple[str, ...] = ()
    tolerant: tuple[str, ...] = ()
    how: str = "left"
    max_broadcast_rows: int = 2_000_000

    def all_columns(self) -> "SyncSpec":
        """The spec that compares every stored column (measures with tolerance)."""
        return SyncSpec(
            key=self.key,
            compare=(),
            atol=self.atol,
            rtol=self.rtol,
            exact=tuple(c for c in COMPARED_COLUMNS if c not in MEASURE_COLUMNS),
            tolerant=MEASURE_COLUMNS,
            how=self.how,
            max_broadcast_rows=self.max_broadcast_rows,
        )
