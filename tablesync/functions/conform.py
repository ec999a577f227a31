"""Conform typed source columns to the stored types and defaults.

Rules (stored types in ``tablesync.spec``):

* ids and flags: NULL becomes 0;
* texts: NULL becomes ''; values are never trimmed or re-cased;
* measures: converted to double; NULL (and NaN) becomes 0.0;
* ``sold_at``: truncated to the whole second; NULL fails the query.

Everything here is a plain column expression, so the conform step fuses with
the scan and the join into one whole-stage-codegen span.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.spec import (
    FLAG_COLUMNS,
    ID_COLUMNS,
    MEASURE_COLUMNS,
    STORED_COLUMNS,
    TEXT_COLUMNS,
    TIME_COLUMN,
)


def conform_id(c: Column) -> Column:
    return F.coalesce(c.cast("bigint"), F.lit(0).cast("bigint"))


def conform_flag(c: Column) -> Column:
    return F.coalesce(c.cast("smallint"), F.lit(0).cast("smallint"))


def conform_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def conform_measure(c: Column) -> Column:
    d = c.cast("double")
    return F.coalesce(F.nanvl(d, F.lit(0.0)), F.lit(0.0))


def truncate_to_second(c: Column) -> Column:
    """Drop the fraction of a ``timestamp_ntz`` without any time-zone shift."""
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c)
    )


def conform_sold_at(c: Column) -> Column:
    return F.when(
        c.isNull(), F.raise_error(F.lit("sold_at is null: a sale time is required"))
    ).otherwise(truncate_to_second(c.cast("timestamp_ntz")))


def conform_column(name: str, c: Column | None = None) -> Column:
    c = F.col(name) if c is None else c
    if name in ID_COLUMNS:
        out = conform_id(c)
    elif name in FLAG_COLUMNS:
        out = conform_flag(c)
    elif name in MEASURE_COLUMNS:
        out = conform_measure(c)
    elif name in TEXT_COLUMNS:
        out = conform_text(c)
    elif name == TIME_COLUMN:
        out = conform_sold_at(c)
    else:
        raise ValueError(f"no conform rule for column {name!r}")
    return out.alias(name)


def conform(df: DataFrame, columns: tuple[str, ...] = STORED_COLUMNS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project ``df`` onto the stored columns with stored types and defaults.

    A missing column fails with a clear message (no schema evolution).
    ``keep`` names extra columns passed through unchanged in front.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"source lacks required columns: {missing}")
    return df.select(*[F.col(k) for k in keep], *[conform_column(c) for c in columns])


def month_bucket(c: Column) -> Column:
    """Integer ``YYYYMM`` of a timestamp, the partition value of the store."""
    return (F.year(c) * 100 + F.month(c)).cast("int")


def load_stamp(loaded_at: _dt.datetime | None = None) -> Column:
    """The ``created_at`` of rows inserted by a load: the given time, else now."""
    if loaded_at is None:
        return F.current_timestamp()
    if loaded_at.tzinfo is None:
        loaded_at = loaded_at.replace(tzinfo=_dt.timezone.utc)
    return F.lit(loaded_at).cast("timestamp")


def stamp(df: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Add ``created_at`` and ``sale_month`` to conformed rows, in stored order."""
    return df.select(
        *STORED_COLUMNS,
        load_stamp(loaded_at).alias("created_at"),
        month_bucket(F.col("sold_at")).alias("sale_month"),
    )


def stamp_with(df: DataFrame, created_at: Column) -> DataFrame:
    """Like ``stamp``, with the load time taken from a column (e.g. per extract)."""
    return df.select(
        *STORED_COLUMNS,
        created_at.cast("timestamp").alias("created_at"),
        month_bucket(F.col("sold_at")).alias("sale_month"),
    )
