"""Volume classification and run metrics."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.spec import VOLUME_CRITICAL_ROWS, VOLUME_WARNING_ROWS


def volume_level(total: Column, warning: int = VOLUME_WARNING_ROWS, critical: int = VOLUME_CRITICAL_ROWS) -> Column:
    """'CRITICAL' above ``critical`` rows, 'WARNING' above ``warning``, else 'NORMAL'."""
    return (
        F.when(total > F.lit(critical), F.lit("CRITICAL"))
        .when(total > F.lit(warning), F.lit("WARNING"))
        .otherwise(F.lit("NORMAL"))
    )


def volume_check(
    source: DataFrame,
    checked_at: _dt.datetime | None = None,
    warning: int = VOLUME_WARNING_ROWS,
    critical: int = VOLUME_CRITICAL_ROWS,
) -> DataFrame:
    """One row: rows of the source fact (before any join) and their volume class."""
    stamp = F.current_timestamp() if checked_at is None else F.lit(
        checked_at if checked_at.tzinfo else checked_at.replace(tzinfo=_dt.timezone.utc)
    ).cast("timestamp")
    counted = source.agg(F.count(F.lit(1)).alias("total_count"))
    return counted.select(
        F.col("total_count").cast("bigint").alias("total_count"),
        volume_level(F.col("total_count"), warning, critical).alias("warning_level"),
        stamp.alias("checked_at"),
    )
