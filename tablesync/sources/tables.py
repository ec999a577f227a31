"""Read the tables of a sync with declared schemas.

A dataset folder holds one Parquet table per name (``shop_lines.parquet``,
``shop_accounts.parquet``, ...).  Every reader selects its declared columns so
that Catalyst prunes the scan and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.spec import (
    ACCOUNT_SCHEMA,
    FEED_SCHEMA,
    LINE_SCHEMA,
    RUNS_SCHEMA,
    TARGET_SCHEMA,
    TEXT_EXTRACT_SCHEMA,
)

LINES = "shop_lines"
ACCOUNTS = "shop_accounts"
TARGET = "shop_target"
FEED = "line_feed"
TEXT_EXTRACT = "line_text"
RUNS = "refresh_runs"


def table_path(dataset_dir: str, name: str) -> str:
    return f"{dataset_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet and project to ``schema``; a missing column fails the read."""
    df = spark.read.parquet(path)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks required columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_lines(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_declared(spark, table_path(dataset_dir, LINES), LINE_SCHEMA)


def read_accounts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_declared(spark, table_path(dataset_dir, ACCOUNTS), ACCOUNT_SCHEMA)


def read_target(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_declared(spark, table_path(dataset_dir, TARGET), TARGET_SCHEMA)


def read_feed(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_declared(spark, table_path(dataset_dir, FEED), FEED_SCHEMA)


def read_runs(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_declared(spark, table_path(dataset_dir, RUNS), RUNS_SCHEMA)


def read_text_extract_table(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The staged text extract as an all-string table."""
    return read_declared(spark, table_path(dataset_dir, TEXT_EXTRACT), TEXT_EXTRACT_SCHEMA)
