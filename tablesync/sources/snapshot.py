"""Stage a snapshot once per run and read it back for the later steps.

Parquet (Snappy) is the default format: texts are kept byte for byte and
doubles bit for bit.  Headed delimited text is the fallback; with a declared
schema and explicit quoting rules it keeps empty strings, outer spaces,
leading zeros, quotes, commas, line breaks and Unicode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options for writing and reading the text format, chosen so that no value
# changes on the way: NULL is written as \N, an empty string as "" and no
# white space is trimmed.
TEXT_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
TEXT_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Snappy Parquet and return the staged rows."""
    schema = df.schema
    df.write.mode("errorifexists").option("compression", "snappy").parquet(path)
    return read_parquet(df.sparkSession, path, schema)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def stage_text(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headed CSV and read it back with the same declared schema."""
    schema = df.schema
    df.write.mode("errorifexists").options(**TEXT_WRITE_OPTIONS).csv(path)
    return read_text(df.sparkSession, path, schema)


def read_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with a declared schema, never an inferred one."""
    return spark.read.schema(schema).options(**TEXT_READ_OPTIONS).csv(path)
