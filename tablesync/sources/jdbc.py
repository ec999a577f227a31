"""Relational-database source and sink through Spark's JDBC data source.

Reading splits a table into ranges of a numeric column, one JDBC query per
range, plus one query for rows whose column is NULL, so no row is lost or
read twice.  Appending writes only rows whose keys the table lacks, with
every copy of a key in the same write task, which Spark commits in one database
transaction.  A new run re-checks the stored keys; a retried task does not, so
a task that fails after its commit can add its rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablesync.spec import KEY


def range_predicates(column: str, lower: int, upper: int, pieces: int) -> list[str]:
    """WHERE clauses covering every value of ``column`` exactly once, NULL included.

    The first and last ranges are open-ended, so values outside
    [lower, upper) are still read.
    """
    pieces = max(1, pieces)
    step = max(1, -(-(upper - lower) // pieces))
    bounds = [lower + i * step for i in range(1, pieces)]
    preds = []
    prev = None
    for b in bounds:
        preds.append(f"{column} < {b}" if prev is None else f"{column} >= {prev} AND {column} < {b}")
        prev = b
    preds.append(f"{column} >= {prev}" if prev is not None else f"{column} IS NOT NULL")
    preds.append(f"{column} IS NULL")
    return preds


def read_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int, pieces: int,
                schema: T.StructType, properties: dict | None = None, fetchsize: int = 10_000) -> DataFrame:
    """Read ``table`` in parallel ranges of ``column`` with a declared schema."""
    props = {"fetchsize": str(fetchsize), **(properties or {})}
    custom = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
    props.setdefault("customSchema", custom)
    df = spark.read.jdbc(url, table, predicates=range_predicates(column, lower, upper, pieces), properties=props)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def append_new_keys(rows: DataFrame, stored_keys: DataFrame, url: str, table: str, properties: dict | None = None,
                    key: tuple[str, ...] = KEY, batchsize: int = 50_000, tasks: int | None = None) -> None:
    """Append the rows whose key ``stored_keys`` lacks, in batches of ``batchsize``.

    ``stored_keys`` must be read from the database table itself, so that a
    retry sees what an earlier attempt committed.
    """
    k = list(key)
    fresh = rows.join(stored_keys.select(*k).distinct(), k, "left_anti")
    fresh = fresh.repartition(tasks, *k) if tasks else fresh.repartition(*k)
    props = {"batchsize": str(batchsize), "isolationLevel": "READ_COMMITTED", **(properties or {})}
    fresh.write.jdbc(url, table, mode="append", properties=props)
