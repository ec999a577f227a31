"""Shared steps of the corpus jobs: reading tables, keeping intermediate rows in
the cluster's shared folder, and passing text through Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.plans.store import workspace
from tablesync.sources.tables import table_path


def read(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(dataset_dir, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write rows once to a new folder of the shared workspace and read them back.

    Later steps then read files instead of repeating the work, also after an
    executor is lost.
    """
    spark = df.sparkSession
    path = f"{workspace(spark, 'corpus')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_of(column: str = "text"):
    """The text column with null read as an empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def map_texts(df: DataFrame, keep: list, result: str, scorer: Callable[[], Callable[[list], list[tuple]]],
              inputs: list | None = None) -> DataFrame:
    """Add the columns of ``result`` (a DDL string), computed from each row's text.

    ``keep`` are columns carried along unchanged, ``inputs`` the columns handed
    to the scorer (the text by default).  ``scorer()`` is called once per task
    and returns a function from a list of input values to one tuple per row.
    """
    args = inputs or [text_of()]
    rows = df.select(*keep, *[c.alias(f"_in{i}") for i, c in enumerate(args)])
    n, n_args = len(keep), len(args)
    carried = rows.select(*rows.columns[:n]).schema
    added = df.sparkSession.createDataFrame([], result).schema
    schema = type(carried)(carried.fields + added.fields)

    from pyspark.sql.pandas.types import to_arrow_schema
    types = [f.type for f in to_arrow_schema(added)]
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for batch in batches:
            values = [batch.column(n + i).to_pylist() for i in range(n_args)]
            out = score(*values)
            columns = list(zip(*out)) if out else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(n)] + [pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return rows.mapInArrow(run, schema)
