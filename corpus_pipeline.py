"""Turn raw documents into packed training sequences.

Five stages run in order, each on all documents that the one before kept:
low-quality documents go, repeated lines go, one document of each group of
near-duplicates stays, documents that hold benchmark passages go, and the rest
is tokenized and packed.  Every stage takes ``(spark, docs, dataset_dir)``; its
result is written to the shared folder and read back as the next stage's input.

Document ids may repeat or be missing, so the first stage numbers the rows, and
the stages that remove lines or copies tell rows apart by that number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import decontamination, line_dedup, packing, quality, simhash
from tablesync.llm.corpus import read, saved
from tablesync.llm.tokens import vocabulary


#: The column with a row's own number.
ROW = "_pipeline_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row; it is fixed once they are written."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents with a ``doc_id`` that no two rows share: ordered by the given one, missing ones last."""
    if ROW not in docs.columns:
        docs = saved(_numbered(docs), "numbered")
    return docs.withColumn("doc_id", F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW))


def _whole(docs: DataFrame) -> list:
    """All columns as one struct, so that their names cannot clash with those of a step."""
    return [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")]


def _columns(docs: DataFrame) -> list:
    return [F.col(f"doc.`{c}`") for c in docs.columns]


def good_documents(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Documents that the quality model does not reject; it never learns from the held-out labels."""
    forest = quality.fit(docs, read(spark, dataset_dir, "labels").where(~quality.held_out()))
    scored = quality.score(docs, forest, _whole(docs))
    return _numbered(scored.where("score >= 0.5").select(*_columns(docs)))


def distinct_lines(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus."""
    return line_dedup.without_repeated_lines(_by_row(docs)).withColumn("doc_id", F.col("doc_id.doc_id"))


def distinct_documents(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    rows = _by_row(docs)
    firsts = simhash.near_duplicates(rows).where("doc_id = component_id").select(F.col("doc_id").alias("_first"))
    return rows.join(firsts, rows["doc_id"] == firsts["_first"], "left_semi").withColumn("doc_id", F.col("doc_id.doc_id"))


def clean_documents(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Documents that hold no more than a trace of the benchmark."""
    hits = decontamination.benchmark_hits(docs, read(spark, dataset_dir, "benchmark"), _whole(docs))
    return hits.where(~decontamination.is_contaminated()).select(*_columns(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """The documents' tokens, placed in as few sequences of 2048 as can be."""
    return packing.pack(saved(packing.token_pieces(docs, vocabulary()), "pieces"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", distinct_lines),
    ("near-duplicate documents", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a dataset folder."""
    docs = read(spark, dataset_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, dataset_dir), name.replace(" ", "_"))
    return docs
