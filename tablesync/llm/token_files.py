"""Token-id files: Simple-8b words in Parquet blocks, in ascending ``doc_id`` order.

A file row is a block of whole documents.  Its ids are packed into 64-bit
words: the top four bits select how many ids of which width share the other 60
bits.  Selector 0 is the escape for an id too wide to share a word.  A block
lists its documents' lengths and the position of its first id within the write
task, so any block can be decoded on its own, one numpy operation per selector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.corpus import read, saved, text_of
from tablesync.llm.tokens import encoder, vocabulary

END_ID = 2
#: A block is closed once it holds this many ids; a longer document is a block of its own.
BLOCK_IDS = 1 << 18
#: Ids in a word, by selector; each id gets 60 // count bits.
COUNTS = (1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2)


def encode_ids(ids: np.ndarray) -> np.ndarray:
    """Pack unsigned 32-bit ids into 64-bit words, as many into each word as fit."""
    n = len(ids)
    most = np.zeros(n, np.uint8)  # the selector to use for a word that starts here
    for selector in range(len(COUNTS) - 1, 0, -1):
        count = COUNTS[selector]
        fits = ids < (1 << 60 // count)
        if count > n or not fits.any():
            continue
        run, have = fits, 1  # run[i]: the next ``have`` ids fit
        while have < count:
            step = min(have, count - have)
            run = run[:-step] & run[step:]
            have += step
        most[np.flatnonzero(run)] = selector
    steps, select = bytes(np.array(COUNTS, np.uint8)[most]), []
    at = 0
    while at < n:
        select.append(at)
        at += steps[at]
    starts = np.array(select, np.int64)
    used = most[starts] if n else most
    words = np.zeros(len(starts), np.uint64)
    for selector, count in enumerate(COUNTS):
        mine = np.flatnonzero(used == selector)
        if len(mine):
            word = np.full(len(mine), selector << 60, np.uint64)
            for k in range(count):
                word |= ids[starts[mine] + k].astype(np.uint64) << np.uint64(k * (60 // count))
            words[mine] = word
    return words


def decode_ids(words: np.ndarray) -> np.ndarray:
    """The ids packed by :func:`encode_ids`."""
    used = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array(COUNTS)[used] if len(words) else used
    ends = np.cumsum(counts)
    ids = np.zeros(int(ends[-1]) if len(words) else 0, "<u4")
    for selector, count in enumerate(COUNTS):
        mine = np.flatnonzero(used == selector)
        if len(mine):
            starts, word = ends[mine] - count, words[mine]
            mask = np.uint64((1 << 60 // count) - 1)
            for k in range(count):
                ids[starts + k] = (word >> np.uint64(k * (60 // count))) & mask
    return ids


BLOCK_SCHEMA = "task int, first long, doc_ids array<long>, lengths array<int>, words binary"


def write_blocks(docs: DataFrame, content: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Write the token-id files of all texts and return them as a table of blocks.

    ``task`` grows with ``doc_id``, and ``first`` counts the ids before the
    block within its task.  Null texts are empty and hold only the end id.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("task", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int32())), ("words", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(content), TaskContext.get().partitionId()
        first, doc_ids, parts, held = 0, [], [], 0

        def block() -> pa.RecordBatch:
            words = encode_ids(np.frombuffer(b"".join(parts), "<u4"))
            return pa.RecordBatch.from_pylist([{
                "task": task, "first": first, "doc_ids": doc_ids, "lengths": [len(p) // 4 for p in parts],
                "words": words.astype("<u8").tobytes()}], schema=schema)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                ids += end
                if held and held + len(ids) // 4 > block_ids:
                    yield block()
                    first, doc_ids, parts, held = first + held, [], [], 0
                doc_ids.append(doc_id)
                parts.append(ids)
                held += len(ids) // 4
        if parts:
            yield block()

    ordered = docs.select("doc_id", text_of().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return saved(ordered.mapInArrow(run, BLOCK_SCHEMA), "token_ids")


def read_documents(blocks: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document, decoded from the files.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    sizes = blocks.groupBy("task").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    # One row per write task, so one task can order them.
    before = sizes.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))
    placed = blocks.join(F.broadcast(before), "task").select(
        (F.col("before") + F.col("first")).alias("first"), "doc_ids", "lengths", "words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_ids(np.frombuffer(row["words"], "<u8")).tobytes()
                ends = np.cumsum(np.array(row["lengths"], np.int64))
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"]),
                    pa.array(ends - starts), pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def document_token_ids(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Encode all documents to token-id files and report each one as read back."""
    blocks = write_blocks(read(spark, dataset_dir, "documents"), vocabulary())
    return read_documents(blocks).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
