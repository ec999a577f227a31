"""Compress vectors to short codes (product quantization), in exact integer arithmetic.

A vector is cut into equal parts, and every part is replaced by the number of
the nearest entry in that part's codebook.  Codebooks start from the first
vectors and are refined by rounds of assigning parts and averaging them.

The nearest entry is found in a GNAT over the codebook: a node's split points
know the range of their distances to each child's entries, and a query skips a
child whose range cannot hold anything as near as the best entry so far.
Ranges and radii are rounded outwards and ties are decided on the integer
distances, so the result equals comparing all entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.corpus import read, saved

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
_SPLITS = 16
_SLACK = 1e-12


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two integer matrices."""
    return (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T)


class Gnat:
    """Exact nearest entries of a small integer codebook; of equally near ones the first counts."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.root = self._node(np.sort(np.unique(entries, axis=0, return_index=True)[1]))

    def _node(self, members: np.ndarray) -> tuple:
        """``(split points, children, lowest, highest)``; without children every member is a split point."""
        if len(members) <= 2 * _SPLITS:
            return members, [], None, None
        # Each split point is the member farthest from those before it.
        chosen, nearest = [0], _squares(self.entries[members], self.entries[members[:1]])[:, 0]
        while len(chosen) < _SPLITS:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _squares(self.entries[members], self.entries[members[chosen[-1:]]])[:, 0])
        splits, others = members[np.sort(chosen)], np.delete(members, chosen)
        far = np.sqrt(_squares(self.entries[splits], self.entries[others]).astype(float))
        owner = far.argmin(0)
        groups = [np.flatnonzero(owner == c) for c in range(len(splits))]
        groups = [g for g in groups if len(g)]
        low = np.stack([far[:, g].min(1) for g in groups], 1) * (1 - _SLACK)
        high = np.stack([far[:, g].max(1) for g in groups], 1) * (1 + _SLACK)
        return splits, [self._node(others[g]) for g in groups], low, high

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each query's nearest entry."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        found = np.full(len(queries), len(self.entries))
        self._search(self.root, np.arange(len(queries)), queries, best, found)
        return found, best

    def _search(self, node: tuple, rows: np.ndarray, queries: np.ndarray, best: np.ndarray, found: np.ndarray) -> None:
        splits, children, low, high = node
        squares = _squares(queries[rows], self.entries[splits])
        first = squares.argmin(1)
        near, entry = squares[np.arange(len(rows)), first], splits[first]
        better = (near < best[rows]) | ((near == best[rows]) & (entry < found[rows]))
        best[rows[better]], found[rows[better]] = near[better], entry[better]
        far = np.sqrt(squares.astype(float))
        for c, child in enumerate(children):
            radius = np.sqrt(best[rows].astype(float))[:, None] * (1 + _SLACK)
            reaches = (far * (1 - _SLACK) - high[:, c] <= radius) & (low[:, c] - far * (1 + _SLACK) <= radius)
            alive = reaches.all(1)
            if alive.any():
                self._search(child, rows[alive], queries, best, found)


def integer_vectors(table: DataFrame, keep: list, scale: int = SCALE) -> DataFrame:
    """The kept columns and ``vector``: each component times ``scale``, rounded down.

    Rows are dropped whose vector is null or has a null, infinite or NaN component.
    """
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return table.where(x.isNotNull() & ~bad).select(
        *keep, F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("vector"))


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """A column of vectors as an array (part, row, component)."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), parts, -1).swapaxes(0, 1)


def _part_sums(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``(slot, total)``: for every codebook entry the sums of its parts' components, then their count."""
    shape = (len(books), len(books[0]), books[0].shape[1] + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, sums = [Gnat(b) for b in books], np.zeros(shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                for part, (tree, rows) in enumerate(zip(trees, _parts(batch.column(0), len(books)))):
                    entry, _ = tree.nearest(rows)
                    order = np.argsort(entry, kind="stable")
                    used, starts = np.unique(entry[order], return_index=True)
                    counted = np.column_stack([rows, np.ones(len(rows), np.int64)])
                    sums[part, used] += np.add.reduceat(counted[order], starts)
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums.ravel()[slots])], names=["slot", "total"])

    found = vectors.select("vector").mapInArrow(run, "slot long, total long")
    return found.groupBy("slot").agg(F.sum("total").alias("total"))


def codebooks(vectors: DataFrame, order: list, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """A codebook (entry, component) for each part, refined over all vectors.

    They start as the parts of the first ``entries`` vectors in the given order.  The vectors have one
    length, a multiple of ``parts``.  Only codebooks pass through the Spark driver.  No vectors, no codebooks.
    """
    first = vectors.orderBy(*order, "vector").limit(entries).select("vector").collect()
    if not first:
        return []
    books = list(np.array([r.vector for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1))
    for _ in range(rounds):
        sums = np.zeros((parts, len(first), books[0].shape[1] + 1), np.int64)
        for r in _part_sums(vectors, books).collect():
            sums.flat[r.slot] = r.total
        books = [np.where(s[:, -1:] > 0, s[:, :-1] // np.maximum(s[:, -1:], 1), b) for s, b in zip(sums, books)]
    return books


def encoded(vectors: DataFrame, keep: list, books: list[np.ndarray]) -> DataFrame:
    """The kept columns, ``code`` (two hexadecimal digits a part) and ``error`` (squared distance to what it stands for)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Gnat(b) for b in books]
        for batch in batches:
            if batch.num_rows:
                found = [t.nearest(rows) for t, rows in zip(trees, _parts(batch.column(len(keep)), len(books)))]
                codes = np.column_stack([e for e, _ in found]).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array([c.tobytes().hex() for c in codes]), pa.array(sum(d for _, d in found))],
                    names=names)

    rows = vectors.select(*keep, "vector")
    schema = rows.drop("vector").schema.add("code", "string").add("error", "long")
    names = schema.names
    return rows.mapInArrow(run, schema)


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, comma-joined."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def _sum_over(column: str, by: str, rows: DataFrame) -> tuple[DataFrame, Column]:
    sums = rows.groupBy(F.col(by).alias("_by")).agg(F.sum(column).alias("_sum"))
    return rows.join(sums, F.col(by).eqNullSafe(F.col("_by"))), F.col("_sum")


def vector_codes(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Every sound vector's code and error, with the error summed over its label."""
    keep = ["vec_id", "label"]
    vectors = saved(integer_vectors(read(spark, dataset_dir, "embeddings"), keep), "vectors")
    books = codebooks(vectors, ["vec_id"])
    rows, label_error = _sum_over("error", "label", saved(encoded(vectors, keep, books), "codes"))
    return rows.select("vec_id", "code", "error", label_error.alias("label_error"),
                       F.lit(codebook_digest(books)).alias("codebooks_sha256"))
