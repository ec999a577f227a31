"""Pack documents into training sequences with a grouping genetic algorithm.

A solution is a grouping of pieces into sequences.  A child takes one parent's
grouping and gets whole well-filled sequences of the other injected; sequences
that then hold a piece twice are dissolved, and their displaced pieces are put
back by best fit.  Pieces are dealt at random into shards of bounded size, so
the work of a shard does not grow with the corpus.  Several islands evolve
each shard on their own, as separate Spark tasks, and exchange their best
solutions between rounds.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.corpus import read, saved, text_of
from tablesync.llm.tokens import encoder, vocabulary

CAPACITY = 2048
SEPARATOR_ID = 0
SHARD_PIECES = 4096
ISLANDS = 3
ROUNDS = 2
GENERATIONS = 4
POPULATION = 4

Solution = list[list[int]]  # the pieces of each sequence


def best_fit(lengths: list[int], pieces: list[int], groups: Solution, capacity: int = CAPACITY) -> Solution:
    """Put pieces, longest first, where they leave the least room; opens new groups as needed."""
    room = sorted((capacity - sum(lengths[p] for p in g), k) for k, g in enumerate(groups))
    for p in sorted(pieces, key=lambda p: (-lengths[p], p)):
        at = bisect_left(room, (lengths[p], -1))
        if at < len(room):
            free, k = room.pop(at)
            groups[k].append(p)
        else:
            free, k = capacity, len(groups)
            groups.append([p])
        if free > lengths[p]:
            insort(room, (free - lengths[p], k))
    return groups


def fitness(lengths: list[int], solution: Solution, capacity: int = CAPACITY) -> float:
    """Fewer sequences are better; among equals, the one with fuller and emptier ones."""
    return -len(solution) + sum((sum(lengths[p] for p in g) / capacity) ** 2 for g in solution) / max(len(solution), 1)


def crossover(lengths: list[int], mother: Solution, father: Solution, rng: random.Random,
              capacity: int = CAPACITY) -> Solution:
    """The mother's grouping with some of the father's fullest sequences injected."""
    fill = [sum(lengths[p] for p in g) for g in father]
    full = sorted(range(len(father)), key=lambda k: -fill[k])[:max(1, len(father) // 2)]
    injected = [list(father[k]) for k in full if rng.random() < 0.5]
    taken = {p for g in injected for p in g}
    kept, displaced = [], []
    for g in mother:
        if taken.isdisjoint(g):
            kept.append(list(g))
        else:
            displaced += [p for p in g if p not in taken]
    # Dissolve the emptiest sequence too: only that can free a whole one.
    if kept:
        displaced += kept.pop(min(range(len(kept)), key=lambda k: sum(lengths[p] for p in kept[k])))
    return best_fit(lengths, displaced, injected + kept, capacity)


def evolve(lengths: list[int], elites: list[Solution], seed: int, capacity: int = CAPACITY) -> Solution:
    """The best solution of one island after a round; starts from the given elites."""
    fewest = -(-sum(lengths) // capacity)
    if not elites:
        elites = [best_fit(lengths, list(range(len(lengths))), [], capacity)]
    best = min(elites, key=len)
    if len(best) <= fewest:  # no grouping can have fewer
        return best
    rng = random.Random(seed)
    population = list(elites)
    while len(population) < POPULATION:
        first = rng.sample(range(len(lengths)), len(lengths) // 4)
        rest = sorted(set(range(len(lengths))).difference(first))
        population.append(best_fit(lengths, rest, best_fit(lengths, first, [], capacity), capacity))
    population.sort(key=lambda s: -fitness(lengths, s, capacity))
    for _ in range(GENERATIONS):
        mother, father = rng.sample(population, 2)
        population.append(crossover(lengths, mother, father, rng, capacity))
        population.sort(key=lambda s: -fitness(lengths, s, capacity))
        population.pop()
        if len(population[0]) <= fewest:
            break
    return population[0]


def token_pieces(docs: DataFrame, content: str, capacity: int = CAPACITY) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: documents as pieces of at most ``capacity`` ids.

    Every document ends with the separator id; only longer ones are cut.
    """
    end = np.array([SEPARATOR_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", text_of().alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _island_round(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                elites = []
                for places in row["elites"]:
                    groups: Solution = [[] for _ in range(max(places) + 1)]
                    for p, k in enumerate(places):
                        groups[k].append(p)
                    elites.append(groups)
                best = evolve(row["lengths"], elites, row["shard"] * 1009 + row["island"] * 31 + len(elites), capacity)
                places = np.zeros(len(row["lengths"]), np.int32)
                for k, g in enumerate(best):
                    places[g] = k
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]], pa.int64()), pa.array([len(best)], pa.int32()),
                     pa.array([places], pa.list_(pa.int32()))], names=["shard", "sequences", "places"])
    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``.

    Offsets within a sequence have no gaps.  An empty table gives an empty
    result; equal lengths and repeated rows are separate pieces.
    """
    columns = pieces.columns
    n_shards = pieces.count() // shard_pieces + 1
    # The rows are spread by their content; repeated rows only differ by their number.
    shard = F.pmod(F.xxhash64(*columns, F.monotonically_increasing_id()), F.lit(n_shards))
    shards = saved(pieces.select(shard.alias("shard"), F.struct(*columns).alias("piece"))
                   .groupBy("shard").agg(F.collect_list("piece").alias("pieces")), "shards")
    lengths = shards.select("shard", F.col("pieces.length").alias("lengths"))
    islands = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")
    elites = F.array().cast("array<array<int>>").alias("elites")
    state = lengths.select("shard", "lengths", elites)
    for _ in range(ROUNDS):
        tasks = state.select("*", islands).repartition("shard", "island")
        solved = saved(tasks.mapInArrow(_island_round(capacity), "shard long, sequences int, places array<int>"), "elites")
        state = lengths.join(solved.groupBy("shard").agg(F.collect_set("places").alias("elites")), "shard")
    best = solved.groupBy("shard").agg(F.min_by("places", "sequences").alias("places"))
    rows = shards.join(best, "shard").select("shard", F.explode(F.arrays_zip("pieces", "places")).alias("x"))
    placed = rows.select("x.pieces.*", (F.shiftleft("shard", 32) + F.col("x.places")).alias("sequence_id"))
    # A sequence holds at most ``capacity`` pieces.
    before = Window.partitionBy("sequence_id").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))


def packed_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """All documents as pieces placed in sequences of at most 2048 tokens."""
    return pack(saved(token_pieces(read(spark, dataset_dir, "documents"), vocabulary()), "pieces"))
