"""Mix the sources of a corpus in given proportions.

The words of a source, its documents one after the other, are cut into blocks.
A target below the source's size draws that many words in different blocks; a
larger one takes the whole source first and draws the rest.  So every source
meets its target to the word, and no word is taken more often than the others
by more than one.

Drawn blocks are dealt to output shards by a splitting tree.  Its root holds
the exact number of drawn blocks of every source.  Each node halves its shards
and draws, from a multivariate hypergeometric distribution, how many blocks of
each source go left; so every shard is a random mixture and nothing is lost or
drawn twice.  A task works out only the nodes that its own blocks pass, each
from a seed of its own, so the tree is stored nowhere and reruns agree.  The
order of a source's blocks is a keyed permutation, computed and not sorted.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import lru_cache
from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.corpus import map_texts, read, saved, text_of

BLOCK_WORDS = 512
SHARD_BLOCKS = 4096
MAX_SOURCES = 100_000
WEIGHTS = (5, 2, 1)
SHARE = 1.5
REPEATS = 2
_WORD, _SPACE = r"[^\x20\x09-\x0D]", r"[\x20\x09-\x0D]"


def sized_documents(docs: DataFrame, keep: list) -> DataFrame:
    """``(doc, source, size, spot)``: the kept columns as one struct, with the document's number of words.

    Null texts have none.  ``spot`` orders the documents of a source at random,
    but alike in every run.
    """
    return saved(docs.select(
        F.struct(*keep).alias("doc"), F.col("source").cast("string").alias("source"),
        F.regexp_count(text_of(), F.lit(f"{_WORD}+")).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("spot")), "sized")


def source_sizes(sized: DataFrame) -> dict:
    """Words of each source, by name in code point order, null last.

    Sources are the classes that somebody weighs, so their list is small; more
    than ``MAX_SOURCES`` are refused.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources to weigh")
    return {r.source: r.size for r in sorted(rows, key=lambda r: (r.source is None, r.source))}


def targets(sizes: dict, weights: dict, share: float = SHARE, repeats: int = REPEATS) -> dict:
    """Words to take from each source, as fractions.

    Together they are ``share`` times the corpus, divided by weight.  No target
    exceeds ``repeats`` times its source; the others share what is left over.
    """
    found, left, rest = {}, Fraction(share) * sum(sizes.values()), list(sizes)
    while rest:
        unit = left / sum(weights[s] for s in rest)
        full = [s for s in rest if weights[s] * unit > repeats * sizes[s]]
        if not full:
            return found | {s: weights[s] * unit for s in rest}
        found |= {s: Fraction(repeats * sizes[s]) for s in full}
        left -= sum(found[s] for s in full)
        rest = [s for s in rest if s not in found]
    return found


def _scrambled(x: np.ndarray, key: int) -> np.ndarray:
    """A well-mixed unsigned 64-bit hash of each number."""
    x = (x.astype(np.uint64) + np.uint64((key * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def permuted(x: np.ndarray, n: int, key: int) -> np.ndarray:
    """The places of the numbers ``x`` in a random order of 0 to n - 1.

    A Feistel network permutes the next even power of two; numbers that leave
    the range are sent through it again until they return.
    """
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    x = x.astype(np.uint64)
    away = np.arange(len(x))
    while len(away):
        left, right = x[away] >> half, x[away] & mask
        for k in range(4):
            left, right = right, left ^ (_scrambled(right, 4 * key + k) & mask)
        x[away] = (left << half) | right
        away = away[x[away] >= n]
    return x.astype(np.int64)


def _drawn(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of n draws without replacement are good.

    Beyond a thousand million of one kind, which the generator does not take,
    the normal distribution stands in; totals stay exact.
    """
    if max(good, bad) < 10**9:
        return int(rng.hypergeometric(good, bad, n))
    total = good + bad
    spread = math.sqrt(n * (good / total) * (bad / total) * ((total - n) / max(1, total - 1)))
    return min(good, n, max(0, n - bad, round(n * good / total + spread * rng.standard_normal())))


class SplittingTree:
    """Deals numbered blocks of several sources to shards of equal size, at random."""

    def __init__(self, counts: list[int], shard_blocks: int, seed: int = 0):
        self.counts, self.total, self.seed = tuple(counts), sum(counts), seed
        self.shards = max(1, -(-self.total // shard_blocks))
        self.left_counts = lru_cache(1 << 14)(self._left_counts)

    def _first(self, shard: int) -> int:
        return shard * self.total // self.shards

    def _left_counts(self, low: int, high: int, counts: tuple) -> tuple:
        rng = np.random.default_rng([self.seed, low, high])
        room, rest, left = self._first((low + high) // 2) - self._first(low), sum(counts), []
        for n in counts:
            rest -= n
            left.append(_drawn(rng, n, rest, room))
            room -= left[-1]
        return tuple(left)

    def shard_of(self, source: np.ndarray, number: np.ndarray) -> np.ndarray:
        """The shard of each block, given its source and its place in the source's order."""
        found = np.zeros(len(number), np.int64)
        todo = [(0, self.shards, self.counts, np.arange(len(number)), number)]
        while todo:
            low, high, counts, rows, number = todo.pop()
            if not len(rows):
                continue
            if high - low == 1:
                found[rows] = low
                continue
            left = self.left_counts(low, high, counts)
            before = np.array(left)[source[rows]]
            goes, middle = number < before, (low + high) // 2
            todo.append((low, middle, left, rows[goes], number[goes]))
            right = tuple(n - m for n, m in zip(counts, left))
            todo.append((middle, high, right, rows[~goes], (number - before)[~goes]))
        return found


class _Source:
    """How one source is drawn: ``passes`` whole readings, then ``rest`` words in blocks of a random order."""

    def __init__(self, k: int, size: int, target: Fraction, block: int):
        self.k, self.size, self.target, self.block = k, size, float(target), block
        self.passes, self.rest = divmod(round(target), size) if size else (0, 0)
        self.blocks = -(-size // block)
        self.missing = self.blocks * block - size
        self.short = int(permuted(np.array([self.blocks - 1]), self.blocks, self.key(self.passes))[0]) if size else 0
        drawn = -(-self.rest // block)
        if drawn > self.short:
            drawn = -(-(self.rest + self.missing) // block)
        self.drawn = self.passes * self.blocks + (drawn if self.rest else 0)

    def key(self, reading: int) -> int:
        return (self.k << 8) + reading

    def draws(self, block: np.ndarray, reading: int) -> tuple[np.ndarray, np.ndarray]:
        """Place in the source's order and words taken, for blocks in one reading."""
        place = permuted(block, self.blocks, self.key(reading))
        if reading < self.passes:
            return place + reading * self.blocks, np.full(len(block), self.block)
        before = place * self.block - np.where(place > self.short, self.missing, 0)
        return place + reading * self.blocks, np.clip(self.rest - before, 0, self.block)


def _pieces(sources: dict, tree: SplittingTree, names: list, starts: list, sizes: list) -> list[tuple]:
    """For each document its source's size and target, and the pieces that the mixture takes."""
    starts, sizes = np.array(starts, np.int64), np.array(sizes, np.int64)
    pieces = [[] for _ in names]
    by_source: dict = {}
    for row, name in enumerate(names):
        by_source.setdefault(name, []).append(row)
    for name, rows in by_source.items():
        source, rows = sources[name], np.array(rows)
        rows = rows[sizes[rows] > 0]
        first = starts[rows] // source.block
        n = (starts[rows] + sizes[rows] - 1) // source.block - first + 1
        row = np.repeat(rows, n)
        block = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        for reading in range(source.passes + (source.rest > 0)):
            place, words = source.draws(block, reading)
            low = np.maximum(starts[row], block * source.block)
            high = np.minimum(starts[row] + sizes[row], block * source.block + words)
            taken = high > low
            shard = tree.shard_of(np.full(taken.sum(), source.k), place[taken])
            order = _scrambled(low[taken], source.key(reading)).view(np.int64)
            for r, *piece in zip(row[taken].tolist(), shard.tolist(), order.tolist(),
                                 (low - starts[row])[taken].tolist(), (high - low)[taken].tolist()):
                pieces[r].append(tuple(piece))
    return [(sources[name].size, sources[name].target, p) for name, p in zip(names, pieces)]


def mixture(sized: DataFrame, sizes: dict, goals: dict, block_words: int = BLOCK_WORDS,
            shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """``(doc, size, source_size, target, pieces)`` for every row of ``sized_documents``.

    ``pieces`` lists what the mixture takes of the document: the output
    ``shard``, the ``spot`` that orders the pieces of a shard at random,
    ``first_word`` (from 0) and ``n_words``.  Documents without words have no
    pieces.  Long documents are cut where blocks end.
    """
    sources = {name: _Source(k, sizes[name], goals[name], block_words) for k, name in enumerate(sizes)}

    def scorer():
        tree = SplittingTree([s.drawn for s in sources.values()], shard_blocks)
        return lambda *columns: _pieces(sources, tree, *columns)

    # Where a document's words start within its source: a sum over earlier groups of documents and one inside its group.
    # There are about as many groups as rows in each, so that neither sum has to pass a whole source.
    groups = math.isqrt(sized.count()) + 1
    rows = sized.withColumn("group", F.pmod("spot", F.lit(groups)))
    inside = Window.partitionBy("source", "group").orderBy("spot", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum("size").over(inside))
    earlier = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, 0)
    totals = rows.groupBy("source", "group").agg(F.sum("size").alias("n")).select(
        F.col("source").alias("s"), F.col("group").alias("g"), (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    placed = rows.join(totals, F.col("source").eqNullSafe(F.col("s")) & (F.col("group") == F.col("g")))
    return map_texts(
        placed, ["doc", "size"],
        "source_size long, target double, pieces array<struct<shard: long, spot: long, first_word: long, n_words: long>>",
        scorer, [F.col("source"), F.col("before") + F.col("end") - F.col("size"), F.col("size")])


def taken_words() -> Column:
    """Words that the mixture takes of a document, repeats counted."""
    return F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["n_words"])


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """``(doc, shard, text)``: the texts of the mixture, each shard in one partition and in random order.

    The kept columns of ``mixed`` must include ``text``.
    """
    pieces = mixed.select("doc", F.explode("pieces").alias("p"))
    words = F.regexp_extract_all("doc.text", F.lit(f"{_WORD}+{_SPACE}*"), F.lit(0))
    text = F.array_join(F.slice(words, F.col("p.first_word").cast("int") + 1, F.col("p.n_words").cast("int")), "")
    return pieces.repartition("p.shard").sortWithinPartitions("p.shard", "p.spot").select(
        F.col("doc").dropFields("text").alias("doc"), "p.shard", text.alias("text"))


def document_mix(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Every document with the words that a mixture of one and a half corpus sizes takes of it."""
    sized = sized_documents(read(spark, dataset_dir, "documents"), ["doc_id"])
    sizes = source_sizes(sized)
    mixed = mixture(sized, sizes, targets(sizes, dict(zip(sizes, cycle(WEIGHTS)))))
    return mixed.select("doc.doc_id", "size", "source_size", "target", taken_words().alias("taken"))
