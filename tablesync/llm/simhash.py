"""Near-duplicate documents by SimHash with multi-index hashing.

A document's fingerprint has a bit for each bit position that is set in over
half of its shingles' hashes.  Documents whose fingerprints differ in few bits
are linked, and linked documents form a group.

Fingerprints are compared without forming all pairs.  The 64 bits are cut into
segments.  If two fingerprints differ in at most k bits, then in some segment
they differ by no more than that segment's small radius, so every fingerprint
looks up its Hamming ball in one table per segment, and the full distance of
each match is verified.  Copies share a fingerprint and are compared once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.components import components
from tablesync.llm.corpus import map_texts, read, saved

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; 0 when it has no words.

    A-Z are lower-cased, words are separated by ASCII white space, and a text
    with fewer words than a shingle is one shingle.  Repeated shingles count
    each time.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    hashes = np.array([hashed(joined[a:b - 1], SEED) for a, b in zip(starts, last)], "<u8")
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[k:k + _BLOCK].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, print)`` with the fingerprint as a signed long, one row per document."""

    def scorer():
        return lambda texts: [(fingerprint(t, shingle_words),) for t in texts]

    return map_texts(docs, ["doc_id"], "print long", scorer)


def segments(max_bits: int) -> list[tuple[int, int, int]]:
    """``(first bit, width, radius)`` of each segment.

    Half as many segments as allowed bits, plus one, with radii that sum to
    ``max_bits + 1 - number of segments``: a pair beyond every radius would
    differ in more than ``max_bits`` bits.
    """
    n = max_bits // 2 + 1
    spare = max_bits + 1 - n
    cuts = [round(64 * i / n) for i in range(n + 1)]
    return [(cuts[i], cuts[i + 1] - cuts[i], spare // n + (i < spare % n)) for i in range(n)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints, a < b, that differ in 1 to ``max_bits`` bits."""
    tables, lookups = [], []
    for k, (first, width, radius) in enumerate(segments(max_bits)):
        mask = _signed(((1 << width) - 1) << first)
        ball = [_signed(sum(1 << (first + i) for i in flips))
                for r in range(radius + 1) for flips in combinations(range(width), r)]
        own = F.col("print").bitwiseAND(F.lit(mask))
        tables.append(F.struct(F.lit(k).alias("segment"), own.alias("value")))
        lookups += [F.struct(F.lit(k).alias("segment"), own.bitwiseXOR(F.lit(x)).alias("value")) for x in ball]
    table = prints.select(F.col("print").alias("b"), F.explode(F.array(*tables)).alias("at")).select("b", "at.*")
    lookup = prints.select(F.col("print").alias("a"), F.explode(F.array(*lookups)).alias("at")).select("a", "at.*")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    found = lookup.join(table, (lookup["segment"] == table["segment"]) & (lookup["value"] == table["value"])
                        & (F.col("a") < F.col("b")) & close)
    return found.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, print, component_id)``: every document with its group.

    The group is named by its smallest ``doc_id``.  Null and blank texts have
    fingerprint 0 and are linked like any other.  Rows that repeat a
    ``doc_id`` stay separate rows; a null ``doc_id`` is never a group's name
    unless all of its group are null.
    """
    prints = saved(fingerprints(docs, shingle_words), "prints")
    linked = components(near_links(prints.select("print").distinct(), max_bits))
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    classes = classes.join(linked, classes["print"] == linked["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("root"))
    names = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = classes.join(names, "root").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def document_groups(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near-duplicates."""
    groups = near_duplicates(read(spark, dataset_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
