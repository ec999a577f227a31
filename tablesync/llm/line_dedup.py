"""Remove repeated and nearly repeated lines across a corpus, keeping one line of each kind.

Equal lines form classes.  A class is described by its character shingles, one
starting at every character.  Classes that agree in a band of MinHash values
are candidates; their exact Jaccard similarity decides, and linked classes form
one component, of which the first line stays.

Within a band every class is first compared with one leader, so a large group
of alike lines costs one comparison each.  Classes of a band that are still in
different components are then compared with each other, so no link is lost.
Bands hold keys and a sketch of the MinHash values, one long per class, which
rules out most pairs at once.  Texts are fetched only for the pairs that are left.

Shingles are hashed in Arrow batches, because that takes a fraction of the time
that one row or array element per character takes in built-in expressions.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.components import components
from tablesync.llm.corpus import map_texts, read, saved, text_of

SHINGLE_CHARS = 12
SIMILARITY = 0.8
BANDS = 8
ROWS = 3
#: Each sketch holds two bits of so many MinHash values; the first of them also form the bands.
VALUES = 32
#: Similar lines agree in about 27 of the 32 fields of their sketches, and in fewer than this in 2 of 1,000 pairs.
ALIKE = 21
_RANDOM = random.Random(12)
_SALTS = [np.uint32(_RANDOM.getrandbits(32)) for _ in range(VALUES)]
_BASE, _MIX = np.uint64(_RANDOM.getrandbits(64) | 1), np.uint64(_RANDOM.getrandbits(64) | 1)
_BLOCK = 1 << 16


def _lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line, key)`` of every line that is not blank; equal lines share a key.

    Case and outer white space do not count.
    """
    rows = docs.select("doc_id", F.posexplode(F.split(text_of(), "\n")).alias("line_no", "line"))
    rows = rows.select("doc_id", "line_no", F.lower(F.btrim("line", F.lit(" \t\r"))).alias("line")).where("line != ''")
    return rows.withColumn("key", F.unhex(F.md5("line")))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every window of codes, put together from the hashes of its halves."""
    if width == 1:
        return codes
    left, right = width - width // 2, width // 2
    first = _window_hashes(codes, left)
    second = first if left == right else _window_hashes(codes, right)
    n = len(codes) - width + 1
    return first[:n] * np.uint64(pow(int(_BASE), right, 2**64)) + second[left:left + n]


def shingle_hashes(texts: list[str], shingle_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles at all characters of the texts, and where each text's begin.

    A text shorter than a shingle is one itself.
    """
    texts = [t.ljust(shingle_chars, "\0") for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    hashes = _window_hashes(codes, shingle_chars)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    inside = np.ones(len(codes), bool)
    for k in range(1, shingle_chars):
        inside[ends - k] = False
    counts = sizes - shingle_chars + 1
    return _mixed(hashes[inside[:len(hashes)]]), np.cumsum(counts) - counts


def lowest_hashes(texts: list[str], shingle_chars: int = SHINGLE_CHARS) -> np.ndarray:
    """The MinHash values of each text, one row per text; long texts are hashed in pieces."""
    pieces = [(k, t[a:a + _BLOCK + shingle_chars - 1]) for k, t in enumerate(texts)
              for a in range(0, max(1, len(t) - shingle_chars + 1), _BLOCK)]
    found, block, chars = [], [], 0
    for k, (_, piece) in enumerate(pieces):
        block.append(piece)
        chars += len(piece)
        if chars >= _BLOCK or k == len(pieces) - 1:
            hashes, starts = shingle_hashes(block, shingle_chars)
            hashes = (hashes >> np.uint64(32)).astype(np.uint32)
            found.append(np.stack([np.minimum.reduceat(hashes ^ salt, starts) for salt in _SALTS], 1))
            block, chars = [], 0
    owners = np.array([k for k, _ in pieces])
    return np.minimum.reduceat(np.concatenate(found), np.flatnonzero(np.diff(owners, prepend=-1)))


def _signed_lines(docs: DataFrame, shingle_chars: int) -> DataFrame:
    """``(doc_id, line_no, key, sketch, bands)`` of every line."""
    def signed(texts: list[str]) -> list[tuple]:
        if not texts:
            return []
        low = lowest_hashes(texts, shingle_chars).astype(np.uint64)
        fields = (low & np.uint64(3)) << np.arange(0, 2 * VALUES, 2, dtype=np.uint64)
        bands = np.zeros((len(texts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(ROWS):
            bands = _mixed(bands * _BASE + low[:, row:BANDS * ROWS:ROWS])
        return list(zip(np.bitwise_or.reduce(fields, 1).view(np.int64).tolist(), bands.view(np.int64).tolist()))

    keep = ["doc_id", "line_no", "key"]
    return saved(map_texts(_lines(docs), keep, "sketch long, bands array<long>", lambda: signed, [F.col("line")]), "lines")


def _alike_sketches(a: str, b: str) -> Column:
    """Whether two sketches agree in so many of their two-bit fields that the lines may be similar."""
    differing = F.col(a).bitwiseXOR(F.col(b))
    fields = differing.bitwiseOR(F.shiftrightunsigned(differing, 1)).bitwiseAND(F.lit(0x5555555555555555))
    return F.bit_count(fields) <= VALUES - ALIKE


def _only_keys(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """The lines whose key is among ``keys``, each key once.

    Most other lines are dropped before the shuffle, by a bitmap of the keys'
    hashes.  It has 65,536 rows of 64 bits at most, however many keys there are.
    """
    h = F.xxhash64("key")
    word, place = h.bitwiseAND(F.lit(0xFFFF)), F.shiftright(h, 16).bitwiseAND(F.lit(63)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    bitmap = keys.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    near = lines.withColumn("word", word).join(F.broadcast(bitmap), "word").where(F.col("bits").bitwiseAND(bit) != 0)
    # An inner join, because Spark would move a semi join in front of the bitmap.
    return near.select("key", "line").join(keys, "key").dropDuplicates(["key"])


def _similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float, shingle_chars: int) -> DataFrame:
    """The pairs ``(a, b)`` of keys whose lines have a high enough exact Jaccard similarity."""
    def similar(xs: list[str], ys: list[str]) -> list[tuple]:
        sets = {}
        different = list(dict.fromkeys(xs + ys))
        for k in range(0, len(different), 64):
            hashes, starts = shingle_hashes(different[k:k + 64], shingle_chars)
            sets |= zip(different[k:k + 64], map(np.unique, np.split(hashes, starts[1:])))
        found = []
        for x, y in zip(xs, ys):
            x, y = sets[x], sets[y]
            merged = np.sort(np.concatenate([x, y]))
            shared = np.count_nonzero(merged[1:] == merged[:-1])
            found.append((bool(shared >= similarity * (len(merged) - shared)),))
        return found

    full = pairs.join(texts.select(F.col("key").alias("a"), F.col("line").alias("x")), "a").join(
        texts.select(F.col("key").alias("b"), F.col("line").alias("y")), "b")
    found = map_texts(full, ["a", "b"], "similar boolean", lambda: similar, [F.col("x"), F.col("y")])
    return saved(found.where("similar").select("a", "b"), "similar")


def similar_lines(docs: DataFrame, lines: DataFrame, similarity: float = SIMILARITY, shingle_chars: int = SHINGLE_CHARS) -> DataFrame:
    """Links ``(a, b)`` between the keys of different lines that are similar enough.

    They connect the lines of a component, but do not list all its pairs.
    ``lines`` are the signed lines of the documents.
    """
    longs = {"sketch": F.col("sketch")} | {f"b{b}": F.col("bands")[b] for b in range(BANDS)}
    distinct = lines.groupBy("key").agg(*[F.min(c).alias(name) for name, c in longs.items()])
    spread = distinct.select("key", "sketch", F.explode(F.array(*list(longs)[1:])).alias("band")).repartition("band")
    several = spread.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    buckets = saved(spread.join(several, "band"), "buckets")
    texts = saved(_only_keys(_lines(docs).select("key", "line"), buckets.select("key").distinct()), "texts")

    # First every line of a band with the band's leader, its smallest key, which is often the same in other bands.
    leads = buckets.groupBy("band").agg(F.min(F.struct("key", "sketch")).alias("lead")).select(
        "band", F.col("lead.key").alias("b"), F.col("lead.sketch").alias("s"))
    pairs = buckets.join(leads, "band").where((F.col("key") != F.col("b")) & _alike_sketches("sketch", "s"))
    led = _similar_pairs(saved(pairs.select(F.col("key").alias("a"), "b").distinct(), "pairs"), texts, similarity, shingle_chars)

    # Then all lines of a band that still lie in different components.
    linked = components(led)
    placed = buckets.join(linked, buckets["key"] == linked["node"], "left").select(
        "band", "key", "sketch", F.coalesce("component", "key").alias("root"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = saved(placed.join(mixed.select("band"), "band"), "apart")
    other = apart.select("band", F.col("key").alias("b"), F.col("sketch").alias("s"), F.col("root").alias("r"))
    pairs = apart.join(other, (apart["band"] == other["band"]) & (F.col("key") < F.col("b")) & (F.col("root") != F.col("r"))
                       & _alike_sketches("sketch", "s"))
    return led.unionByName(_similar_pairs(saved(pairs.select(F.col("key").alias("a"), "b").distinct(), "pairs"),
                                          texts, similarity, shingle_chars))


def line_components(docs: DataFrame, similarity: float = SIMILARITY, shingle_chars: int = SHINGLE_CHARS) -> DataFrame:
    """``(doc_id, line_no, first_doc, first_line, kept)`` for every line that is not blank.

    ``first_doc`` and ``first_line`` name the component's first line, which is
    the one kept.  Null texts have no lines.  Rows that share a ``doc_id`` are
    taken as one document.
    """
    lines = _signed_lines(docs, shingle_chars)
    linked = components(similar_lines(docs, lines, similarity, shingle_chars))
    lines = lines.select("doc_id", "line_no", "key").join(linked, lines["key"] == linked["node"], "left").select(
        "doc_id", "line_no", F.coalesce("component", "key").alias("root"))
    firsts = lines.groupBy("root").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    return lines.join(firsts, "root").select(
        "doc_id", "line_no", F.col("first.doc_id").alias("first_doc"), F.col("first.line_no").alias("first_line"),
        F.col("first").eqNullSafe(F.struct("doc_id", "line_no")).alias("kept"))


def without_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents, with every line removed whose kind appears earlier in the corpus.

    All columns stay; ``text`` is null or blank where it was before.  A document
    of which no line is left is dropped: all it said stands elsewhere.
    """
    gone = line_components(docs, similarity).where("not kept").groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))
    lines = F.split("doc.text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    text = F.array_join(F.transform(stay, lambda k: F.get(lines, k)), "\n")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.struct(*columns).alias("doc")).join(gone, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")), "left")
    rows = rows.withColumn("text", F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(text))
    return rows.where(r"gone is null or text rlike '\\S'").select(
        *[F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def document_lines(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Every line of the corpus with the line it repeats and whether it stays."""
    return line_components(read(spark, dataset_dir, "documents"))
