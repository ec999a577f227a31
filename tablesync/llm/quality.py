"""Document quality by histogram gradient-boosted trees over text statistics.

The trees are grown on a bounded sample of labelled documents: every statistic
is binned once, and splits are chosen from per-bin gradient sums.  The trees
are complete, stored level by level in flat arrays, so that numpy moves a whole
batch of documents down one level of every tree at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.corpus import map_texts, read, text_of

#: At most so many labelled documents are used to grow the trees.
SAMPLE_ROWS = 20_000
TREES = 60
DEPTH = 4
BINS = 64
RATE = 0.2
SMOOTHING = 1.0

_UPPER = bytes(range(0x41, 0x5B))
_LOWER = bytes(range(0x61, 0x7B))
_DIGITS = bytes(range(0x30, 0x3A))
_STOPS = b".,;:?"
_SYMBOLS = b"#*$%&<>~^_=+\\/@"


def statistics(text: str) -> tuple[float, ...]:
    """Numbers that describe how a text is written, not what it says."""
    data = text.encode()
    n = max(len(data), 1)
    share = lambda chars: (len(data) - len(data.translate(None, chars))) / n
    words = data.split()
    n_words = max(len(words), 1)
    distinct = len(set(words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_lines = max(len(lines), 1)
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    ended = sum(line.rstrip()[-1:] in (b".", b"!", b"?") for line in lines)
    return (
        np.log1p(len(data)), np.log1p(len(words)), len(data) / n_words, distinct / n_words, repeats / n_words,
        share(_UPPER), share(_LOWER), share(_DIGITS), share(_STOPS), share(_SYMBOLS), share(b"|"), share(b"!"),
        share(b"\"'()[]{}"), len(set(lines)) / n_lines, np.log1p(n_words / n_lines), ended / n_lines,
        max(map(len, words), default=0) / 100,
    )


@dataclass
class Forest:
    """Complete trees in flat arrays: the children of node i are 2i + 1 and 2i + 2."""

    features: np.ndarray  # (trees, 2 ** depth - 1)
    limits: np.ndarray  # go right if the value is above
    leaves: np.ndarray  # (trees, 2 ** depth)
    base: float

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        inner = self.features.shape[1]
        trees = np.arange(len(self.features))
        at = np.zeros((len(x), len(trees)), np.int64)
        rows = np.arange(len(x))[:, None]
        for _ in range((inner + 1).bit_length() - 1):
            at = 2 * at + 1 + (x[rows, self.features[trees, at]] > self.limits[trees, at])
        return 1 / (1 + np.exp(-self.base - self.leaves[trees, at - inner].sum(1)))


def grow(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Forest:
    """Fit a forest to rows ``x`` and labels ``y`` of 0 and 1.

    With no rows every document scores one half; with one class only, the
    smoothed share of that class.
    """
    inner = 2 ** depth - 1
    share = (y.sum() + 1) / (len(y) + 2)
    out = Forest(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)),
                 float(np.log(share / (1 - share))))
    if len(y) == 0 or y.min() == y.max():
        return out
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], 1)
    score = np.full(len(y), out.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, n = 2 ** level - 1, 2 ** level
            here = node - first
            best = np.full(n, 1e-6)
            for f in range(x.shape[1]):
                if not len(edges[f]):
                    continue
                slot = here * BINS + binned[:, f]
                g = np.bincount(slot, gradient, n * BINS).reshape(n, BINS).cumsum(1)
                h = np.bincount(slot, weight, n * BINS).reshape(n, BINS).cumsum(1)
                gain = (g ** 2 / (h + SMOOTHING) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + SMOOTHING)
                        - g[:, -1:] ** 2 / (h[:, -1:] + SMOOTHING))[:, :len(edges[f])]
                k = gain.argmax(1)
                top = gain[np.arange(n), k]
                better = np.flatnonzero(top > best)
                best[better] = top[better]
                out.features[t, first + better] = f
                out.limits[t, first + better] = edges[f][k[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), out.features[t, node]] > out.limits[t, node])
        leaf = node - inner
        out.leaves[t] = RATE * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + SMOOTHING)
        score += out.leaves[t, leaf]
    return out


def _describe():
    return lambda texts: [(statistics(t),) for t in texts]


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Forest:
    """Grow a forest on at most ``rows`` documents that ``labels`` marks in ``quality``.

    The sample takes the labelled ids with the smallest hashes.  Labels with a
    null or a value other than 0 and 1 are ignored.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "quality").limit(rows))
    texts = docs.select("doc_id", text_of().alias("text")).join(F.broadcast(chosen), "doc_id")
    found = map_texts(texts, ["doc_id", "quality"], "x array<double>", _describe).orderBy("doc_id").limit(rows).toPandas()
    x = np.array(found["x"].tolist()) if len(found) else np.zeros((0, len(statistics(""))))
    return grow(x, found["quality"].to_numpy(float))


def score(docs: DataFrame, forest: Forest, keep: list[str | Column]) -> DataFrame:
    """The ``keep`` columns with ``score``, the probability of label 1; null texts score as empty ones."""

    def scorer():
        def run(texts):
            if not texts:
                return []
            return [(float(p),) for p in forest.probabilities(np.array([statistics(t) for t in texts]))]
        return run

    return map_texts(docs, keep, "score double", scorer)


def held_out() -> Column:
    """A third of all ids, by checksum, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_quality(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Score every document, with the trees grown only on ids that are not held out."""
    docs = read(spark, dataset_dir, "documents")
    forest = fit(docs, read(spark, dataset_dir, "labels").where(~held_out()))
    return score(docs, forest, ["doc_id"]).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
