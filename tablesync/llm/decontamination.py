"""Find benchmark passages in documents by Wu-Manber multi-pattern search.

The benchmark's texts are cut into windows of consecutive words.  The search
looks at the last two words of the window under the cursor: a shift table says
how many positions cannot end an occurrence, and only where it says none are
the windows with that suffix compared word by word.  Most of a clean document
is skipped.

A benchmark larger than one block is searched block by block: each block is a
bounded amount of text sent to all tasks, and the hits of earlier blocks are
kept with the document, so no shuffle is needed.
"""

from __future__ import annotations


from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.corpus import map_texts, read, saved, text_of

WINDOW = 13
#: Benchmark text per search block, in characters; it bounds what tasks hold at a time.
BLOCK_CHARS = 1_000_000
#: A document is contaminated if at least one in so many of its words is hit.
HIT_SHARE = 20

# ASCII letters and digits and all bytes of other characters make words; A-Z are lower-cased.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


class WindowSearch:
    """Shift table and suffix buckets for windows of one length."""

    def __init__(self, length: int, windows: dict[tuple, set[str]]):
        self.length = length
        self.suffix = min(2, length)
        self.default = length - self.suffix + 1
        self.shift: dict = {}
        self.buckets: dict = {}
        for window, items in windows.items():
            for end in range(self.suffix, length + 1):
                block = window[end - self.suffix:end]
                self.shift[block] = min(self.shift.get(block, self.default), length - end)
            self.buckets.setdefault(window[-self.suffix:], []).append((window, items))

    def find(self, words: list[bytes]):
        """Yield the start of every occurrence with the items that hold it."""
        m, shift, default = self.length, self.shift, self.default
        end, n = m, len(words)
        pairs = self.suffix == 2
        while end <= n:
            block = (words[end - 2], words[end - 1]) if pairs else (words[end - 1],)
            step = shift.get(block, default)
            if step:
                end += step
                continue
            here = tuple(words[end - m:end])
            for window, items in self.buckets[block]:
                if window == here:
                    yield end - m, items
            end += 1


def searches(items: list[tuple[str, str]], window: int = WINDOW) -> list[WindowSearch]:
    """One search for full windows and one for each length of shorter items."""
    by_length: dict[int, dict[tuple, set[str]]] = {}
    for item, text in items:
        words = words_of(text or "")
        m = min(window, len(words))
        for k in range(len(words) - m + 1 if m else 0):
            by_length.setdefault(m, {}).setdefault(tuple(words[k:k + m]), set()).add(item)
    return [WindowSearch(m, windows) for m, windows in by_length.items()]


def _merged(spans: list[int]) -> list[int]:
    """Sorted, disjoint spans of a flat list start, end, start, end, ..."""
    out: list[int] = []
    for start, end in sorted(zip(spans[::2], spans[1::2])):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def _scorer(items: list[tuple[str, str]], window: int):
    finders = searches(items, window)

    def score(texts, spans_before, items_before):
        rows = []
        for text, spans, items in zip(texts, spans_before, items_before):
            words = words_of(text)
            spans, items = list(spans), set(items)
            for finder in finders:
                for start, found in finder.find(words):
                    if len(spans) and start <= spans[-1] and start >= spans[-2]:
                        spans[-1] = max(spans[-1], start + finder.length)
                    else:
                        spans += [start, start + finder.length]
                    items |= found
            spans = _merged(spans)
            rows.append((len(words), int(np.sum(spans[1::2]) - np.sum(spans[::2])), spans, sorted(items)))
        return rows

    return score


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, keep: list[str | Column], window: int = WINDOW,
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``keep`` columns with ``n_words``, ``n_hit`` (words inside any occurrence of
    a benchmark window), ``spans`` (hit word ranges, flat start and end) and ``items``.

    Null texts have no words.  Items with a null id or no words are ignored,
    repeated items count once, and an item shorter than a window is one window.
    """
    known = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item"),
                                                          text_of().alias("text"))
    size = known.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = size // block_chars + 1
    state = "n_words long, n_hit long, spans array<int>, items array<string>"
    n_keep = len(keep)
    df = docs.select(*keep, text_of().alias("_text"), F.array().cast("array<int>").alias("_spans"),
                     F.array().cast("array<string>").alias("_items"))
    kept = df.columns[:n_keep]
    for block in range(n_blocks):
        part = known.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == block)
        more = block < n_blocks - 1
        out = map_texts(df, [*kept, *(["_text"] if more else [])], state,
                        partial(_scorer, [tuple(r) for r in part.collect()], window),
                        [F.col("_text"), F.col("_spans"), F.col("_items")])
        if more:
            df = saved(out.select(*kept, "_text", F.col("spans").alias("_spans"), F.col("items").alias("_items")), "hits")
    return out


def is_contaminated(share: int = HIT_SHARE) -> Column:
    """At least one word is hit, and the hit words are at least 1 in ``share``."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))


def contamination_report(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """How much of every document comes from the benchmark, and whether it must go."""
    hits = benchmark_hits(read(spark, dataset_dir, "documents"), read(spark, dataset_dir, "benchmark"), ["doc_id"])
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
