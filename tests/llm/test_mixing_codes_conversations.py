"""Source mixing, vector codes and conversation repair on small made-up rows, against plain Python versions."""

import hashlib
import heapq
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from tablesync.llm import conversations, mixing, vector_codes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def mixed(spark, rows, weights, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, doc string")
    sized = mixing.sized_documents(docs, ["doc_id", "text"])
    sizes = mixing.source_sizes(sized)
    goals = mixing.targets(sizes, {s: weights.get(s, 1) for s in sizes})
    return goals, mixing.mixture(sized, sizes, goals, **options)


def test_sources_meet_their_targets_and_no_word_is_taken_three_times(spark):
    rng = random.Random(1)
    rows = [(k, " ".join(f"w{k}_{i}" for i in range(rng.choice([0, 1, 7, 60, 3000]))), rng.choice(["a", "a", "a", "b", None]), "x", None)
            for k in range(200)] + [(900, None, "empty", None, None), (None, "one two", "a", None, None), (1, "again", "a", None, None)]
    goals, mix = mixed(spark, rows, {"a": 1, "b": 9, None: 3}, block_words=16, shard_blocks=40)
    found = mix.collect()
    assert len(found) == len(rows)
    taken = dict.fromkeys(goals, 0)
    source = {(r[0], r[1]): r[2] for r in rows}
    for r in found:
        assert r.size == len(WORD.findall(r.doc.text or ""))
        counts = np.zeros(r.size, int)
        for p in r.pieces:
            counts[p.first_word:p.first_word + p.n_words] += 1
        assert not len(counts) or counts.max() <= 2
        taken[source[r.doc.doc_id, r.doc.text]] += int(counts.sum())
    assert taken == {s: round(t) for s, t in goals.items()}

    texts = mixing.mixed_texts(mix).collect()
    assert sum(len(WORD.findall(r.text)) for r in texts) == sum(taken.values())
    blocks_in_shards = [sum(1 for r in texts if r.shard == k) for k in {r.shard for r in texts}]
    assert len(blocks_in_shards) > 5


def test_targets_stop_at_twice_the_source_and_share_the_rest():
    assert mixing.targets({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}) == {
        "a": 20, "b": Fraction(590, 3), "c": Fraction(295, 3)}
    assert mixing.targets({"a": 0}, {"a": 5}) == {"a": 0}
    assert mixing.targets({}, {}) == {}


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000])
def test_permutation_is_one_to_one(n):
    assert sorted(mixing.permuted(np.arange(n), n, 5)) == list(range(n))


def test_splitting_tree_deals_every_block_to_shards_of_equal_size():
    counts = [500, 0, 33, 2000]
    tree = mixing.SplittingTree(counts, 100)
    source = np.repeat(np.arange(4), counts)
    shards = tree.shard_of(source, np.concatenate([np.arange(n) for n in counts]))
    assert set(np.bincount(shards)) <= {97, 98, 100, 99} and len(np.bincount(shards)) == 26
    assert np.bincount(shards[source == 3]).min() > 50


def test_mixing_an_empty_table(spark):
    goals, mix = mixed(spark, [], {})
    assert goals == {} and mix.count() == 0


@pytest.mark.parametrize("spread", [1, 30, 5000])
def test_gnat_equals_all_comparisons(spread):
    rng = np.random.default_rng(spread)
    entries, queries = rng.integers(-spread, spread + 1, (256, 5)), rng.integers(-spread, spread + 1, (700, 5))
    squares = ((queries[:, None] - entries) ** 2).sum(2)
    found, best = vector_codes.Gnat(entries).nearest(queries)
    assert (found == squares.argmin(1)).all() and (best == squares.min(1)).all()


def test_vector_codes_equal_a_plain_version(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(0, 0.2, (60, 8))
    rows = [(k, v.tolist(), "x") for k, v in enumerate(x)] + [(3, x[3].tolist(), None)]
    bad = [(70, None, "x"), (71, [None] + [0.5] * 7, "x"), (72, [float("nan")] * 8, "x"), (73, [float("inf")] * 8, "x")]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, code string")
    vectors = vector_codes.integer_vectors(table, ["vec_id"])
    books = vector_codes.codebooks(vectors, ["vec_id"], parts=2, entries=5, rounds=3)
    whole = np.array([np.floor(np.float32(v).astype(float) * 1024) for _, v, _ in rows], int).reshape(-1, 2, 4).swapaxes(0, 1)
    order = sorted(range(len(rows)), key=lambda k: (rows[k][0], k))[:5]
    plain = [part[order].copy() for part in whole]
    for _ in range(3):
        for part, book in zip(whole, plain):
            near = ((part[:, None] - book) ** 2).sum(2).argmin(1)
            for e in set(near):
                book[e] = part[near == e].sum(0) // (near == e).sum()
    assert all((a == b).all() for a, b in zip(books, plain))
    squares = [((part[:, None] - book) ** 2).sum(2) for part, book in zip(whole, plain)]
    want = sorted((r[0], "".join(f"{s[k].argmin():02x}" for s in squares), sum(int(s[k].min()) for s in squares)) for k, r in enumerate(rows))
    assert sorted(map(tuple, vector_codes.encoded(vectors, ["vec_id"], books).collect())) == want

    none = vector_codes.integer_vectors(table.where("vec_id >= 70"), ["vec_id"])
    assert vector_codes.codebooks(none, ["vec_id"]) == []
    assert vector_codes.encoded(none, ["vec_id"], []).count() == 0


def cheapest(turns):
    """Cost, edits and turns of the best repair, by trying edits in order of cost; turns are (role, text, fault)."""
    after = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
    heap, seen = [(0, "", 0, 0, ())], set()
    while True:
        cost, edits, k, state, out = heapq.heappop(heap)
        if (k, state) in seen:
            continue
        seen.add((k, state))
        if k == len(turns) and state in (0, 3):
            return cost, edits, out
        new = 3 if state == 2 else 2
        role = "assistant" if state == 2 else "user"
        heapq.heappush(heap, (cost + 2, edits + "I", k, new, (*out, (role, ""))))
        if k < len(turns):
            old, text, fault = turns[k]
            heapq.heappush(heap, (cost + 3, edits + "D", k + 1, state, out))
            if fault in ("", "t"):
                extra = len(fault)
                heapq.heappush(heap, (cost + 2 + extra, edits + "R", k + 1, new, (*out, (role, text))))
                if (old[:1], state) in after:
                    heapq.heappush(heap, (cost + extra, edits + "K", k + 1, after[old[:1], state], (*out, (old, text))))


def test_edits_equal_a_search_over_all_repairs():
    rng = random.Random(8)
    for _ in range(300):
        runs = [(rng.choice("sua-") + rng.choice(["", "", "", "b", "r", "t"]), rng.choice([1, 1, 2, 9])) for _ in range(rng.randrange(7))]
        turns = [(s[0], "", s[1:]) for s, n in runs for _ in range(n)]
        assert conversations.cheapest_edits(runs) == cheapest(turns)[:2]
    cost, edits = conversations.cheapest_edits([("u", 100_001)])
    assert (cost, len(edits)) == (100_000 + 2, 100_002)


def test_repaired_conversations_equal_a_plain_version(spark):
    rng = random.Random(5)
    # Made-up chat turns, many of them damaged on purpose.
    rows = [(rng.choice([1, 2, 3, 4, None]), rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "system", None, ""]),
             rng.choice(["Yes.", "No!", "cut off", "", " \t", None, "Why?  ", f"Text {k}."]), "x") for k in range(90)]
    rows += [(9, 1, "user", "Hello.", "x")] * 40
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, report string")
    found = {r.conv_id: r for r in conversations.repair_reports(turns).collect()}
    repaired: dict = {}
    for r in conversations.repaired_turns(turns).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(found) == {r[0] for r in rows}
    for conv_id, got in found.items():
        mine = [(t, " " if role is None else role, " " if text is None else text) for c, t, role, text, _ in rows if c == conv_id]
        mine.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
        seen, marked = set(), []
        for _, role, text in mine:
            words = WORD.findall(text)
            fault = "b" if not words else "r" if (role, text) in seen else "t" if words[-1][-1] not in ".!?" else ""
            seen.add((role, text))
            marked.append((role, text, fault))
        numbers = {t for t, _, _ in mine if t is not None}
        cost, edits, out = cheapest(marked)
        assert tuple(got)[1:] == (
            max(numbers) - min(numbers) + 1 - len(numbers), *[sum(f == k for _, _, f in marked) for k in "brt"],
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:])), cost, edits,
            hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest())
        assert repaired.get(conv_id, []) == list(out)
    assert conversations.repair_reports(turns.limit(0)).count() == 0
