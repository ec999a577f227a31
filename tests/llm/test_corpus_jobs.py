"""Corpus jobs on small made-up texts, against plain Python versions of the same rules."""

import random
import time
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tablesync.llm import decontamination, line_dedup, packing, personal_data, quality, simhash, token_files, url_filter
from tablesync.llm.components import components
from tablesync.llm.main_text import main_text
from tablesync.llm.tokens import WordEncoder, vocabulary

RNG = random.Random(7)
WORDS = ["".join(RNG.choice("aeioulnrst") for _ in range(RNG.randint(2, 9))) for _ in range(400)]


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    """Documents with extra columns whose names the jobs use themselves."""
    rows = [(i, t, None, "x", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, component_id double")


ODD = [None, "", "  \n ", prose(300, 1), prose(300, 1), prose(3000, 2), "Ünï ćödé — ΑΣ Ж 你好 'tis we'll 3.14 a\tb <|x|>", "word"]


def test_components_match_a_plain_search(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(k, k + 1) for k in range(100, 130)] + [(5, None)]
    root = {x: x for p in pairs for x in p if x is not None}
    for _ in root:
        for a, b in pairs:
            if b is not None:
                root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert {x: found.get(x, x) for x in root} == root
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_word_encoder_equals_the_whole_text():
    encode = WordEncoder(vocabulary())
    texts = [t or "" for t in ODD]
    for text, ids in zip(texts, encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encode.full.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("high", [2, 300, 40_000, 2**32 - 1])
def test_packed_ids_round_trip(high):
    for n in (0, 1, 59, 61, 5000):
        ids = np.random.default_rng(n).integers(0, high, n, dtype=np.uint32, endpoint=True)
        assert (token_files.decode_ids(token_files.encode_ids(ids)) == ids).all()


def test_token_files_hold_every_document_in_order(spark):
    content = vocabulary()
    got = token_files.read_documents(token_files.write_blocks(documents(spark, ODD), content, block_ids=500)).orderBy("doc_id").collect()
    ids = [ids + np.array([2], "<u4").tobytes() for ids in WordEncoder(content)([t or "" for t in ODD])]
    assert [bytes(r.ids) for r in got] == ids
    assert [r.start for r in got] == [sum(map(len, ids[:k])) // 4 for k in range(len(ids))]


def test_packing_keeps_every_piece_and_wastes_little(spark):
    docs = documents(spark, ODD + [prose(RNG.randint(20, 1500), k) for k in range(150)])
    pieces = packing.token_pieces(docs, vocabulary())
    rows = packing.pack(pieces, shard_pieces=60).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length) for r in rows) == sorted(
        (r.doc_id, r.piece, r.start, r.length) for r in pieces.collect())
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 2048
    assert len(by_sequence) <= sum(r.length for r in rows) / 2048 * 1.1 + 4
    assert packing.pack(pieces.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    base = prose(400, 9).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 400, 13)]
    rows = simhash.near_duplicates(documents(spark, ODD + near)).orderBy("doc_id").collect()
    prints = [r.print & (2**64 - 1) for r in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    assert [r.component_id for r in rows] == root


def test_benchmark_words_are_found_in_one_block_or_many(spark):
    passage, short = prose(40, 20), "only five words in here"
    texts = ODD + [f"{prose(50, 21)} {passage.upper()}! {prose(30, 22)}", f"x {short} y", f"{prose(600, 23)} {' '.join(passage.split()[:13])}"]
    benchmark = spark.createDataFrame([(1, passage), (2, short), (3, None), (None, "x"), (1, passage)], "item_id long, text string")
    for block in (1_000_000, 100):
        rows = decontamination.benchmark_hits(documents(spark, texts), benchmark, ["doc_id"], block_chars=block).withColumn(
            "bad", decontamination.is_contaminated()).orderBy("doc_id").collect()
        assert [(r.n_hit, r["items"], r.bad) for r in rows[-3:]] == [(40, ["1"], True), (5, ["2"], True), (13, ["1"], False)]
        assert all(r.n_hit == 0 for r in rows[:-3])


def test_one_line_of_each_kind_stays(spark):
    line, other = prose(60, 30), prose(60, 31)
    edited = line.replace(line.split()[30], "edited", 1)
    docs = documents(spark, [None, "", f"{line}\n{other}", f"{edited}\n\nown line of this text", other.upper()])
    rows = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert rows == {0: None, 1: "", 2: f"{line}\n{other}", 3: "\nown line of this text"}
    assert line_dedup.without_repeated_lines(docs).columns == docs.columns


def test_rows_that_share_a_document_id_stay_apart(spark):
    twice, line = prose(80, 40), prose(60, 41)
    texts = [(1, twice), (1, twice), (2, line), (None, f"{prose(50, 42)}\n{line}"), (None, f"{prose(50, 43)}\n{prose(50, 44)}")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    order = lambda rows: sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)
    assert order(corpus_pipeline.distinct_lines(spark, docs, "")) == sorted(
        [(1, twice), (2, line), (None, prose(50, 42)), texts[4]], key=str)
    assert order(corpus_pipeline.distinct_documents(spark, docs, "")) == sorted(texts[1:], key=str)


def test_lines_are_compared_beyond_the_start_of_their_words(spark):
    rng = random.Random(12)
    signs = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(150))
    texts = [signs, signs[:12] + signs[80:], "x" + signs, "https://example.org/one/page", "https://example.org/another/text"]
    rows = line_dedup.without_repeated_lines(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == {k: texts[k] for k in (0, 1, 3, 4)}


def test_personal_data_by_format(spark):
    texts = [None, "mail a.b@c-d.example.org, x@y and 1.2.3.4.5 or 300.1.1.1", "é 4111 1111 1111 1111 no 4111111111111112 +49 (30) 123-4567.", "9" * 50_000]
    rows = personal_data.find(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.base] for r in rows] == [[], [(0, 5, 24), (1, 34, 41)], [(2, 2, 21), (3, 42, 59)], []]


def test_values_in_trusted_contexts_are_learned(spark):
    seen = [(f"card{k}", "card", "left", "", "x") for k in range(40)]
    rows = [(v, 2, "my card", "", "") for v, *_ in seen] + [("typo", None, "my card", "", ""), ("free", None, "some other", "", "")]
    found = personal_data.trusted_values(spark.createDataFrame(rows, "value string, kind int, left string, right string, around string"))
    assert [tuple(r) for r in found.collect()] == [("typo", 2)]


def test_known_and_mistyped_numbers_are_found_in_trusted_contexts(spark):
    # All numbers are made up for the test.
    phones = [f"please call me at +49151123456{k} after work today" for k in range(10, 40)]
    cards = [f"paid with card number {n} as agreed before" for n in (
        "4111 1111 1111 1111", "5500 0000 0000 0004", "4012 8888 8888 1881", "4222 2222 2222 2220", "6011 0000 0000 0004",
        "5105 1051 0510 5100", "5555 5555 5555 4444", "6011 1111 1111 1117", "3530 1113 3330 0000", "3566 0020 2036 0505")]
    texts = [*phones, *cards, "please call me at 4915112345610 after work today", "paid with card number 4111 1111 1111 1112 as agreed before",
             "part 4915112345611 is out of stock"]
    rows = personal_data.find(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.spans] for r in rows[-3:]] == [[(3, 18, 31)], [(2, 22, 41)], []]
    assert not any(r.base for r in rows[-3:])


def test_names_without_digits_are_found_where_addresses_stand(spark):
    # All addresses are made up for the test.
    names = [f"{a}.{b}" for a in ("ann", "bob", "cy", "dee", "eve") for b in ("oak", "elm", "fir", "ash")]
    texts = [*[f"so send mail to {n}@example.org for more help" for n in names],
             "so  send mail to jane.doe@localhost for more help", "so send mail to janedoe for more help", "we send a letter to janedoe"]
    rows = personal_data.find(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.spans] for r in rows[-3:]] == [[(0, 17, 35)], [(0, 16, 23)], []]
    assert all(r.spans == r.base for r in rows[:-3])


def test_address_rules_and_learned_templates(spark):
    urls = [None, "no address", "HTTP://A.Org/x?y", "http://example.org/es/1", "http://sub.example.org/en/12#t", "http://x.com/de/1", "http://x.net/a"]
    rows = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), ["page_id"]).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == [
        ("", "", None), ("", "", None), ("a.org", "/x", "org/"), ("example.org", "/es/1", "example.org/es/"),
        ("sub.example.org", "/en/12", "example.org/en/1"), ("x.com", "/de/1", "com/de/"), ("x.net", "/a", None)]
    assert [r.verdict for r in rows][2:6] == ["allow", "block", "block", "block"]


def test_main_text_leaves_page_furniture_out():
    page = """<html><head><title>t</title><script>if (a<b) "</p>"</script></head><body><header><a href="/">Home</a> Shop</header>
      <div class="cookie-notice">We use cookies</div><div id="main"><h1>Title &amp; more</h1><p>First <b>bo</b>ld
      text.<p>Short.</p><div class="ad">Buy</div><p>Last&nbsp;one.</p></div><section class="comments"><p>I disagree with all of
      this</p></section><form><p>Your name</p></form><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "Title & more First bold text. Short. Last one."
    assert main_text("") == "" and main_text("<nav>only a menu</nav>") == ""


def test_main_text_goes_on_after_links_and_adverts():
    first, second, third = prose(60, 50), prose(40, 51), prose(50, 52)
    links = "<ul>" + "<li><a href='/'>Another story</a></li>" * 4 + "</ul>"
    page = f"""<div><p>{first}</p><div class="ad"><p>Buy</p><p>this</p><p>now</p></div><p>{second}</p>{links}<p>{third}</p></div>
      {links}<div>All rights reserved</div>"""
    assert main_text(page) == f"{first} {second} {third}"


def test_main_text_weighs_marked_articles():
    story, more = prose(300, 53), prose(200, 54)
    teasers = "<article><p>Read this too</p></article>" * 2
    assert main_text(f"<div><p>{story}</p><p>{more}</p></div>{teasers}") == f"{story} {more}"
    links = "<ul>" + "<li><a href='/'>Source</a></li>" * 4 + "</ul>"
    page = f"{teasers}{links}<article><p>{story}</p>{links}<p>The end.</p></article>{links}<div>{more}</div>"
    assert main_text(page) == f"{story} The end."


def test_quality_model_separates_held_out_rows(spark):
    texts = [prose(80, k) if k % 2 else prose(80, k).upper() + " !!" for k in range(240)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, k % 2) for k in range(240)] + [(None, 1), (3, None)], "doc_id long, quality int")
    rows = quality.score(docs, quality.fit(docs, labels.where(~quality.held_out())), ["doc_id"]).collect()
    held = [r for r in rows if r.doc_id < 240 and zlib.crc32(str(r.doc_id).encode()) % 3 == 1]
    assert len(rows) == len(texts) and np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in held]) > 0.95
    empty = quality.fit(docs, labels.limit(0))
    assert {r.score for r in quality.score(docs, empty, ["doc_id"]).collect()} == {0.5}


def test_a_place_is_shuffled_once_and_not_for_each_kind(spark):
    words = spark.createDataFrame([(1, 0, 10), (1, 0, 11), (1, 7, 10), (2, 0, 12)], "row long, at int, pattern long")
    trust = {(10, 0): 0.5, (10, 1): 0.6, (10, 2): 0.1, (10, 3): 0.1, (11, 0): 0.7, (11, 1): 0.2}
    patterns = spark.createDataFrame([(p, k, t) for (p, k), t in trust.items()], "pattern long, kind int, p double")
    best = personal_data._best_kinds(words, patterns)
    found = {(r.row, r.at): (r.kind, round(r.trust, 6)) for r in best.collect()}
    assert found == {(1, 0): (0, 0.85), (1, 7): (1, 0.6)}
    joined = words.join(patterns.groupBy("pattern").count(), "pattern")
    assert best.count() <= joined.count() < words.join(patterns, "pattern").count()


def test_similar_lines_match_all_pairs(spark):
    """Near copies with one to many edits, one line of unspaced letters, and a line longer than a hashing block."""
    rng = random.Random(77)
    bases = [prose(rng.choice([15, 40, 90]), 500 + k) for k in range(90)] + ["".join(rng.choice("的一是不了人我在有他这为之大来以个中") for _ in range(300))]
    lines = []
    for base in bases:
        for _ in range(4):
            letters = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                letters[rng.randrange(len(letters))] = rng.choice("qxz")
            lines.append("".join(letters))
    long = prose(12_000, 600)
    lines += [long, long[:40_000] + "edited" + long[40_000:]]
    sets = [{x[i:i + 12] for i in range(max(1, len(x) - 11))} for x in lines]
    root, close = list(range(len(lines))), 0
    for a in range(len(lines)):
        for b in range(max(0, a - 4), a):
            shared = len(sets[a] & sets[b])
            if shared >= 0.8 * (len(sets[a]) + len(sets[b]) - shared):
                close += 1
                root = [root[b] if r == root[a] else r for r in root] if root[b] < root[a] else [
                    root[a] if r == root[b] else r for r in root]
    docs = spark.createDataFrame([(k, x, 1, 2) for k, x in enumerate(lines)], "doc_id long, text string, gone int, `a.b` int")
    found = {r.doc_id: r.first_doc for r in line_dedup.line_components(docs).collect()}
    assert close > 200
    assert all(root[a] == root[b] for a, b in found.items())
    assert sum(found[k] == root[k] for k in found) >= 0.98 * len(lines)
    kept = line_dedup.without_repeated_lines(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(found.values()))
    assert line_dedup.line_components(docs.limit(0)).count() == 0


def test_article_survives_its_wrappers_and_broken_markup():
    story = "<p>" + "A long paragraph that belongs to the made-up story. " * 5 + "</p>"
    for wrapper in ('<div class="has-sidebar">%s</div>', '<div class="no-comments">%s</div>',
                    '<section class="job-search-article">%s</section>', '<form action="x"><div>%s<button>Send</button></div></form>'):
        text = main_text(f"<html><body>{wrapper % (story * 3)}</body></html>")
        assert text.count("belongs") == 15 and "Send" not in text
    start = time.monotonic()
    for broken in ("<a", '<a "', "<script", "<!", '<a b="'):
        main_text(broken * (100_000 // len(broken)))
    assert time.monotonic() - start < 5


def plain_purities(paths, rules):
    """Blocked share of each (host, path) by the template tree, grown node by node in plain Python."""
    def says(host, path):
        fits = [(len(h + p), v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return max(fits)[1] if fits else None

    found = {}

    def grow(node, above, depth):
        labels = [says(h, p) for (h, p), n in node.items() for _ in range(n)]
        known, blocked = sum(x is not None for x in labels), labels.count("block")
        if known and abs(blocked - known * above) > 2 * (known * above * (1 - above)) ** 0.5:
            above = (blocked + 4 * above) / (known + 4)
        ends = {k: n for k, n in node.items() if len(k[1].split("/")) - 1 <= depth}
        rest = {k: n for k, n in node.items() if k not in ends}
        if not known or len(node) < 2 or len(labels) < 5:
            ends, rest = node, {}
        found.update(dict.fromkeys(ends, above))
        branches = {}
        for (h, p), n in rest.items():
            segment = p.split("/")[depth + 1]
            branches.setdefault("*" if any(c.isdigit() for c in segment) else segment, {})[h, p] = n
        held = {s: sum(b.values()) for s, b in branches.items()}
        children = {}
        for s, b in branches.items():
            children.setdefault("*" if held[s] < 5 or held[s] < 0.02 * sum(held.values()) else s, {}).update(b)
        for b in children.values():
            grow(b, above, depth + 1)

    labels = [says(h, p) for (h, p), n in paths.items() for _ in range(n)]
    start = labels.count("block") / max(1, sum(x is not None for x in labels))
    for host in {h for h, _ in paths}:
        grow({k: n for k, n in paths.items() if k[0] == host}, start, 0)
    return found


def test_learned_verdicts_equal_a_plain_tree_also_at_level_five(spark):
    rng = random.Random(12)
    rules = [("a.com", "/x/y/z/w/spam/1", "block"), ("a.com", "/x/y/z/w/good/1", "allow"), ("b.com", "/news", "allow")]
    urls = [f"http://a.com/x/y/z/w/{kind}/{k}{rng.randrange(10)}" for kind in ("spam", "good") for k in (1, 1, 1, 2) for _ in range(8)]
    urls += [f"http://b.com/{rng.choice(['news', 'shop', 'rare%d' % k])}/{'/'.join(rng.choices('pqr', k=rng.randrange(1, 7)))}" for k in range(60)]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, purity string")
    rows = url_filter.judge(pages, ["page_id"], rules).collect()
    paths = {}
    for r in rows:
        paths[r.host, r.path] = paths.get((r.host, r.path), 0) + 1
    want = plain_purities(paths, rules)
    assert all(abs(r.purity - want[r.host, r.path]) < 1e-9 for r in rows)
    learned = {r.path.split("/")[5]: r.verdict for r in rows if r.host == "a.com" and r.rule is None}
    assert learned == {"spam": "block", "good": "allow"}
    assert url_filter.judge(pages.limit(0), ["page_id"], rules).count() == 0


def test_texts_with_very_many_values_take_linear_time(spark):
    # The addresses are made up for the test.
    n = 100_000
    text = " ".join(f"u{k}@a.org" if k % 2 else f"no {k}x" for k in range(n))
    docs = documents(spark, [text, text, "", None])
    begun = time.time()
    rows = personal_data.mark(docs).selectExpr("doc_id", "known.start as starts", "size(values) as n").orderBy("doc_id").collect()
    assert time.time() - begun < 200  # appending match by match takes over 1000
    places, at = [], 0
    for k in range(n):
        places += [at] if k % 2 else []
        at += len(f"u{k}@a.org" if k % 2 else f"no {k}x") + 1
    assert rows[0].starts == rows[1].starts == places
    assert [r.n for r in rows] == [n // 2, n // 2, 0, 0]


def test_personal_data_of_equal_texts_and_empty_tables(spark):
    texts = ["write to a@b.org now", "write to a@b.org now", None]  # made up for the test
    docs = documents(spark, texts)
    rows = personal_data.find(docs.unionAll(docs)).collect()
    assert sorted((r.doc_id, len(r.base), len(r.spans)) for r in rows) == [(0, 1, 1)] * 2 + [(1, 1, 1)] * 2 + [(2, 0, 0)] * 2
    assert personal_data.find(docs.limit(0)).count() == 0
