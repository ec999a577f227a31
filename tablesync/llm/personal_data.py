"""Find personal data: fixed formats first, then identifiers seen in the same contexts.

E-mail addresses, IP addresses, card numbers and telephone numbers are found by
their formats.  They are the seeds of a bootstrap: the words around them are
lexical patterns, a pattern is trusted by the share of known identifiers among
all the values it surrounds, and a value is trusted by its patterns.  After a
few rounds, other values in trusted contexts are reported too, such as a
card number with a typing error after "card no", or a known telephone number
that stands without its plus sign.  Words without digits, such as user names, are
looked at only where known identifiers stand in the same contexts.  Everything runs as built-in
Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.corpus import read, saved, text_of

# Where a match fails from the start of a run of characters, it fails from every later start in it.
# Starting only at runs (or where the last match ended) and never giving back keeps long texts linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}

#: A value with a digit that the fixed formats may have missed; a number written in groups is one value.
VALUE = (r"(?<![A-Za-z0-9])(?:[0-9]++(?:(?:[\x20-]|\x20?\([0-9]++\)\x20?)[0-9]++(?![._@]?[A-Za-z0-9]|-[A-Za-z]))++"
         r"|(?=[A-Za-z._-]*+[0-9])[A-Za-z0-9]++(?:[._@-]?[A-Za-z0-9]++)*+)")
#: A word without digits, with the white space and marks before it and the marks after it.
WORD = r"^(\s*+[^\p{L}\s]*+)(\p{L}++(?:[._@+-]\p{L}++)*+)(\S*+)$"
#: The middle part of such a word, where no digit stands anywhere in it.
PLAIN_WORD = r"^\s*+[^\p{L}\s0-9]*+(\p{L}++(?:[._@+-]\p{L}++)*+)[^\s0-9]*+$"
ROUNDS = 3
#: Arrays are worked through in blocks of this many elements.
BLOCK = 256
#: A pattern must surround so many different known values before it is trusted at all.
MIN_SUPPORT = 3
MIN_TRUST = 0.8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` elements; an empty array gives one empty block."""
    last = F.call_function("div", F.greatest(F.size(items) - 1, F.lit(0)), F.lit(BLOCK))
    return F.transform(F.sequence(F.lit(0).cast("long"), last), lambda k: F.slice(items, (k * BLOCK + 1).cast("int"), F.lit(BLOCK)))


def sums_before(lengths: Column) -> Column:
    """For each element, the sum of those before it.

    Appending copies an array, so sums are gathered block by block, which keeps texts with very many matches fast.
    """
    def add(acc: Column, x: Column) -> Column:
        return F.struct((acc["at"] + x).alias("at"), F.array_append(acc["out"], acc["at"]).alias("out"))

    def add_block(acc: Column, block: Column) -> Column:
        start = F.struct(acc["at"].alias("at"), F.expr("cast(array() as array<int>)").alias("out"))
        return _let(F.aggregate(block, start, add), lambda done: F.struct(
            done["at"].alias("at"), F.array_append(acc["out"], done["out"]).alias("out")))

    none = F.expr("struct(0 as at, cast(array() as array<array<int>>) as out)")
    return _let(lengths, lambda all_: F.aggregate(_blocks(all_), none, add_block, lambda acc: F.flatten(acc["out"])))


def matches(text: Column, pattern: str) -> Column:
    """All matches as an array of structs: start, end (code points, exclusive), value, and the text before and after."""
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps"))

    def placed(f: Column) -> Column:
        lengths = F.transform(f["values"], lambda v, k: F.length(F.get(f["gaps"], k)) + F.length(v))
        return _let(sums_before(lengths), lambda sums: F.transform(f["values"], lambda v, k: _let(
            F.get(sums, k) + F.length(F.get(f["gaps"], k)), lambda start: F.struct(
                start.alias("start"), (start + F.length(v)).alias("end"), v.alias("value"),
                F.get(f["gaps"], k).alias("before"), F.get(f["gaps"], k + 1).alias("after")))))

    return _let(found, placed)


def _apart(values: Column, known: Column) -> Column:
    """The values that overlap no known span.  Whole blocks of known spans are passed over by their ends."""
    def clear(blocks: Column) -> Column:
        return F.filter(values, lambda v: ~F.coalesce(F.exists(blocks, lambda b: (b["first"] < v["end"]) & (b["last"] > v["start"]) & F.exists(
            b["spans"], lambda s: (s["start"] < v["end"]) & (s["end"] > v["start"]))), F.lit(False)))

    return _let(F.transform(_blocks(known), lambda part: F.struct(
        F.array_min(part["start"]).alias("first"), F.array_max(part["end"]).alias("last"), part.alias("spans"))), clear)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check sum of a digit string holds: every second digit from the right counts double."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, k: F.when(
        k % 2 == 1, (d.cast("int") * 2) % 10 + F.when(d.cast("int") > 4, 1).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _context(text: Column, pattern: str) -> Column:
    return F.regexp_replace(F.lower(F.regexp_extract(text, pattern, 1)), r"\s+", " ")


def _patterns_of(left: Column, right: Column, around: Column) -> Column:
    """Hashes of the contexts on the left, on the right and on both sides; null where there is none."""
    return F.array(*[F.when(F.length(c) > 2, F.xxhash64(F.lit(side), c)) for side, c in enumerate((left, right, around))])


def _occurrence(kind: Column, m: Column) -> Column:
    """A match with its kind, its value without the marks that group a number's digits, and the patterns around it."""
    grouped = m["value"].rlike(r"^[0-9\x20()+-]+$") | kind.isin(list(KINDS).index("card"), list(KINDS).index("phone"))
    return F.struct(
        kind.alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
        F.when(grouped, _digits(m["value"])).otherwise(F.lower(m["value"])).alias("value"),
        _patterns_of(
            _context(m["before"], r"(\S++\s++\S++)\s*+$"), _context(m["after"], r"^\s*+(\S++\s++\S++)"),
            F.concat_ws(" _ ", _context(m["before"], r"(\S++)\s*+$"), _context(m["after"], r"^\s*+(\S++)"))).alias("patterns"))


def _found(kind: str) -> Column:
    """The valid matches of a kind, which is given by its number in the order of ``KINDS``."""
    valid = F.filter(matches(F.col("text"), KINDS[kind]), lambda m: _valid(kind, m["value"]))
    return F.transform(valid, lambda m: _occurrence(F.lit(list(KINDS).index(kind)), m))


def _rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``row``, which names the text.  Equal texts share a name, as they hold the same spans."""
    return docs.select("doc_id", text_of().alias("text")).withColumn(
        "row", F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")))


def mark(docs: DataFrame) -> DataFrame:
    """One row per document: ``row``, ``doc_id``, the ``known`` identifiers and the ``values`` apart from them that might be some."""
    none = F.expr("cast(array() as array<struct<kind:int,start:int,end:int,value:string,patterns:array<bigint>>>)")
    known = F.when(F.col("text").rlike("[0-9@]"), F.concat(*[_found(k) for k in KINDS])).otherwise(none)

    def with_values(k: Column) -> Column:
        values = F.transform(_apart(matches(F.col("text"), VALUE), k), lambda m: _occurrence(F.lit(None).cast("int"), m))
        return F.struct(k.alias("known"), F.when(F.col("text").rlike("[0-9]"), values).otherwise(none).alias("values"))

    return _rows(docs).select("row", "doc_id", _let(known, with_values).alias("m")).select("row", "doc_id", "m.known", "m.values")


def _patterns(occurrences: DataFrame, *keep: str) -> DataFrame:
    """A row for each pattern around each occurrence."""
    return occurrences.select(*keep, F.explode("patterns").alias("pattern")).where("pattern is not null")


def _any_holds() -> Column:
    """The chance that at least one of a group's patterns is right."""
    return 1 - F.exp(F.sum(F.log(1 - F.col("p"))))


def trusted(occurrences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(value, kind)`` of learned values, and the trust ``p`` in each ``(pattern, kind)``.

    ``occurrences`` has ``value``, ``kind`` (null if unknown) and the ``patterns`` around it.
    """
    return _bootstrap(_patterns(occurrences, "value"), occurrences.where("kind is not null").select("value", "kind"))


def _bootstrap(edges: DataFrame, seeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``trusted`` returns, from ``(value, pattern)`` and the known ``(value, kind)``."""
    edges = saved(edges.distinct(), "edges")
    seeds = seeds.distinct().withColumn("trust", F.lit(1.0))
    width = edges.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_SUPPORT)
    trust = seeds
    for _ in range(ROUNDS):
        patterns = saved(edges.join(trust, "value").groupBy("pattern", "kind").agg(F.sum("trust").alias("known")).where(
            F.col("known") >= MIN_SUPPORT).join(width, "pattern").select(
            "pattern", "kind", (F.col("known") / (F.col("n") + 1)).alias("p")), "patterns")
        learned = edges.join(patterns, "pattern").groupBy("value", "kind").agg(_any_holds().alias("trust"))
        trust = saved(seeds.unionByName(learned.join(seeds, "value", "left_anti")), "trust")
    best = trust.where(F.col("trust") >= MIN_TRUST).groupBy("value").agg(F.max_by("kind", "trust").alias("kind"))
    return best.join(seeds, "value", "left_anti"), patterns


def trusted_values(occurrences: DataFrame) -> DataFrame:
    """``(value, kind)`` of values that no format matched but whose contexts are those of known identifiers.

    ``occurrences`` has ``value``, ``kind`` (null if unknown) and the contexts ``left``, ``right`` and ``around`` as text.
    """
    contexts = [F.col(c) for c in ("left", "right", "around")]
    return trusted(occurrences.select("value", "kind", _patterns_of(*contexts).alias("patterns")))[0]


def _perhaps_in(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Drop most rows whose ``key``, a hash, is not among ``keys``, by a bitmap of 65,536 rows of 64 bits."""
    def bits(h: Column) -> tuple[Column, Column]:
        return h.bitwiseAND(F.lit(0xFFFF)), F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.shiftright(h, 16).bitwiseAND(F.lit(63)).cast("int"))

    place, bit = bits(F.col(keys.columns[0]))
    bitmap = keys.select(place.alias("place"), bit.alias("bit")).groupBy("place").agg(F.bit_or("bit").alias("bits"))
    place, bit = bits(F.col(key))
    return rows.withColumn("place", place).join(F.broadcast(bitmap), "place").where(F.col("bits").bitwiseAND(bit) != 0).drop("place", "bits")


def _best_kinds(words: DataFrame, patterns: DataFrame) -> DataFrame:
    """``(row, at, kind, trust)``: each place's most trusted kind by the patterns around it.

    A common pattern has some trust for every kind.  The kinds are columns, so a place is one row and not one for each kind.
    """
    kinds = [f"kind{k}" for k in range(len(KINDS))]
    wrong = patterns.groupBy("pattern").agg(*[
        F.sum(F.when(F.col("kind") == k, F.log(1 - F.col("p")))).alias(name) for k, name in enumerate(kinds)])
    sums = words.join(wrong, "pattern").groupBy("row", "at").agg(*[F.sum(name).alias(name) for name in kinds])
    best = F.array_max(F.array(*[F.struct((1 - F.exp(F.coalesce(name, F.lit(0.0)))).alias("trust"), F.lit(k).alias("kind"))
                                 for k, name in enumerate(kinds)]))
    return sums.select("row", "at", best.alias("best")).select("row", "at", "best.kind", "best.trust")


def trusted_words(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``(row, kind, start, end)`` of words without digits whose contexts are those of ``known`` identifiers.

    A common word is judged by each place it stands in, not by all of them.
    ``texts`` has ``row`` and ``text``.
    """
    seen = saved(_patterns(known, "value", "kind").distinct(), "seen")
    induced = saved(seen.select("value", "pattern").distinct().groupBy("pattern").agg(F.count("*").alias("n")).where(
        F.col("n") >= MIN_SUPPORT).select("pattern"), "induced")

    white = F.lit(" \t\r\n")
    tokens = texts.select("row", F.regexp_extract_all("text", F.lit(r"\s*+\S++"), F.lit(0)).alias("tokens")).select(
        "row", F.transform("tokens", lambda w: F.btrim(w, white)).alias("tokens"))
    near = lambda i, by: F.get("tokens", i + by)
    # The one costly expression stands inside the generator: after it, the filter would compute it a second time.
    words = tokens.select("row", F.inline(F.transform("tokens", lambda w, i: F.struct(
        i.alias("at"), w.alias("word"), F.regexp_extract(w, PLAIN_WORD, 1).alias("core"),
        near(i, -2).alias("l2"), near(i, -1).alias("l1"), near(i, 1).alias("r1"), near(i, 2).alias("r2"))))).where("core != ''")
    # No letter stands before the word proper, so its first occurrence is the word itself.
    words = words.withColumn("front", F.expr("left(word, instr(word, core) - 1)")).select(
        "*", F.btrim("front", white).alias("before"), F.lower("core").alias("value"),
        F.expr("substring(word, length(front) + length(core) + 1)").alias("after"))
    blank = F.lit(" ")
    words = words.select("row", "at", "value", F.explode(_patterns_of(
        F.lower(F.when(F.col("before") == "", F.concat("l2", blank, "l1")).otherwise(F.concat("l1", blank, "before"))),
        F.lower(F.when(F.col("after") == "", F.concat("r1", blank, "r2")).otherwise(F.concat("after", blank, "r1"))),
        F.lower(F.concat(F.coalesce(F.when(F.col("before") == "", F.col("l1")).otherwise(F.col("before")), F.lit("")), F.lit(" _ "),
                         F.coalesce(F.when(F.col("after") == "", F.col("r1")).otherwise(F.col("after")), F.lit("")))))).alias("pattern"))
    words = _perhaps_in(words.where("pattern is not null"), "pattern", induced)  # drops most words before the shuffle
    # Equal texts count once.  The words of a text are kept together, so that most of a place's patterns meet before the next shuffle.
    words = saved(words.join(induced, "pattern").repartition("row").distinct(), "words")

    edges = words.select("value", "pattern").unionByName(seen.join(induced, "pattern").select("value", "pattern"))
    _, patterns = _bootstrap(edges, seen.select("value", "kind"))
    places = _best_kinds(words, patterns).where(F.col("trust") >= MIN_TRUST)
    places = saved(places.groupBy("row").agg(F.collect_list(F.struct("at", "kind")).alias("places")), "places")

    def span(p: Column) -> Column:
        word = F.get("tokens", p["at"])
        return _let(F.get("starts", p["at"]) + F.length(F.regexp_extract(word, WORD, 1)), lambda start: F.struct(
            p["kind"].alias("kind"), start.alias("start"), (start + F.length(F.regexp_extract(word, WORD, 2))).alias("end")))

    # Only texts that hold such words are shuffled and measured.
    held = _perhaps_in(texts.select("row", "text", F.col("row.a").alias("hash")), "hash", places.select("row.a")).join(places, "row").select(
        "row", "places", F.regexp_extract_all("text", F.lit(r"\s*+\S++"), F.lit(0)).alias("tokens"))
    return held.withColumn("starts", sums_before(F.transform("tokens", F.length))).select("row", F.inline(F.transform("places", span)))


def find(docs: DataFrame) -> DataFrame:
    """``(doc_id, base, spans)``: spans by format, and all spans with those learned from contexts.

    Spans are structs of kind (its place in ``KINDS``), start and end in code
    points.  They are ordered by kind and start.  A null text has none; a
    learned span never overlaps one found by format.  Where a known value
    stands in another form, it is reported if that place's context is trusted.
    Equal texts get equal spans and count once; an empty table gives an empty
    result.  Only spans, values and hashes of contexts are stored, never texts.
    """
    marked = saved(mark(docs), "marked")
    known = marked.select("row", F.explode("known").alias("x")).select("row", "x.*")
    unknown = marked.select("row", F.explode("values").alias("x")).select("row", "x.*")
    learned, patterns = trusted(known.unionByName(unknown))
    seeds = known.select("value", "kind").distinct()
    again = _patterns(unknown.drop("kind").join(seeds, "value"), "row", "start", "end", "kind").distinct().join(patterns, ["pattern", "kind"]).groupBy(
        "row", "start", "end", "kind").agg(_any_holds().alias("trust")).where(F.col("trust") >= MIN_TRUST).groupBy(
        "row", "start", "end").agg(F.max_by("kind", "trust").alias("kind"))
    span = F.struct("kind", "start", "end")
    added = unknown.drop("kind").join(learned, "value").select("row", span.alias("s")).unionByName(
        again.select("row", span.alias("s"))).unionByName(
        trusted_words(_rows(docs), known).select("row", span.alias("s"))).groupBy("row").agg(F.collect_set("s").alias("added"))
    base = F.transform("known", lambda b: F.struct(b["kind"].alias("kind"), b["start"].alias("start"), b["end"].alias("end")))
    return marked.select("row", "doc_id", base.alias("base")).join(added, "row", "left").select(
        "doc_id", F.array_sort("base").alias("base"), F.array_sort(
            F.when(F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", _apart(F.col("added"), F.col("base"))))).alias("spans"))


def _joined(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Per document, how much personal data of each format it holds, and where all of it is."""
    found = find(read(spark, dataset_dir, "documents"))
    counts = [F.size(F.array_remove("base.kind", k)) for k in range(len(KINDS))]
    counts = [(F.size("base") - n).cast("long").alias(f"n_{kind}") for kind, n in zip(KINDS, counts)]
    return found.select("doc_id", *counts, F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))
