"""Allow or block web addresses by rules, and where no rule fits by a tree of path templates.

Each host's paths form a tree.  Path segments that vary, such as numbers or
rare names, become wildcards.  Addresses that a rule decides are the labelled
examples: a template's blocked share is smoothed with its parent's, and a branch
that does not differ significantly from its parent is merged into it.  An
address is blocked if its template is almost purely blocked.

The tree grows level by level.  A template grows on while it holds several
paths and any labelled address, since otherwise nothing below it could be told
apart.  Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.corpus import read, saved

#: (host, path, verdict): a rule fits its host, all subdomains, and all paths that start with its path.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
#: A segment is kept as it is if it holds this share of its siblings' addresses, and at least a few; so many a template needs to grow.
MIN_SHARE = 0.02
MIN_ADDRESSES = 5
#: How many labelled addresses the parent's share counts for.
SMOOTHING = 4.0
MIN_PURITY = 0.8


def address(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a web address; both empty if it is null or has no ``://``."""
    at = F.coalesce(F.instr(F.col(url), "://"), F.lit(0))
    rest = F.when(at > 0, F.col(url).substr(at + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(F.regexp_extract(rest, "^([^/?#]*+)", 1), upper, upper.lower()),
            F.regexp_extract(rest, "^[^/?#]*+([^?#]*+)", 1))


def rule_for(rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, as written (``host/path``), and its verdict; else null."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        name, verdict = F.when(fits, f"{host}{path}").otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def _grown(rows: DataFrame) -> DataFrame:
    """Append the next segment to each path's ``template``; numbered and rare ones become wildcards."""
    first = F.col("rest")[0]
    rows = rows.withColumns({"s": F.when(first.rlike("[0-9]"), "*").otherwise(first), "rest": F.slice("rest", 2, F.size("rest"))})
    branches = rows.groupBy("template", "s").agg(F.sum("n").alias("here"))
    level = branches.groupBy("template").agg(F.sum("here").alias("all"))
    rare = branches.join(level, "template").where((F.col("here") < MIN_ADDRESSES) | (F.col("here") < MIN_SHARE * F.col("all"))).select(
        "template", "s", F.lit(True).alias("rare"))
    step = F.when(F.col("rare"), "*").otherwise(F.col("s"))
    return rows.join(rare, ["template", "s"], "left").withColumn("template", F.concat("template", F.lit("/"), step)).drop("s", "rare")


def blocked_share(paths: DataFrame) -> DataFrame:
    """``(host, path, template, purity)``: each path's template and the smoothed blocked share of it.

    ``paths`` has one row per ``host`` and ``path`` with its ``n``, ``labelled`` and ``blocked`` addresses.
    """
    total = paths.agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("l")).first()
    rows = paths.withColumns({"rest": F.filter(F.split("path", "/"), lambda s: s != ""), "template": F.col("host"),
                              "purity": F.lit((total.b or 0) / max(total.l or 0, 1))})
    above = F.col("purity")
    differs = F.abs(F.col("b") - F.col("l") * above) > 2 * F.sqrt(F.col("l") * above * (1 - above))
    own = (F.col("b") + SMOOTHING * above) / (F.col("l") + SMOOTHING)
    levels = []
    while True:
        nodes = rows.groupBy("template").agg(
            F.sum("blocked").alias("b"), F.sum("labelled").alias("l"), F.sum("n").alias("addresses"), F.count("*").alias("paths"))
        grows = (F.size("rest") > 0) & (F.col("l") > 0) & (F.col("paths") > 1) & (F.col("addresses") >= MIN_ADDRESSES)
        level = saved(rows.join(nodes, "template").withColumns({"purity": F.when(differs, own).otherwise(above), "grows": grows}).drop(
            "b", "l", "addresses", "paths"), "level")
        levels.append(level.where("not grows").select("host", "path", "template", "purity"))
        rows = level.where("grows").drop("grows")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        rows = _grown(rows)


def judge(pages: DataFrame, keep: list[str], rules=RULES) -> DataFrame:
    """The ``keep`` columns with ``host``, ``path``, ``rule``, ``verdict`` and, where no rule fits, ``purity``.

    A null address has an empty host and path, which no rule fits.
    """
    host, path = address()
    name, verdict = rule_for(rules)
    rows = pages.select(F.struct(*keep).alias("page"), host.alias("host"), path.alias("path")).select(
        "*", name.alias("rule"), verdict.alias("ruled"))
    paths = rows.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    share = blocked_share(saved(paths, "paths")).drop("template")
    learned = F.when(F.col("purity") >= MIN_PURITY, "block").otherwise("allow")
    return rows.join(share, ["host", "path"], "left").select(
        "page.*", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "purity")


def page_verdicts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Verdict on every page's address."""
    return judge(read(spark, dataset_dir, "pages"), ["page_id"])
