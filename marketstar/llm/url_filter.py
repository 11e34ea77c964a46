"""Allow or block pages by rules, and by what the link graph says about their hosts.

A rule names a host and the start of a path. It covers the host and all its
subdomains, and the longest rule that fits decides. Most pages of the web are
covered by no rule. For those, trust flows from hosts with allowed pages along
the links (a good host links to good hosts), and distrust flows from hosts with
blocked pages against the links (who links to a bad host is suspect). Both are
personalised PageRanks. A host is blocked when its distrust outweighs its trust
and its own unjudged pages.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.session import checkpoint_root

#: Share of a host's score that it passes on at each step.
DAMPING = 0.85
#: Share of all scores that may still be on its way at the end, and the steps after which no graph has more.
TOLERANCE = 0.01
STEPS = math.ceil(math.log(TOLERANCE) / math.log(DAMPING)) - 1

#: A host is blocked above this share of distrust.
THRESHOLD = 0.5

_HOST = r"://([^/?#]*)"
_LINK = r"""(?i)href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'>\s]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The host between ``://`` and the path, A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path after the host, without query and fragment; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _domains(host: Column) -> Column:
    """The host and every domain above it, longest first."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def judge(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
          html_column: str = "html", threshold: float = THRESHOLD) -> DataFrame:
    """``id_column``, ``host``, ``path``, ``rule``, ``verdict`` and ``distrust`` of every page.

    ``rules`` has ``host`` (lower case), ``path`` and ``verdict`` (allow or block).
    ``rule`` is the host and path of the longest fitting rule, or null, in which
    case ``verdict`` follows from ``distrust``, the host's share of distrust between
    0 and 1. A url that is null or has no ``://`` has an empty host and path, fits
    no rule and is allowed. Repeated rows each get a row. Two rules for the same
    host and path count as one, which blocks if either does. Other columns are
    ignored.
    """
    urls = pages.select(pages[id_column].alias("id"), host_of(pages[url_column]).alias("host"),
                        path_of(pages[url_column]).alias("path"))
    judged = _apply_rules(urls, rules)
    spread = _distrust(judged, _edges(pages, url_column, html_column))
    return (judged.join(spread, "host", "left")
            .select(F.col("id").alias(id_column), "host", "path", F.col("rule.name").alias("rule"),
                    F.coalesce("rule.verdict", F.when(F.col("distrust") > threshold, "block").otherwise("allow"))
                    .alias("verdict"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The urls with the longest fitting ``rule``: a struct of its length, name, path and verdict, or null.

    Rules are looked up once for each host. A host's rules then travel as one row.
    """
    known = rules.select(F.col("host").alias("domain"), F.struct(
        (F.length("host") + F.length("path")).alias("size"), F.concat("host", "path").alias("name"),
        F.col("path").alias("path"), F.col("verdict").alias("verdict")).alias("rule"))
    by_host = (urls.select("host").where("host != ''").distinct()
               .select("host", F.explode(_domains(F.col("host"))).alias("domain"))
               .join(known, "domain").groupBy("host").agg(F.collect_set("rule").alias("rules")))
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    return (urls.join(by_host, "host", "left")
            .select("id", "host", "path", F.array_max(fitting).alias("rule")))


def _edges(pages: DataFrame, url_column: str, html_column: str) -> DataFrame:
    """Links between different hosts, and between a host and the domain above it, with their weight."""
    source = pages.select(host_of(pages[url_column]).alias("source"), pages[html_column].alias("html"))
    links = (source.select("source", F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("target"))
             .select("source", F.translate("target", _UPPER, _LOWER).alias("target"))
             .where("source != '' and source != target")
             .groupBy("source", "target").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    above = (source.select("source").where("source like '%.%.%'").distinct()
             .select("source", F.regexp_extract("source", r"^[^.]+\.(.+)$", 1).alias("target")))
    family = above.unionAll(above.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return (links.unionByName(family.select("source", "target", F.lit(1.0).alias("weight")))
            .groupBy("source", "target").agg(F.sum("weight").alias("weight")))


def _distrust(judged: DataFrame, edges: DataFrame) -> DataFrame:
    """Each host's share of distrust. One row for each host; the graph is read once."""
    seeds = (judged.where("host != ''").groupBy("host")
             .agg(F.count_if(F.col("rule.verdict") == "allow").cast("double").alias("trust"),
                  F.count_if(F.col("rule.verdict") == "block").cast("double").alias("distrust"),
                  F.count_if(F.col("rule").isNull()).cast("double").alias("open")))
    checkpoint_root(judged.sparkSession)
    edges, seeds = edges.checkpoint(), seeds.checkpoint()
    # Trust follows the links, distrust goes against them. Both travel together, told apart by ``kind``.
    ways = (edges.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "weight")
            .unionAll(edges.select(F.lit("distrust"), "target", "source", "weight")))
    kinds = F.explode(F.create_map(F.lit("trust"), F.col("trust"), F.lit("distrust"), F.col("distrust")))
    scores = _spread(seeds.select("host", kinds.alias("kind", "seed")), ways)
    return (seeds.select("host", "open")
            .join(scores.groupBy("host").pivot("kind", ["trust", "distrust"]).agg(F.sum("score")), "host", "left")
            .na.fill(0.0)
            .select("host", (F.col("distrust") / F.greatest(F.col("distrust") + F.col("trust") + F.col("open"),
                                                            F.lit(1e-9))).alias("distrust")))


def _spread(seeds: DataFrame, ways: DataFrame) -> DataFrame:
    """Personalised PageRank of every host that the seeds of a kind reach, in units of pages."""
    key = ["kind", "host"]
    totals = ways.groupBy(key).agg(F.sum("weight").alias("total"))
    shares = ways.join(totals, key).select(*key, "to", (DAMPING * F.col("weight") / F.col("total")).alias("share"))
    shares = shares.checkpoint()
    seeds = seeds.where("seed > 0").select(*key, F.col("seed").alias("score"))
    scores = seeds
    for step in range(1, STEPS + 1):
        passed = scores.join(shares, key).select("kind", F.col("to").alias("host"),
                                                 (F.col("score") * F.col("share")).alias("score"))
        scores = seeds.unionAll(passed).groupBy(key).agg(F.sum("score").alias("score"))
        if step % 4 == 0:
            scores = scores.checkpoint()
    return scores
