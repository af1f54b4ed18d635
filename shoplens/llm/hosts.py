"""URL verdicts from rules, and for hosts without a rule from the links between hosts.

Trust spreads from hosts whose pages the rules mostly allow, along links; distrust spreads from
hosts whose pages they mostly block, back along links, as a page answers for what it links to.
Both are personalised PageRank over the edges between hosts.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import lower_ascii, saved
from shoplens.sources.tables import read_table

#: Verdict, host and path of each rule. It holds for the host and all below it.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
         ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """The host of ``url`` in lower case; empty for a null url or one without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    """The path of ``url``, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that holds, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None)
    for verdict, h, p in sorted(rules, key=lambda r: len(r[1] + r[2])):
        holds = ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
        found = F.when(holds, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(src, dst, weight)``: links between different hosts; the weights of a host add up to 1."""
    links = pages.select(host_of(F.col(url)).alias("src"), F.substring_index(url, ":", 1).alias("scheme"),
                         F.explode(F.regexp_extract_all(html, F.lit(LINK))).alias("link"))
    # an address that begins with // has the scheme of its page
    links = links.withColumn("link", F.when(F.startswith("link", F.lit("//")), F.concat(
        "scheme", F.lit(":"), "link")).otherwise(F.col("link")))
    counts = (links.select("src", host_of(F.col("link")).alias("dst"))
              .where("src <> dst and src <> '' and dst <> ''").groupBy("src", "dst").count())
    total = counts.groupBy("src").agg(F.sum("count").alias("total"))
    return counts.join(total, "src").select("src", "dst", (F.col("count") / F.col("total"))
                                            .alias("weight"))


def spread(seeds: DataFrame, links: DataFrame, damping: float = 0.85, steps: int | None = None,
           tolerance: float = 1e-6) -> DataFrame:
    """Personalised PageRank: ``(host, rank)`` from ``seeds (host, weight)`` over ``links``.

    Without a number of ``steps`` it goes on until no new host is reached and the ranks change by
    less than ``tolerance`` in all. Every third step is written to the shared folder, which keeps
    the plan short."""
    total = seeds.agg(F.sum("weight")).first()[0]
    start = seeds.select("host", (F.col("weight") / F.lit(total or 1.0)).alias("rank"))
    rank = before = start
    for step in count(1) if steps is None else range(1, steps + 1):
        moved = (rank.join(links, F.col("host") == F.col("src"))
                 .select(F.col("dst").alias("host"), (damping * F.col("rank") * F.col("weight"))
                         .alias("rank")))
        home = start.select("host", ((1 - damping) * F.col("rank")).alias("rank"))
        rank = moved.unionByName(home).groupBy("host").agg(F.sum("rank").alias("rank"))
        if step % 3 == 0:
            rank = saved(rank, "host-ranks")
            if steps is None:
                old = before.select("host", F.col("rank").alias("old"))
                new, change = rank.join(old, "host", "left").agg(
                    F.count_if(F.col("old").isNull()), F.sum(F.abs(F.col("rank") - F.coalesce(
                        "old", F.lit(0.0))))).first()
                if not new and (change or 0.0) < tolerance:
                    break
                before = rank
    return rank


def host_verdicts(judged: DataFrame, links: DataFrame, margin: float = 1.0) -> DataFrame:
    """``(host, trust, distrust, verdict)`` from ``judged (host, verdict)``, one row for a page.

    A host seeds trust if the rules allow more of its pages than they block, and distrust if they
    block most of all its pages, by the share of pages. ``block`` needs a distrust of more than
    ``margin`` times the trust."""
    share = {v: F.avg((F.coalesce("verdict", F.lit("")) == v).cast("double")).alias(v)
             for v in ("allow", "block")}
    hosts = saved(judged.where("host <> ''").groupBy("host").agg(*share.values()), "hosts")
    links = saved(links, "host-links")
    trusted = hosts.where("allow > block").select("host", F.col("allow").alias("weight"))
    blocked = hosts.where("block > 0.5").select("host", F.col("block").alias("weight"))
    into = links.groupBy("dst").agg(F.sum("weight").alias("total"))
    back = links.join(into, "dst").select(F.col("dst").alias("src"), F.col("src").alias("dst"),
                                          (F.col("weight") / F.col("total")).alias("weight"))
    trust = spread(trusted, links).withColumnRenamed("rank", "trust")
    distrust = spread(blocked, back).withColumnRenamed("rank", "distrust")
    none = F.lit(0.0)
    return (hosts.select("host").join(trust, "host", "left").join(distrust, "host", "left")
            .select("host", F.coalesce("trust", none).alias("trust"),
                    F.coalesce("distrust", none).alias("distrust"))
            .withColumn("verdict", F.when(F.col("distrust") > margin * F.col("trust"), "block")
                        .otherwise("allow")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], page_id: str = "page_id",
               url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and
    ``distrust`` for every row of ``pages``. Pages without a host and a rule are allowed."""
    parts = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"),
                         path_of(F.col(url)).alias("path"))
    judged = parts.withColumn("by_rule", rule_for(F.col("host"), F.col("path"), rules))
    hosts = host_verdicts(judged.select("host", "by_rule.verdict"), host_links(pages, url, html))
    return judged.join(hosts, "host", "left").select(
        "page_id", "host", "path", "by_rule.rule",
        F.coalesce("by_rule.verdict", "verdict", F.lit("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Judge the url of every row of the ``pages`` table."""
    return judge_urls(read_table(spark, base, "pages"), RULES)
