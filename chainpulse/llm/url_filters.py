"""Judge page addresses by rules, and hosts without a rule by their links.

A rule names a host and a path; it holds for that host, all its subdomains and
every path that begins with its own, and the longest fitting rule wins. What
the rules say about a host's pages makes it a trusted or a blocked seed. Trust
then flows along links (a page vouches for what it links to) and distrust
against them (a host that links to blocked hosts is suspect), both by
personalised PageRank over host edges, until the ranks hardly change and no more
hosts are reached. A host with more distrust than trust is
blocked; a host that neither reaches is allowed.

Odd rows: a null address, or one without ``://``, has an empty host and path,
fits no rule and is allowed; null page text has no links; repeated pages count
each time; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.llm.common import lower_ascii, stored
from chainpulse.sources.tables import read_table

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
DAMPING = 0.85
# The summed change of the ranks, as a share of their sum, at which they count as settled.
TOLERANCE = 1e-9
LINK = r"""(?i)href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    return lower_ascii(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def host_edges(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source``, ``target`` and the number of links between two different hosts."""
    links = pages.select(host_of(F.col(url)).alias("source"), F.explode(
        F.regexp_extract_all(F.col(html), F.lit(LINK), F.lit(1))).alias("target"))
    return (links.withColumn("target", lower_ascii(F.col("target")))
            .where("source != '' AND source != target")
            .groupBy("source", "target").count())


def propagate(seeds: DataFrame, edges: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """``trust`` and ``distrust`` of each ``host``, from seeds (host, trust, distrust)."""
    both = edges.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("source").alias("from"), F.col("target").alias("host"), "count"),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("from"), F.col("source").alias("host"), "count"),
    )).alias("e")).select("e.*")
    out = both.groupBy("kind", "from").agg(F.sum("count").alias("all"))
    flows = stored(both.join(out, ["kind", "from"])
                   .select("kind", "from", "host", (F.col("count") / F.col("all")).alias("share")), "host-flows")
    start = stored(seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "seed")).where("seed > 0"), "host-seeds")
    ranks = start.withColumnRenamed("seed", "rank")
    settled = flows.isEmpty()
    while not settled:
        before = ranks.withColumnRenamed("rank", "before")
        for _ in range(5):
            moved = (ranks.withColumnRenamed("host", "from").join(flows, ["kind", "from"])
                     .select("host", "kind", (damping * F.col("rank") * F.col("share")).alias("rank")))
            ranks = (moved.unionByName(start.select("host", "kind", ((1 - damping) * F.col("seed")).alias("rank")))
                     .groupBy("host", "kind").agg(F.sum("rank").alias("rank")))
        ranks = stored(ranks, "host-ranks")
        change = ranks.join(before, ["host", "kind"], "left").agg(
            F.sum(F.abs(F.col("rank") - F.col("before"))).alias("moved"), F.sum("rank").alias("all"),
            F.count_if(F.col("before").isNull()).alias("new")).first()
        settled = not change["new"] and (change["moved"] or 0) <= tolerance * (change["all"] or 0)
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: dict[str, str] = RULES, url: str = "url", html: str = "html") -> DataFrame:
    """Every input column under ``row``, with ``host``, ``path``, ``rule`` and ``verdict``."""
    address = pages.select(F.struct("*").alias("row"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    ruled = address.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
    said = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()])
    ruled = ruled.withColumn("said", said)
    # A host that rules mention is a seed: distrusted by its share of blocked pages, trusted by the rest.
    blocked = F.avg(F.coalesce(F.col("said") == "block", F.lit(False)).cast("double"))
    seeds = (ruled.where("host != ''").groupBy("host").agg(blocked.alias("distrust"), F.count("said").alias("n"))
             .where("n > 0").select("host", (1 - F.col("distrust")).alias("trust"), "distrust"))
    hosts = propagate(seeds, host_edges(pages, url, html)).select(
        F.col("host").alias("judged"), F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow").alias("by_links"))
    return (ruled.join(hosts, ruled["host"] == hosts["judged"], "left")
            .select("row", "host", "path", "rule", F.coalesce("said", "by_links", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict for every page."""
    judged = judge_pages(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return judged.select("row.page_id", "host", "path", "rule", "verdict")
