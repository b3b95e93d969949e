"""Allow or block web pages by URL rules, and hosts without a rule by their links.

Trust flows from hosts that an allow rule names along their links, and distrust
from hosts that a block rule names against the direction of links, to the hosts
that link to them.  Both are personalised PageRanks over the graph of hosts.
Distrust only counts where enough of a host's own links lead to blocked hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

# Ranks are settled once no host's changes by more than this share of itself, or by less than the least rank.
DAMPING, SETTLED, LEAST_RANK = 0.85, 0.01, 1e-9
# How much of a link's exposure to blocked hosts is left one link further away.
FADING, FADED = 0.5, 1e-4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, with A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ranks(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host, rank``: what PageRank over ``source, target, weight`` that restarts at ``seeds`` brings each host by links.

    Each seed gives the same, however many there are, and does not count for itself.
    """
    start = stored(seeds.select("host", F.lit(1 - DAMPING).alias("rank")), "seeds")
    ranks, open_hosts = start, not (links.isEmpty() or start.isEmpty())
    while open_hosts:
        moved = links.join(ranks.withColumnRenamed("host", "source"), "source").select(
            F.col("target").alias("host"), (DAMPING * F.col("weight") * F.col("rank")).alias("rank"))
        newer = stored(moved.unionByName(start).groupBy("host").agg(F.sum("rank").alias("rank")), "ranks")
        change = F.col("rank") - F.coalesce("old", F.lit(0.0))
        open_hosts = not (newer.join(ranks.withColumnRenamed("rank", "old"), "host", "left")
                          .where(change > SETTLED * F.col("rank") + LEAST_RANK).isEmpty())
        ranks = newer
    own = start.withColumnRenamed("rank", "own")
    return ranks.join(own, "host", "left").select("host", (F.col("rank") - F.coalesce("own", F.lit(0.0))).alias("rank"))


def _weighted(edges: DataFrame) -> DataFrame:
    """Split each source's rank over its targets by their number of links."""
    total = edges.groupBy("source").agg(F.sum("links").alias("all_links"))
    return stored(edges.join(total, "source").select(
        "source", "target", (F.col("links") / F.col("all_links")).alias("weight")), "links")


def _exposures(links: DataFrame, blocked: DataFrame) -> DataFrame:
    """``host, exposure``: the share of a host's links that lead to ``blocked`` hosts.

    Links that lead there through other hosts count ``FADING`` times less for
    each link on the way, so the values settle within a few rounds.
    """
    def passed(found: DataFrame) -> DataFrame:
        return (links.join(found.withColumnRenamed("host", "target"), "target").groupBy(F.col("source").alias("host"))
                .agg(F.sum(FADING * F.col("weight") * F.col("exposure")).alias("exposure")))

    fixed = stored(blocked.select("host", F.lit(1.0).alias("exposure")), "blocked")
    found, change = fixed, 0.0 if links.isEmpty() else 1.0
    while change > FADED:
        newer = stored(passed(found).join(fixed, "host", "left_anti").unionByName(fixed), "exposures")
        change = (newer.join(found.withColumnRenamed("exposure", "old"), "host", "left")
                  .agg(F.max(F.col("exposure") - F.coalesce("old", F.lit(0.0)))).first()[0] or 0.0)
        found = newer
    return passed(found)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], threshold: float = 1.0,
               least: float = 0.05) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for each row of ``pages``.

    ``pages`` has ``page_id, url, html``; ``rules`` are pairs such as
    ``("block", "example.net/en/")``.  A rule fits its host and all subdomains
    where the path starts with the rule's, and the longest fitting rule decides.
    Without one, a host is blocked if its distrust exceeds ``threshold`` times
    its trust and its exposure is at least ``least``: half the share of its links
    that lead straight to blocked hosts, a quarter of those one host further, and
    so on.  Links within the host count as harmless, and so does a page without
    links.  A host that a rule names for some of its paths is judged by its links
    as well where no rule fits.  Hosts that no seed reaches are allowed.  A null url, or one
    without ``://``, has an empty host and path.  Repeated rows are judged alike
    and count as repeated links; other columns are ignored.
    """
    placed = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, action = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):  # the longest is asked first
        host, _, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")
        rule, action = F.when(fits, text).otherwise(rule), F.when(fits, verdict).otherwise(action)
    judged = placed.withColumn("rule", rule).withColumn("action", action)

    every = stored(placed.where("host <> ''").select("host", F.explode_outer(F.regexp_extract_all(
        "html", F.lit(_LINK), F.lit(1))).alias("target"))
        .select(F.col("host").alias("source"), F.translate("target", _UPPER, _LOWER).alias("target"))
        .groupBy("source", "target").agg(F.count("*").alias("links")), "edges")
    edges = every.where("source <> target")
    seeds = stored(judged.where("action is not null").select("host", "action").distinct(), "rule-hosts")
    trust = _ranks(_weighted(edges), seeds.where("action = 'allow'")).withColumnRenamed("rank", "trust")
    back = edges.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    distrust = _ranks(_weighted(back), seeds.where("action = 'block'")).withColumnRenamed("rank", "distrust")
    exposure = _exposures(_weighted(every).where("source <> target"), seeds.where("action = 'block'"))
    known = trust.join(distrust, "host", "full").join(exposure, "host", "full")
    trust, distrust, exposure = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust", "exposure"))
    by_links = F.when((distrust > threshold * trust) & (exposure >= least), "block").otherwise("allow")
    return (judged.drop("html").join(stored(known, "host-ranks"), "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("action", by_links).alias("verdict"),
                    trust.alias("trust"), distrust.alias("distrust")))
