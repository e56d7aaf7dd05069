"""Connected components of a graph of links, by shuffles only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.staging import stage


#: Nodes with at least this share of all links are joined by broadcast: there are at most 2,000.
HUB_SHARE = 0.001


def _with_least(links: DataFrame, least: DataFrame, node: str, hub: int) -> DataFrame:
    """``links`` with the least node around ``node``; those of hubs stay in the tasks that they are in."""
    hubs = F.broadcast(least.filter(F.col("n") >= hub))
    return links.join(hubs, node).unionByName(links.join(hubs, node, "left_anti").join(least.filter(F.col("n") < hub), node))


def _toward_least(links: DataFrame, upward: bool, hub: int) -> DataFrame:
    """Tie neighbours to the least node around them, over links that lead to greater or to lesser nodes."""
    if upward:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"), F.count("*").alias("n"))
        out = _with_least(around.filter(F.col("b") > F.col("a")), least, "a", hub).select(F.col("b"), F.col("least").alias("a"))
    else:
        least = links.groupBy("b").agg(F.min("a").alias("least"), F.count("*").alias("n"))
        out = _with_least(links, least, "b", hub).select(F.explode(F.array("a", "b")).alias("b"), F.col("least").alias("a"))
    return out.filter(F.col("a") < F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b): node and component, the least node that it can reach.

    Links are rewired towards the least nodes around them until every node hangs on
    the least of its component; the number of rounds grows with the logarithm of its
    size. Hot nodes are aggregated before they are joined, and the join leaves their links
    where they are. Self-links count as nodes.
    """
    def state(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    # Written once: finding the links may have taken far more work than what follows.
    given = stage(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    alone, now = given.filter("a = b").select("a"), given.filter("a < b")
    before, after = None, state(now)
    while before != after:
        hub = max(2, int(HUB_SHARE * after[0]))
        now = stage(_toward_least(_toward_least(now, True, hub), False, hub), "links")
        before, after = after, state(now)
    nodes = now.select(F.col("b").alias("node"), F.col("a").alias("component"))
    roots = now.select("a").unionByName(alone).distinct().join(nodes, F.col("a") == F.col("node"), "left_anti")
    return nodes.unionByName(roots.select(F.col("a").alias("node"), F.col("a").alias("component")))
