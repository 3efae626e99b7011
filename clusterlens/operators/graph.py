"""Iterative graph operators: bounded shortest paths, reachability and connected components.

Each traversal is a loop of equi-joins on the frontier only: a new frontier is
the previous one joined with the edge list, minus pairs already visited
(``left_anti``), de-duplicated. The loop is bounded (a hop limit, or the graph
running out of new pairs), and every round's frontier is checkpointed to the
shared checkpoint folder so the lineage stays short and a lost executor only
repeats one round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.functions.text import norm_name
from clusterlens.session import checkpoint_root


def cut(df: DataFrame) -> DataFrame:
    """``df`` with its lineage cut by a reliable checkpoint."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shortest_hops(edges: DataFrame, max_hops: int, scope: Sequence[str] = ()) -> DataFrame:
    """Fewest hops from ``src`` to every ``dst`` reachable within ``max_hops``.

    ``edges`` has ``scope`` columns plus ``src`` and ``dst``; paths never leave
    their scope (for example one lock snapshot). Pairs with ``src == dst`` are
    reported when ``src`` lies on a cycle, with the cycle's length as hops.
    """
    scope = list(scope)
    e = edges.select(*scope, "src", "dst").distinct()
    e = cut(e)
    visited = e.withColumn("hops", F.lit(1))
    frontier = e.select(*scope, "src", "dst")
    for hop in range(2, max_hops + 1):
        step = frontier.withColumnRenamed("dst", "mid").join(
            e.withColumnRenamed("src", "mid").withColumnRenamed("dst", "next"), [*scope, "mid"]
        )
        new = (
            step.select(*scope, "src", F.col("next").alias("dst"))
            .distinct()
            .join(visited.select(*scope, "src", "dst"), [*scope, "src", "dst"], "left_anti")
        )
        new = cut(new)
        if new.isEmpty():
            break
        # A pair whose dst equals src closes a cycle; it is recorded but not expanded further.
        visited = cut(visited.unionByName(new.withColumn("hops", F.lit(hop))))
        frontier = new.where(F.col("src") != F.col("dst"))
    return visited


def reachability(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """All (``src``, ``dst``) pairs joined by a path of any length, within each scope.

    Runs until no new pair appears; the number of rounds is the longest shortest
    path, bounded by the number of nodes in a scope.
    """
    scope = list(scope)
    e = cut(edges.select(*scope, "src", "dst").distinct())
    visited = e
    frontier = e
    while True:
        step = frontier.withColumnRenamed("dst", "mid").join(
            e.withColumnRenamed("src", "mid").withColumnRenamed("dst", "next"), [*scope, "mid"]
        )
        new = (
            step.select(*scope, "src", F.col("next").alias("dst"))
            .distinct()
            .join(visited, [*scope, "src", "dst"], "left_anti")
        )
        new = cut(new)
        if new.isEmpty():
            return visited
        visited = cut(visited.unionByName(new))
        frontier = new


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph with edges ``src`` - ``dst``.

    Alternates two steps that replace edges until every component is a star
    around its smallest node: each node links its larger neighbours, then its
    smaller ones, to the smallest node it sees. Chains halve with every round,
    so a chain of n nodes takes about log(n) rounds. Minima are aggregated
    before rows are joined back; no task holds all neighbours of a node.

    Returns (``node``, ``component``) for every node of ``edges``, the component
    named by its smallest node. Edges with a null end are ignored.
    """
    ends = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    links = first_links = cut(ends.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a")).where(F.col("a") != F.col("b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        up = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = cut(down.union(least.select("a", F.col("m").alias("b"))).distinct())
        # Equal sums over the edges' hashes: nothing has changed since the last round.
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        links, before = stars, now
    nodes = first_links.select(F.col("a").alias("node")).union(first_links.select("b")).distinct()
    return nodes.join(stars.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )


# --------------------------------------------------------------------------- applications


def trust_edges(principal_keys: DataFrame, kdc: str = "kdc01") -> DataFrame:
    """Directed trust edges (A, B) from ``krbtgt/B@A`` keys: clients of A may reach B."""
    pattern = r"^krbtgt/([^@]+)@(.+)$"
    keys = principal_keys.where((F.col("kdc") == kdc) & F.col("principal").rlike(pattern))
    return (
        keys.select(
            F.regexp_extract("principal", pattern, 2).alias("src"),
            F.regexp_extract("principal", pattern, 1).alias("dst"),
        )
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def trust_paths(principal_keys: DataFrame, max_hops: int = 4, kdc: str = "kdc01") -> DataFrame:
    """Every realm reachable from every other within ``max_hops`` trust hops, with the fewest hops."""
    hops = shortest_hops(trust_edges(principal_keys, kdc), max_hops)
    return hops.where(F.col("src") != F.col("dst")).select(
        F.col("src").alias("src_realm"), F.col("dst").alias("dst_realm"), F.col("hops").cast("int")
    )


def host_alias_groups(hosts: DataFrame) -> DataFrame:
    """Inventory rows that are probably one machine: linked by a shared address or
    normalised FQDN, transitively. Groups of two or more, named by their smallest host.
    """
    links = (
        hosts.select("host", F.concat(F.lit("ip:"), "ip").alias("token"))
        .unionByName(hosts.select("host", F.concat(F.lit("ip:"), "forward_ip").alias("token")))
        .unionByName(hosts.select("host", F.concat(F.lit("fq:"), norm_name(F.col("fqdn"))).alias("token")))
        .where(F.col("token").isNotNull())
    )
    links = links.where(F.col("host").isNotNull())
    first = links.groupBy("token").agg(F.min("host").alias("dst"))
    comps = connected_components(links.join(first, "token").select(F.col("host").alias("src"), "dst"))
    sizes = comps.groupBy("component").agg(F.count("*").alias("group_size"))
    return (
        comps.join(sizes, "component")
        .where(F.col("group_size") >= 2)
        .select(F.col("node").alias("host"), F.col("component").alias("group_id"), "group_size")
    )
