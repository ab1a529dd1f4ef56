"""Connected components: duplicate-ISBN clusters, co-author communities, any edge list.

Each round maps every node to the neighbour (or itself) with the smallest
hashed rank, renames the ends of all edges accordingly and drops the loops and
repeats that this makes. Ranks are hashed anew in every round, so a chain
shrinks by a constant share per round whatever the order of its ids, and the
number of rounds grows with the logarithm of the longest chain. A node's
component is read off by following the rounds' maps back to front.

Every step is a join or a combinable minimum, so a node with very many edges
is split by adaptive execution and never gathered into one task. The joins sort
both sides: the last steps join all rounds' maps in one plan, and broadcasts of
these would be held together in the driver's memory. Each round is
written to the shared folder: a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librarium.functions.text import known
from librarium.session import stage


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node with an edge to another node.

    ``component`` is the smallest node id that is reachable. Loops, repeated
    edges and edges with a null end are ignored; a node without other edges is
    not in the result.
    """
    links = stage(_tidy(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))), "components")
    maps = []
    while not links.isEmpty():
        rank = F.struct(F.xxhash64(F.col("to"), F.lit(len(maps))), F.col("to"))
        ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("to")),
                                              F.struct(F.col("b").alias("node"), F.col("a").alias("to")),
                                              F.struct(F.col("a").alias("node"), F.col("a").alias("to")),
                                              F.struct(F.col("b").alias("node"), F.col("b").alias("to"))))
                                    .alias("end")).select("end.*")
        nearest = stage(ends.groupBy("node").agg(F.min(rank)["to"].alias("to")), "components")
        maps.append(nearest)
        moved = (links.join(nearest.toDF("a", "to_a").hint("merge"), "a").join(nearest.toDF("b", "to_b").hint("merge"), "b")
                      .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")))
        links = stage(_tidy(moved), "components")
    if not maps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = maps.pop()
    while maps:
        later = roots.toDF("to", "root")
        roots = maps.pop().join(later.hint("merge"), "to", "left").select("node", F.coalesce("root", "to").alias("to"))
    roots = stage(roots, "components")
    least = roots.groupBy("to").agg(F.min("node").alias("component"))
    return roots.join(least.hint("merge"), "to").select("node", "component")


def _tidy(links: DataFrame) -> DataFrame:
    """Each undirected edge once, smaller end first, without loops."""
    return (links.where(F.col("a") != F.col("b"))
                 .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def bipartite_components(incidences: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, label): label is the smallest node id among nodes linked by shared keys.

    ``incidences`` holds (node, key) rows. Every node is linked to the smallest
    node under each of its keys, which keeps the edges as few as the rows.
    """
    rows = stage(incidences.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct(), "components")
    hubs = rows.groupBy("key").agg(F.min("node").alias("hub"))
    found = connected_components(rows.join(hubs, "key"), "node", "hub")
    return (rows.select("node").distinct().join(found, "node", "left")
                .select(F.col("node").alias(node), F.coalesce("component", "node").alias("label")))


def duplicate_isbn_clusters(catalog: DataFrame) -> DataFrame:
    """Books linked through shared ISBN-13 or ISBN-10 numbers, in clusters of two or more."""
    idents = (catalog.select("book_id", F.explode("industryIdentifiers").alias("ident"))
                     .where(F.col("ident")["type"].isin("ISBN_13", "ISBN_10")
                            & F.col("ident")["identifier"].isNotNull())
                     .select("book_id", F.struct(F.col("ident")["type"].alias("t"),
                                                 F.col("ident")["identifier"].alias("i")).alias("isbn")))
    labels = bipartite_components(idents, "book_id", "isbn")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
                  .where(F.col("cluster_size") >= 2)
                  .select("book_id", F.col("label").alias("cluster_id"), "cluster_size"))


def coauthor_components(catalog: DataFrame) -> DataFrame:
    """Known authors grouped into communities of co-authorship; lone authors form their own."""
    listed = (catalog.select("book_id", F.explode("book_authors").alias("author"))
                     .where(known("author"))
                     .select("author", "book_id"))
    labels = bipartite_components(listed, "author", "book_id")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("author", F.col("label").alias("component"), "component_size")
