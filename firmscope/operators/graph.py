"""Chain resolution and connected components in a logarithmic number of joins.

Every iteration is materialized to truncate the lineage and give Spark accurate size statistics.
Large joins are salted, since one domain parking host can be the target of a large share of all links.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope.operators.groups import salted_lookup, with_group_aggregates
from firmscope.sources.scratch import materialize, materialize_with_metrics

# One task can handle this many rows per key, so salting is not worth its extra shuffles.
HARMLESS_ROWS = 50_000


def resolve_chains(links: DataFrame, max_hops: int) -> DataFrame:
    """Follow ``target`` links from each unique ``source`` and return ``source``, ``end`` and ``n_hops``.

    A chain ends at a node with no link or a null target. ``end`` and ``n_hops`` are null if that
    takes more than ``max_hops`` hops, as in a cycle. Uses pointer jumping: each iteration extends
    every unresolved path by the path from its current end node, doubling its length.
    """
    ended = F.col("ended")
    paths = links.select(
        "source",
        F.coalesce("target", "source").alias("end"),
        F.col("target").isNotNull().cast("int").alias("n_hops"),
        F.col("target").isNull().alias("ended"),
    )
    paths, metrics = materialize_with_metrics(paths, n_open=F.count_if(~ended))
    resolved = paths.filter(ended)
    unresolved = paths.filter(~ended)
    for _ in range(max_hops.bit_length()):
        next_paths = resolved.unionByName(unresolved).select(
            F.col("source").alias("end"),
            F.struct("end", "n_hops", "ended").alias("onward"),
        )
        extended = _lookup(
            unresolved, metrics["n_open"], next_paths, "end", "source"
        ).select(
            "source",
            F.coalesce("onward.end", "end").alias("end"),
            (F.col("n_hops") + F.coalesce("onward.n_hops", F.lit(0))).alias("n_hops"),
            F.coalesce("onward.ended", F.lit(True)).alias("ended"),
        )
        extended, metrics = materialize_with_metrics(
            extended, n_open=F.count_if(~ended)
        )
        resolved = resolved.unionByName(extended.filter(ended))
        unresolved = extended.filter(~ended)
        if not metrics["n_open"]:
            break
    ended_within_limit = ended & (F.col("n_hops") <= max_hops)
    return resolved.unionByName(unresolved).select(
        "source",
        *[
            F.when(ended_within_limit, F.col(name)).alias(name)
            for name in ("end", "n_hops")
        ],
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node in it.

    Edges link ``node`` and ``peer``; a self-loop or an edge with a null endpoint only adds its node.
    Uses the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never exceeds the initial edge count or builds adjacency lists.
    """
    node = F.col("node")
    peer = F.col("peer")
    min_peer = F.col("lowest")
    edges = materialize(edges.select("node", "peer").distinct())
    isolated_nodes = None
    while True:
        arcs = edges.union(edges.select(peer, node)).filter(node.isNotNull())
        neighbour = F.when(peer != node, peer)
        peer_bounds = arcs.groupBy(node).agg(
            F.min(neighbour).alias("lowest"), F.max(neighbour).alias("highest")
        )
        # The graph has converged to stars once no node has both a smaller peer and a second peer.
        n_unconverged = F.count_if((min_peer < node) & (min_peer != F.col("highest")))
        peer_bounds, metrics = materialize_with_metrics(
            peer_bounds, unsettled=n_unconverged, n_nodes=F.count("*")
        )
        labelled = peer_bounds.withColumn("component", F.least(node, min_peer))
        if isolated_nodes is None:
            isolated_nodes = labelled.filter(min_peer.isNull())
        if not metrics["unsettled"]:
            return (
                labelled.filter(min_peer.isNotNull())
                .union(isolated_nodes)
                .select("node", "component")
            )
        large_star = _lookup(
            arcs.filter(peer > node), metrics["n_nodes"], labelled, "node", "peer"
        )
        edges = materialize(
            _small_star(
                large_star.select(peer, "component").toDF("node", "peer").distinct()
            )
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its peers to the smallest of them. Edges must point to the smaller node."""
    with_min_peer = with_group_aggregates(edges, ["node"], "peer", lowest=F.min("peer"))
    relinked_node = F.when(F.col("peer") == F.col("lowest"), F.col("node")).otherwise(
        F.col("peer")
    )
    return with_min_peer.select(
        relinked_node.alias("node"), F.col("lowest").alias("peer")
    ).distinct()


def _lookup(
    df: DataFrame,
    max_rows_per_key: int,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str,
) -> DataFrame:
    if max_rows_per_key <= HARMLESS_ROWS:
        return df.join(lookup_df, join_key, "left")
    return salted_lookup(df, lookup_df, join_key, salt_by)
