"""Compute link counts and connected components from per-task comparisons without materializing pairs.

A *node* represents all rows with identical content, and ``copies`` is its row count. Nodes are
compared in groups that may overlap. To avoid double counting, each member of a group has an array
of ``marks``, and a pair that shares a mark is skipped because another group handles it.

A task emits at most one *link record* per member, stating that ``node`` has ``n_links`` additional
linked rows and is in the same component as ``peer``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.llm.arrays import flatten_lists, run_offsets
from firmscope.operators.graph import connected_components
from firmscope.operators.groups import repartition_by_keys
from firmscope.sources.scratch import materialize

LINKS_SCHEMA = "node bigint, peer bigint, n_links bigint"

# Values that occur in more sets than this are counted by matrix multiplication instead of pairwise.
_RARE_VALUE_THRESHOLD = 8
_COLUMNS_PER_CHUNK = 2048


def intersection_sizes(sets: pa.ChunkedArray) -> np.ndarray:
    """Return the intersection size of each pair of sets ``i < j`` as an upper triangular matrix."""
    values, offsets = flatten_lists(sets)
    n = len(sets)
    order = np.argsort(values, kind="stable")
    values = values[order]
    set_ids = np.repeat(np.arange(n), np.diff(offsets))[order]
    frequencies = np.diff(run_offsets(values))
    is_frequent = np.repeat(frequencies > _RARE_VALUE_THRESHOLD, frequencies)

    counts = np.zeros((n, n), np.int64)
    rare_values = values[~is_frequent]
    rare_set_ids = set_ids[~is_frequent]
    for lag in range(1, min(n, _RARE_VALUE_THRESHOLD)):
        matches = np.flatnonzero(rare_values[lag:] == rare_values[:-lag])
        np.add.at(
            counts.ravel(), rare_set_ids[matches] * n + rare_set_ids[matches + lag], 1
        )

    frequencies = frequencies[frequencies > _RARE_VALUE_THRESHOLD]
    columns = np.repeat(np.arange(len(frequencies)), frequencies)
    set_ids = set_ids[is_frequent]
    for start in range(0, len(frequencies), _COLUMNS_PER_CHUNK):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_CHUNK]))
        incidence = np.zeros(
            (n, min(_COLUMNS_PER_CHUNK, len(frequencies) - start)), np.float32
        )
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        counts += np.triu(incidence @ incidence.T, 1).astype(np.int64)
    return counts


def build_link_table(members: pa.Table, adjacency: np.ndarray) -> pa.Table:
    """Build a group's link records from the upper triangular adjacency matrix of its members."""
    adjacency = adjacency & (intersection_sizes(members["marks"]) == 0)
    adjacency |= adjacency.T
    nodes = members["node"].to_numpy()
    n_links = adjacency @ members["copies"].to_numpy()
    peers, unvisited = nodes.copy(), n_links > 0
    while unvisited.any():
        frontier, component = [unvisited.argmax()], []
        while len(frontier):
            unvisited[frontier] = False
            component.extend(frontier)
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
        peers[component] = nodes[component].min()
    return pa.table({"node": nodes, "peer": peers, "n_links": n_links}).filter(
        n_links > 0
    )


def in_tiles(members: DataFrame, group: str, is_settled: Column) -> DataFrame:
    """Repartition members by ``group`` and ``tile`` to spread oversized groups across tasks.

    Members matching ``is_settled`` need no comparison with each other and are hashed into ``n_settled``
    blocks. The rest are hashed into ``n_open`` open blocks. A tile contains an open block, alone or
    paired with one other block. Each pair with an open member is therefore compared in exactly one
    tile, and fully settled groups are skipped.
    """
    block, other_block, n_open, n_settled = map(
        F.col, ("block", "other", "n_open", "n_settled")
    )
    node_hash = F.xxhash64("node")
    n_tiles = F.when(is_settled, n_open).otherwise(n_open + n_settled)
    blocks = members.filter(n_open > 0).select(
        "*",
        F.when(is_settled, n_open + F.pmod(node_hash, n_settled))
        .otherwise(F.pmod(node_hash, n_open))
        .alias("block"),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("other"),
    )
    tile = F.greatest(block, other_block) * n_open + F.least(block, other_block)
    block_mark = F.xxhash64(F.lit("block"), block)
    marks = F.when(block == other_block, F.col("marks")).otherwise(
        F.array_append("marks", block_mark)
    )
    return repartition_by_keys(
        blocks.withColumns({"tile": tile, "marks": marks}).drop("block", "other"),
        group,
        "tile",
    )


def assign_components(df: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, ``component`` and ``component_id`` (the component's smallest id) to each row.

    Args:
        df: Rows with ``id`` and a content ``digest``. Rows whose digest matches no node have no links.
        nodes: ``node``, ``digest``, ``copies`` and ``first_id``, the smallest id among the duplicates.
        links: Link records emitted by the comparison tasks.

    ``component`` distinguishes components even when ids are not unique, and is null for unlinked rows.
    Join inputs are materialized so that adaptive query execution can split a skewed digest or component.
    """
    links = materialize(links)
    combined = connected_components(links).unionByName(
        links.drop("peer"), allowMissingColumns=True
    )
    node_stats = combined.groupBy("node").agg(
        F.max("component").alias("component"), F.sum("n_links").alias("n_links")
    )
    linked_nodes = nodes.join(node_stats, "node", "left").select(
        "digest",
        "first_id",
        F.coalesce("component", "node").alias("component"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    linked_nodes = materialize(linked_nodes.filter(F.col("n_links") > 0))
    component_ids = materialize(
        linked_nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    labeled = df.join(
        linked_nodes.join(component_ids, "component").drop("first_id"), "digest", "left"
    )
    return labeled.withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", "id"),
        }
    )
