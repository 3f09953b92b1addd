"""Exact Jaccard similarity self-join of documents, using pivot-based Voronoi partitioning.

Two documents are *linked* if their similarity meets the threshold. Pivots partition a region into
cells, and each document's home cell is that of its nearest pivot. Jaccard distance is a metric, so
by the triangle inequality a link can cross cells only from a document whose distance to another
pivot is within twice the join radius of the distance to its own. These boundary documents are
replicated to the other cell, and the cells are joined recursively: across Spark tasks while they
are too large for one task, then locally.

Unrelated texts are all at distance 1 from each other, so a few pivots cannot partition a whole
corpus. The initial regions therefore use prefix filtering: each rare shingle's pivot is the first
document containing it, and documents are assigned to the pivots of their rare shingles. Linked
documents always share a region, and most others are pruned before any shingle set is shuffled.

A large region that no pivots can split is a cluster of near duplicates. Its pivots form a *hub*:
members linked to the hub are already connected and need no pairwise comparison. Only the remaining
members are compared with the region, in tiles of bounded size. Every step preserves connectivity,
and the list of matching pairs is never materialized.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    mix_hashes,
    slices_by_bytes,
)
from firmscope.llm.frames import (
    limit_arrow_batches,
    select_one_row_per_key,
    releasing_shuffles,
    row_key,
)
from firmscope.llm.links import (
    LINKS_SCHEMA,
    build_link_table,
    in_tiles,
    assign_components,
    intersection_sizes,
)
from firmscope.llm.shingles import build_frequency_table, rarest_shingles, shingle_sets
from firmscope.sources.scratch import materialize, materialize_with_metrics

_MEMBERS_SCHEMA = """
    region bigint, node bigint, copies bigint, marks array<bigint>, shingles array<bigint>, hub bigint,
    unsplittable boolean"""
_BYTES_PER_CHUNK = 4 << 20
# Split a region only if the pairs within its cells are at most this fraction of the region's pairs.
_MAX_SPLIT_COST_RATIO = 0.7
# Documents sampled per pivot when evaluating pivots for a region too large for one task.
_SAMPLE_PER_PIVOT = 16


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Parameters of the Jaccard join. Only the first three affect the result.

    Attributes:
        n_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity, as a percentage, for two documents to be linked.
        count_links: Whether to count each document's links. This disables hubs, making the cost
            quadratic in the number of distinct texts in a near-duplicate cluster.
        shared_percent: A document is a candidate only if its shared rare shingles number at least
            this percentage of all its shingles, plus one. Higher values lengthen the rare shingle
            lists and prune more false positives from the regions.
        n_pivots: Maximum number of cells a region is split into.
        leaf_rows: Regions with at most this many documents are compared pairwise.
        task_load: Regions above this load are distributed across tasks. A document's load is 1,
            plus 1 per thousand shingles.
    """

    n_words: int = 5
    min_percent: int = 80
    count_links: bool = False
    shared_percent: int = 3
    n_pivots: int = 8
    leaf_rows: int = 32
    task_load: int = 500

    def __post_init__(self):
        if self.n_words < 1 or not 0 <= self.shared_percent < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and 0 <= shared_percent < min_percent <= 100 must hold"
            )

    def n_rare(self, n_shingles: int) -> int:
        """Return the prefix length: the shingles a match may lack plus the largest match's required overlap."""
        max_missing = n_shingles * (100 - self.min_percent) // 100
        return max_missing + n_shingles * self.shared_percent // self.min_percent + 1


def find_similar_documents(
    docs: DataFrame,
    join: JaccardJoinConfig = JaccardJoinConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``component`` and ``row_key`` for every row.

    ``component_id`` is the smallest id in the connected component. With ``count_links``, ``n_links``
    is the number of other rows linked directly. Null, empty and wordless texts have no links, and long
    texts are not truncated. Duplicate rows link to each other. Rows with null ids link normally but
    never supply the component id. The threshold is inclusive. Empty input returns an empty result.
    """
    texts = docs.select(row_key(id_column, text_column), text_column).toDF(
        "row_key", "text"
    )
    limit_arrow_batches(docs.sparkSession)
    with releasing_shuffles(docs.sparkSession):
        sketches = materialize(
            _sketch(texts, join).withColumn("serial", F.monotonically_increasing_id())
        )
        nodes = materialize(_distinct_sets(sketches))
        members = _with_shingles(
            _assign_initial_regions(nodes, join), nodes, texts, join
        )
        members, has_hub = _split_large_regions(members, join), F.col("hub").isNotNull()
        tiles = in_tiles(members, "region", is_settled=has_hub).groupBy(
            "region", "tile"
        )
        links = tiles.applyInArrow(
            lambda region: pa.concat_tables(_join_region(region, join)), LINKS_SCHEMA
        )
        links = links.union(members.filter(has_hub).select("node", "hub", F.lit(1)))
        rows = sketches.select("row_key.id", "row_key", "digest", "n_shingles")
        labelled = assign_components(rows, nodes, links).withColumnRenamed(
            "id", "doc_id"
        )
    result = labelled.select(
        "doc_id", "n_shingles", "component_id", "n_links", "component", "row_key"
    )
    return result if join.count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    join: JaccardJoinConfig = JaccardJoinConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, and one copy of each unlinked row."""
    components = find_similar_documents(docs, join, id_column, text_column)
    has_component = F.col("component").isNotNull()
    groups = components.groupBy("component", F.when(~has_component, F.col("row_key")))
    keys_to_keep = groups.agg(
        F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "row_key")).alias(
            "row_key"
        )
    )
    with releasing_shuffles(docs.sparkSession):
        return select_one_row_per_key(
            docs, materialize(keys_to_keep), id_column, text_column
        )


def _sketch(texts: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return each row's ``row_key``, the size and ``digest`` of its shingle set, and its ``rare`` shingles."""
    frequencies = texts.sparkSession.sparkContext.broadcast(
        build_frequency_table(texts, join.n_words)
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_bytes(batch["text"], _BYTES_PER_CHUNK):
                sets = list(shingle_sets(batch["text"][chunk], join.n_words))
                rare = [
                    rarest_shingles(
                        shingles, frequencies.value, join.n_rare(len(shingles))
                    )
                    for shingles in sets
                ]
                yield pa.record_batch(
                    {
                        "row_key": batch["row_key"][chunk],
                        "n_shingles": [len(shingles) for shingles in sets],
                        "digest": [
                            xxhash.xxh3_128_digest(shingles.tobytes())
                            for shingles in sets
                        ],
                        "rare": _to_list_array(rare),
                    }
                )

    key_type = texts.schema["row_key"].dataType.simpleString()
    return texts.mapInArrow(
        sketch_batches,
        f"row_key {key_type}, n_shingles bigint, digest binary, rare array<bigint>",
    )


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Collapse rows with identical shingle sets into one node, identified by their lowest serial number."""
    return (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("serial").alias("node"),
            F.min_by("row_key", "serial").alias("row_key"),
            F.min("row_key.id").alias("first_id"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("rare").alias("rare"),
            F.count("*").alias("copies"),
        )
    )


def _assign_initial_regions(nodes: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return each candidate ``node`` with its ``regions``, as pivot ids in ascending order.

    Two linked sets are always paired by the first rare shingle they share. More shared shingles must
    follow it, so a node's last few shared shingles yield no links and are skipped. So is any shingle
    positioned so late that too few remain to reach the threshold with any node containing it.
    """
    postings = nodes.select(
        "node", "n_shingles", F.posexplode("rare").alias("place", "shingle")
    )
    size = F.col("n_shingles")
    max_match_size = (
        F.floor((size - F.col("place")) * (100 + join.min_percent) / join.min_percent)
        - size
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("node").alias("pivot"),
        F.min(size).alias("smallest"),
        F.count("*").alias("n_holders"),
    )
    # Materialize first, since AQE only splits a skewed key in a join of two plain shuffles.
    pivots = materialize(shingle_stats.filter(F.col("n_holders") > 1).drop("n_holders"))
    pivot = F.when(F.col("smallest") <= max_match_size, F.col("pivot")).alias("pivot")
    shared = postings.join(pivots, "shingle").groupBy("node", size)
    shared = shared.agg(
        F.sort_array(F.collect_list(F.struct("place", pivot)))["pivot"].alias("pivots")
    )
    n_leading = F.greatest(
        F.size("pivots") - F.floor(size * join.shared_percent / 100), F.lit(0)
    )
    regions = F.array_distinct(
        F.array_compact(F.slice("pivots", 1, n_leading.cast("int")))
    )
    members = shared.select(
        "node", F.array_min(regions).alias("first"), F.explode(regions)
    )
    members = materialize(members.toDF("node", "first", "region"))

    # A region is redundant if it has only one member, or if all its members share an earlier region.
    is_new = (F.min("first") < F.max("first")) | (F.max("first") == F.col("region"))
    useful_regions = (
        members.groupBy("region")
        .agg((is_new & (F.count("*") > 1)).alias("useful"))
        .filter("useful")
    )
    members = members.join(materialize(useful_regions), "region")
    return members.groupBy("node").agg(
        F.sort_array(F.collect_list("region")).alias("regions")
    )


def _with_shingles(
    regions: DataFrame, nodes: DataFrame, texts: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Return one row per node and initial region, with its shingles and its earlier regions as ``marks``."""

    @F.arrow_udf("array<bigint>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slices_by_bytes(batch, _BYTES_PER_CHUNK):
                yield _to_list_array(list(shingle_sets(batch[chunk], join.n_words)))

    candidates = regions.join(nodes, "node").join(
        texts.dropDuplicates(["row_key"]), "row_key"
    )
    sets = candidates.select(
        "node", "copies", "regions", compute_shingles("text").alias("shingles")
    )
    members = sets.select("*", F.posexplode("regions").alias("n_earlier", "region"))
    marks = F.slice("regions", 1, F.col("n_earlier")).alias("marks")
    default_columns = F.lit(None).cast("bigint").alias("hub"), F.lit(False).alias(
        "unsplittable"
    )
    return members.select(
        "region", "node", "copies", marks, "shingles", *default_columns
    )


def _split_large_regions(members: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Split regions until each fits in one task or is unsplittable, and return members with block counts."""

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(condition.cast("int") * (1 + F.size("shingles") / 1000))
            / join.task_load
        )

    n_open = F.col("n_open")
    has_hub = F.col("hub").isNotNull()
    finished = []
    is_large = (n_open > 1) & ~F.col("unsplittable")
    while True:
        members = materialize(members)
        sizes = members.groupBy("region", "unsplittable")
        sizes = sizes.agg(
            count_blocks(~has_hub).alias("n_open"),
            count_blocks(has_hub).alias("n_settled"),
        )
        sizes, metrics = materialize_with_metrics(
            sizes.filter(is_large | F.col("unsplittable")), n=F.count_if(is_large)
        )
        with_sizes = members.join(sizes.drop("unsplittable"), "region", "left").fillna(
            {"n_open": 1, "n_settled": 0}
        )
        finished.append(with_sizes.filter(~is_large))
        if not metrics["n"]:
            return reduce(DataFrame.unionByName, finished)
        oversized = with_sizes.filter(is_large)
        blocks = oversized.withColumn("block", F.pmod(F.xxhash64("node"), n_open))
        pivots = _try_pivots(oversized, join).withColumn(
            "block", F.explode(F.sequence(F.lit(0), n_open - 1))
        )
        cogrouped = blocks.groupBy("region", "block").cogroup(
            pivots.groupBy("region", "block")
        )
        members = cogrouped.applyInArrow(
            lambda block, pivot_row: _split_block(block, pivot_row, join),
            _MEMBERS_SCHEMA,
        )


def _try_pivots(members: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Select each region's ``pivots`` from a bounded random sample, or form a ``hub`` if it splits poorly."""

    def select_pivots(sample: pa.Table) -> pa.Table:
        pivots = _pick_pivots(sample, join)
        hub = pa.nulls(1, pa.int64())
        if not _is_worth_splitting(_assign_cells(sample, pivots, join)[1]):
            adjacency = _adjacency_matrix(sample["shingles"], join)
            adjacency |= adjacency.T | np.eye(len(sample), dtype=bool)
            hub_index = adjacency.sum(axis=1).argmax()
            pivots = sample["shingles"].filter(adjacency[hub_index]).combine_chunks()
            hub = sample["node"].take([hub_index])
        pivot_row = sample.select(["region", "n_open"])[:1].append_column("hub", hub)
        return pivot_row.append_column("pivots", list_array(pivots, [0, len(pivots)]))

    sample_hash = F.xxhash64("region", "node")
    buckets = members.groupBy(
        "region", F.pmod(sample_hash, F.lit(join.n_pivots * _SAMPLE_PER_PIVOT))
    )
    sample = buckets.agg(
        F.min_by(F.struct("node", "n_open", "shingles"), sample_hash).alias("drawn")
    )
    schema = "region bigint, n_open bigint, hub bigint, pivots array<array<bigint>>"
    return (
        sample.select("region", "drawn.*")
        .groupBy("region")
        .applyInArrow(select_pivots, schema)
    )


def _split_block(
    block: pa.Table, pivot_row: pa.Table, join: JaccardJoinConfig
) -> pa.Table:
    """Partition one block of a large region into cells, or link its members to the hub if there is one."""
    members = block.drop_columns(["n_open", "n_settled", "block"])
    pivots = pivot_row["pivots"][0]
    hub = pivot_row["hub"][0]
    if not hub.is_valid:
        return pa.concat_tables(
            [
                members[:0],
                *_partition_by_cell(
                    members, *_assign_cells(members, pivots.values, join)
                ),
            ]
        )
    adjacency = _adjacency_matrix(
        pa.chunked_array([pivots.values, *members["shingles"].chunks]), join
    )
    is_linked_to_hub = adjacency[: len(pivots), len(pivots) :].any(axis=0) & (
        not join.count_links
    )
    return _replace_columns(
        members,
        hub=pc.if_else(is_linked_to_hub, hub, None),
        unsplittable=np.ones(len(members), bool),
    )


def _join_region(members: pa.Table, join: JaccardJoinConfig) -> Iterator[pa.Table]:
    """Recursively self-join a region that fits in one task, yielding link tables."""
    if len(members) > join.leaf_rows:
        home_cells, membership = _assign_cells(
            members, _pick_pivots(members, join), join
        )
        if _is_worth_splitting(membership):
            for cell in _partition_by_cell(members, home_cells, membership):
                yield from _join_region(cell, join)
            return
    yield build_link_table(members, _adjacency_matrix(members["shingles"], join))


def _adjacency_matrix(sets: pa.ChunkedArray, join: JaccardJoinConfig) -> np.ndarray:
    """Return a boolean matrix of the pairs ``i < j`` that meet the threshold, using integer arithmetic."""
    overlaps = intersection_sizes(sets)
    sizes = pc.list_value_length(sets).to_numpy()
    return 100 * overlaps >= join.min_percent * (sizes[:, None] - overlaps + sizes)


def _pick_pivots(members: pa.Table, join: JaccardJoinConfig) -> pa.Array:
    """Select well-separated pivots by farthest-first traversal."""
    sets = members["shingles"].combine_chunks()
    pivot_indices = [members["node"].to_numpy().argmin()]
    min_distances = np.ones(len(members))
    while len(pivot_indices) < join.n_pivots:
        min_distances = np.minimum(
            min_distances, _jaccard_distances(sets, sets[pivot_indices[-1]])
        )
        if min_distances.max() <= _window_width(join):
            break
        pivot_indices.append(min_distances.argmax())
    return sets.take(pivot_indices)


def _assign_cells(
    members: pa.Table, pivots: pa.Array, join: JaccardJoinConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's home cell and a boolean membership matrix of shape (cells, members).

    A link between two cells is found in the earlier one, so members are replicated only to earlier cells.
    """
    sets = members["shingles"].combine_chunks()
    distances = np.array([_jaccard_distances(sets, pivot) for pivot in pivots])
    home_cells = distances.argmin(axis=0)
    in_window = distances - distances.min(axis=0) <= _window_width(join)
    return home_cells, in_window & (np.arange(len(pivots))[:, None] <= home_cells)


def _partition_by_cell(
    members: pa.Table, home_cells: np.ndarray, membership: np.ndarray
) -> Iterator[pa.Table]:
    """Yield each cell as a new region. Replicas share a mark, since they are compared with each other elsewhere."""
    for cell in np.flatnonzero(membership.any(axis=1)):
        cell_rows = members.filter(membership[cell])
        regions = mix_hashes(
            mix_hashes(~cell_rows["region"].to_numpy().view(np.uint64))
            + np.uint64(cell)
        ).view(np.int64)
        is_replica = home_cells[membership[cell]] != cell
        marks, offsets = flatten_lists(cell_rows["marks"])
        marks = list_array(
            np.insert(marks, offsets[1:][is_replica], regions[0]),
            offsets + lengths_to_offsets(is_replica),
        )
        yield _replace_columns(cell_rows, region=regions, marks=marks)


def _replace_columns(members: pa.Table, **replacements) -> pa.Table:
    return pa.table(
        {name: members[name] for name in members.column_names} | replacements,
        members.schema,
    )


def _jaccard_distances(sets: pa.Array, pivot: pa.Scalar) -> np.ndarray:
    values, offsets = flatten_lists(sets)
    pivot = pivot.values.to_numpy()
    in_pivot = pivot.take(np.searchsorted(pivot, values), mode="clip") == values
    overlaps = np.diff(lengths_to_offsets(in_pivot)[offsets])
    return 1 - overlaps / (np.diff(offsets) + len(pivot) - overlaps)


def _window_width(join: JaccardJoinConfig) -> float:
    """Return twice the join radius, plus an epsilon so that rounding errors cannot narrow the window."""
    return 2 * (100 - join.min_percent) / 100 + 1e-9


def _is_worth_splitting(membership: np.ndarray) -> bool:
    return (
        membership.sum(axis=1) ** 2
    ).sum() <= _MAX_SPLIT_COST_RATIO * membership.shape[1] ** 2


def _to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return list_array(
        np.concatenate(sets), lengths_to_offsets([len(shingles) for shingles in sets])
    )
