"""Near-duplicate embedding detection by multi-pass sorted neighbourhood search over random projections.

In each pass, a vector's LSH key consists of its sign bits against 63 random hyperplanes. Vectors
are sorted by that key and compared with their neighbours in a bounded sliding window. Pairs that
meet the cosine similarity threshold are linked, and the links are unioned across passes.

A *run* is a bucket of vectors that share a key prefix. A typical run fits in the window, so all its
pairs are compared. A longer run, such as a large cluster of near-duplicates, is compared exhaustively
in tiles instead. Any pair that shares a run in at least one pass is therefore found, and the number of
passes is chosen to reach the target ``recall`` at any table size.

Vectors within half the threshold angle of a common centre form a *ball*. All pairs in a ball are linked,
so they are counted without pairwise comparison, and a huge cluster of close duplicates takes linear time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.llm.arrays import flatten_lists, list_array
from firmscope.llm.frames import releasing_shuffles
from firmscope.llm.links import (
    LINKS_SCHEMA,
    build_link_table,
    in_tiles,
    assign_components,
)
from firmscope.operators.groups import repartition_by_keys, with_group_aggregates
from firmscope.sources.scratch import materialize, materialize_with_metrics

_KEY_BITS = 63
# The sort order is partitioned across tasks in key ranges (the ``stretch`` column) of 2 ** _STRETCH_BITS runs.
_STRETCH_BITS = 3
_ROWS_PER_CHUNK = 256


@dataclass(frozen=True)
class SortedNeighbourhoodConfig:
    """Parameters for the sorted neighbourhood search.

    Attributes:
        min_cosine: Minimum cosine similarity for two vectors to be linked.
        recall: Minimum probability of finding a pair exactly at the threshold. It is higher for closer pairs.
        window: Number of following neighbours that each vector is compared with.
        passes_at_once: Number of passes per shuffle. Each pass shuffles all vectors once.
        tile_rows: Number of vectors per block when tiling a long run.
        seed: Random seed for the hyperplanes.
    """

    min_cosine: float = 0.95
    recall: float = 0.99
    window: int = 64
    passes_at_once: int = 8
    tile_rows: int = 500
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1 and self.window > 0):
            raise ValueError(
                "min_cosine and recall must lie between 0 and 1, and the window above 0"
            )

    def layout(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of prefix bits at which runs average a quarter of the window, and the passes required."""
        run_bits = max(
            math.ceil(math.log2(1 + 4 * n_vectors / self.window)), _STRETCH_BITS
        )
        collision_probability = (1 - math.acos(self.min_cosine) / math.pi) ** run_bits
        return run_bits, math.ceil(
            math.log(1 - self.recall) / math.log1p(-collision_probability)
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    config: SortedNeighbourhoodConfig = SortedNeighbourhoodConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id in the connected
    component, and the rows with that id are kept. Cosine similarity is computed in double precision, and
    the threshold is inclusive. Vectors that are null, empty or zero, or contain a null or non-finite value,
    are never linked, nor are vectors of different dimensions. Duplicate rows are linked to each other. A null
    id is never chosen to identify a component. Empty input gives an empty result.
    """
    vector = F.col("vector")
    df = vectors.select(id_column, vector_column).toDF("id", "vector")
    df = df.withColumn(
        "digest",
        F.struct(F.xxhash64(vector), F.xxhash64(F.size(vector), F.reverse(vector))),
    )
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    nodes = (
        df.filter(is_valid)
        .groupBy("digest")
        .agg(
            F.first(vector).alias("vector"),
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
        )
    )
    with releasing_shuffles(vectors.sparkSession):
        nodes, metrics = materialize_with_metrics(
            nodes.withColumn("node", F.monotonically_increasing_id()), n=F.count("*")
        )
        run_bits, n_passes = config.layout(metrics["n"])
        keyed = materialize(_with_keys_and_groups(nodes, config, run_bits, n_passes))
        links = _find_window_links(keyed, config, run_bits, n_passes).union(
            _find_long_run_links(keyed, config)
        )
        labelled = assign_components(
            df.drop("vector"), nodes, links.union(_find_ball_links(keyed))
        )
    is_canonical = F.col("id").eqNullSafe(F.col("component_id"))
    return labelled.select(
        F.col("id").alias("vec_id"),
        "n_links",
        "component_id",
        is_canonical.alias("kept"),
    )


def _with_keys_and_groups(
    nodes: DataFrame, config: SortedNeighbourhoodConfig, run_bits: int, n_passes: int
) -> DataFrame:
    """Add each node's per-pass LSH ``keys``, the ``long_runs`` it belongs to by pass, and its ``ball``."""

    @F.arrow_udf("array<bigint>")
    def compute_lsh_keys(vectors: pa.Array) -> pa.Array:
        matrix, _ = _to_matrix_and_norms(vectors)
        keys = np.empty((len(matrix), n_passes), np.int64)
        for pass_index in range(n_passes):
            planes = np.random.default_rng([config.seed, pass_index]).standard_normal(
                (matrix.shape[1], _KEY_BITS)
            )
            keys[:, pass_index] = (
                np.packbits(matrix @ planes > 0, axis=1).view(">u8")[:, 0] >> 1
            )
        return list_array(keys.ravel(), np.arange(len(matrix) + 1) * n_passes)

    @F.arrow_udf("boolean")
    def is_within_half_angle(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        (matrix, norms), (centre_matrix, centre_norms) = _to_matrix_and_norms(
            vectors
        ), _to_matrix_and_norms(centres)
        min_centre_cosine = math.cos(math.acos(config.min_cosine) / 2) + 1e-9
        return pa.array(
            (matrix * centre_matrix).sum(axis=1)
            >= min_centre_cosine * norms * centre_norms
        )

    keys = materialize(
        nodes.select(
            "node",
            F.size("vector").alias("length"),
            compute_lsh_keys("vector").alias("keys"),
        )
    )
    pass_keys = keys.select("node", "length", F.posexplode("keys").alias("pass", "key"))
    runs = pass_keys.select("node", "pass", _prefix_bucket(run_bits).alias("run"))
    run_sizes = runs.groupBy("run").agg(
        F.count("*").alias("n_vectors"), F.min("node").alias("first")
    )
    # Materialize first, since AQE splits a skewed key only in a join of two plain shuffles.
    long_runs = materialize(run_sizes.filter(F.col("n_vectors") > config.window))
    run_list = F.sort_array(F.collect_list(F.struct("pass", "run"))).alias("long_runs")
    members = materialize(
        runs.join(long_runs, "run")
        .groupBy("node")
        .agg(run_list, F.min("first").alias("centre"))
    )
    centres = nodes.select("node", "vector").toDF("centre", "central")
    joined = nodes.join(keys, "node").join(
        members.join(centres, "centre"), "node", "left"
    )
    ball = F.when(
        is_within_half_angle("vector", F.coalesce("central", "vector")), F.col("centre")
    )
    return joined.withColumns(
        {"long_runs": F.coalesce("long_runs", F.array()), "ball": ball}
    ).drop(*centres.columns)


def _prefix_bucket(n_bits: int) -> Column:
    """Hash the pass, the vector dimension and the first ``n_bits`` of the key into a bucket id."""
    return F.xxhash64("pass", "length", F.shiftright("key", _KEY_BITS - n_bits))


def _find_window_links(
    keyed: DataFrame, config: SortedNeighbourhoodConfig, run_bits: int, n_passes: int
) -> DataFrame:
    """Find links within the sliding window, excluding pairs that share a ball or, in any pass, a long run."""
    pass_index = F.col("pass")
    pass_keys = keyed.select("*", F.posexplode("keys").alias("pass", "key"))
    pass_keys = pass_keys.filter(~F.array_contains("long_runs.pass", pass_index))
    pass_keys = pass_keys.withColumn(
        "stretch", _prefix_bucket(run_bits - _STRETCH_BITS)
    )
    pair_dfs = []
    for first_pass in range(0, n_passes, config.passes_at_once):
        pass_batch = pass_keys.filter(
            pass_index.between(first_pass, first_pass + config.passes_at_once - 1)
        )
        partitioned = repartition_by_keys(
            pass_batch.select("stretch", "key", "digest", "node", "vector"), "stretch"
        )
        ordered = partitioned.sortWithinPartitions("stretch", "key", "digest").drop(
            "key", "digest"
        )
        pairs = ordered.mapInArrow(
            lambda batches: _scan_neighbours(batches, config),
            "node bigint, peer bigint",
        )
        pair_dfs.append(materialize(pairs))
    pairs = reduce(DataFrame.union, pair_dfs).distinct()
    node_attributes = keyed.select(
        "node", F.struct("copies", _append_ball(F.col("long_runs.run")).alias("marks"))
    )
    pairs = pairs.join(node_attributes.toDF("node", "own"), "node").join(
        node_attributes.toDF("peer", "other"), "peer"
    )
    links = F.stack(
        F.lit(2), "node", "peer", "other.copies", "peer", "node", "own.copies"
    )
    return pairs.filter(~F.arrays_overlap("own.marks", "other.marks")).select(
        links.alias("node", "peer", "n_links")
    )


def _scan_neighbours(
    batches: Iterator[pa.RecordBatch], config: SortedNeighbourhoodConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the linked pairs within a sliding window over one sorted partition."""
    lookback: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            chunk = batch.slice(start, _ROWS_PER_CHUNK)
            rows = pa.concat_batches([*lookback, chunk])
            key_ranges = rows["stretch"].to_numpy()
            nodes = rows["node"].to_numpy()
            left, right = np.nonzero(_adjacency_matrix(rows["vector"], config))
            mask = (right - left <= config.window) & (
                key_ranges[left] == key_ranges[right]
            )
            mask &= right >= len(rows) - len(chunk)
            if mask.any():
                endpoints = np.sort([nodes[left[mask]], nodes[right[mask]]], axis=0)
                yield pa.record_batch({"node": endpoints[0], "peer": endpoints[1]})
            lookback = [rows[-config.window :]]


def _find_long_run_links(
    keyed: DataFrame, config: SortedNeighbourhoodConfig
) -> DataFrame:
    """Find links within long runs. ``marks`` holds a vector's ball and its long runs from earlier passes."""
    members = keyed.select("*", F.posexplode("long_runs").alias("n_earlier", "own"))
    marks = _append_ball(F.slice("long_runs.run", 1, F.col("n_earlier"))).alias("marks")
    members = members.select("own.run", "node", "copies", "vector", "ball", marks)

    ball_size = F.when(F.col("ball").isNotNull(), F.col("count")).otherwise(0)
    runs = (
        members.groupBy("run", "ball")
        .count()
        .groupBy("run")
        .agg(
            F.max_by("ball", ball_size).alias("largest_ball"),
            F.ceil(F.max(ball_size) / config.tile_rows).alias("n_settled"),
            F.ceil((F.sum("count") - F.max(ball_size)) / config.tile_rows).alias(
                "n_open"
            ),
        )
    )
    tiles = in_tiles(
        members.join(materialize(runs), "run"),
        "run",
        is_settled=F.col("ball") == F.col("largest_ball"),
    )
    tiles = tiles.groupBy("run", "tile")
    return tiles.applyInArrow(
        lambda tile: build_link_table(tile, _adjacency_matrix(tile["vector"], config)),
        LINKS_SCHEMA,
    )


def _find_ball_links(keyed: DataFrame) -> DataFrame:
    members = keyed.filter(F.col("ball").isNotNull()).select("node", "ball", "copies")
    members_with_totals = with_group_aggregates(
        members, ["ball"], "node", n_rows=F.sum("copies")
    )
    return members_with_totals.select("node", "ball", F.col("n_rows") - F.col("copies"))


def _append_ball(marks: Column) -> Column:
    return F.array_compact(F.array_append(marks, F.col("ball")))


def _adjacency_matrix(
    vectors: pa.Array | pa.ChunkedArray, config: SortedNeighbourhoodConfig
) -> np.ndarray:
    matrix, norms = _to_matrix_and_norms(vectors)
    return np.triu(matrix @ matrix.T / np.outer(norms, norms) >= config.min_cosine, 1)


def _to_matrix_and_norms(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix and its row norms, with rows scaled by powers of two so squaring cannot overflow."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix, np.linalg.norm(matrix, axis=1)
