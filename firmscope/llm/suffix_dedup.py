"""Exact substring deduplication using a log-structured index of suffix arrays.

Sparse suffix arrays are built for each new batch of documents and merge-scanned against the existing
levels to find suffixes with a common prefix. Equal-sized levels are then merged, like carries in a
binary counter: n batches occupy at most log n + 1 levels, and each suffix is rewritten log n times.
Candidate matches are verified byte by byte, so the result is exact and independent of how the input
is batched. See ``suffix_scans`` for which suffixes are indexed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.llm.frames import limit_arrow_batches, releasing_shuffles
from firmscope.llm.suffix_scans import (
    BLOCKS_SCHEMA,
    DEDUPED_TEXTS_SCHEMA,
    PREFIX_BYTES,
    SLOT_BITS,
    SUFFIXES_SCHEMA,
    MATCHES_SCHEMA,
    compare_contexts,
    cut_block,
    frequent_slots,
    merge_scan,
    pack_blocks,
    read_contexts,
    build_suffix_arrays,
)
from firmscope.operators.groups import repartition_by_keys, with_group_aggregates
from firmscope.sources.scratch import (
    materialize,
    materialize_with_metrics,
    save,
    scratch_path,
    scratch_scope,
)
from firmscope.sources.store import BatchStore

_BLOCK_BYTES = 5 << 20
# Rows can be several megabytes, so check the size after every row to keep row groups small enough to read.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}
# Approximate number and size of the excerpts sampled to find frequent prefixes. Only affects load balancing.
_EXCERPTS, _EXCERPT_BYTES = 2_000, 1_000


class SuffixIndex:
    """A persistent, incremental suffix index. Each batch is added atomically.

    Texts are treated as UTF-8 bytes, nulls as empty, and matches never cross document boundaries.
    Rows are identified by position, so ids may be null or duplicated; the entire text of a duplicate
    row counts as repeated. Documents are never truncated, and empty batches are allowed.
    """

    def __init__(self, spark: SparkSession, path: str, min_length: int = 200):
        if min_length < PREFIX_BYTES:
            raise ValueError(f"passages must have at least {PREFIX_BYTES} bytes")
        limit_arrow_batches(spark)
        self.spark, self.min_length = spark, min_length
        self.store = BatchStore(spark, path)
        if self.store.has(0) and self._layout().min_length != min_length:
            raise ValueError(f"{path} was made for another passage length")

    def levels(self) -> list[int]:
        """Return the batch id of each current level, smallest level first: one per set bit of the batch count."""
        n_batches = len(self.store.numbers())
        return [
            (n_batches >> bit << bit) - 1
            for bit in range(n_batches.bit_length())
            if n_batches >> bit & 1
        ]

    def add(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> None:
        """Index a new batch and record candidate matches within it and against earlier batches."""
        texts = docs.select(
            F.col(id_column).cast("bigint"), F.col(text_column).cast("binary")
        ).toDF("doc_id", "text")
        batch_id = len(self.store.numbers())
        levels = self.levels()
        n_merge_levels = ((batch_id + 1) & ~batch_id).bit_length() - 1
        with releasing_shuffles(self.spark), scratch_scope(
            self.spark
        ), self.store.new_batch(batch_id) as batch_dir:
            slots = (
                self._layout().frequent
                if batch_id
                else self._write_layout(texts, f"{batch_dir}/table=layout")
            )
            blocks = _write_blocks(texts, batch_id, f"{batch_dir}/table=blocks")
            suffixes = _with_flags(
                self._suffix_arrays(blocks, slots), is_new=True, merges=True
            )
            for merges, batch_ids in (
                (True, levels[:n_merge_levels]),
                (False, levels[n_merge_levels:]),
            ):
                suffixes = suffixes.union(
                    _with_flags(
                        self._scanned("merges", batch_ids), is_new=False, merges=merges
                    )
                )
            merged = suffixes.repartitionByRange(
                "head", "block", "start"
            ).sortWithinPartitions("head")
            scanned = merged.mapInArrow(
                merge_scan,
                f"{SUFFIXES_SCHEMA}, is_new boolean, merges boolean, matched boolean",
            )
            output = scanned.filter(F.col("merges") | F.col("matched")).drop("is_new")
            output.write.parquet(f"{batch_dir}/table=suffixes", compression="zstd")

    def without_repeats(self, group_rows: int = 20_000) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, the duplicate ``spans`` and the ``kept`` bytes for every indexed row.

        A byte is removed if it falls in a ``min_length``-byte window that also occurs elsewhere, in
        the same document or another. All occurrences are removed, including the first. Spans are
        maximal and may split a multi-byte character. Up to about ``group_rows`` matches per prefix
        are compared in memory; larger groups fall back to a distributed window-by-window comparison.
        """
        blocks = self.store.read("blocks", f"{BLOCKS_SCHEMA}, block bigint").groupBy(
            "block"
        )
        min_length = self.min_length
        path = scratch_path(self.spark, "stretches")
        is_unresolved = F.col("context").isNotNull()
        with releasing_shuffles(self.spark), scratch_scope(self.spark):
            candidates = self._scanned("matched", None).drop("head").groupBy("block")
            contexts = candidates.cogroup(blocks).applyInArrow(
                read_contexts, MATCHES_SCHEMA
            )
            prefix = F.substring("context", F.col("lead") + 1, PREFIX_BYTES)
            # Pass resolved spans through the shuffle, partitioned by start offset, so blocks are read only once.
            partitioned = contexts.repartition(
                prefix, F.when(~is_unresolved, F.col("start"))
            )
            ordered = partitioned.withColumn("head", prefix).sortWithinPartitions(
                "head"
            )
            compared = ordered.mapInArrow(
                lambda batches: compare_contexts(batches, min_length, group_rows),
                MATCHES_SCHEMA,
            )
            compared, metrics = materialize_with_metrics(
                compared, n_open=F.count_if(is_unresolved)
            )
            spans = compared.filter(~is_unresolved).select("block", "start", "stop")
            if metrics["n_open"]:
                spans = spans.union(
                    _find_repeated_windows(compared.filter(is_unresolved), min_length)
                )
            spans = save(spans, path)
        return (
            spans.groupBy("block")
            .cogroup(blocks)
            .applyInArrow(cut_block, DEDUPED_TEXTS_SCHEMA)
        )

    def _layout(self):
        return self.store.read(
            "layout", "min_length bigint, frequent binary", [0]
        ).first()

    def _write_layout(self, texts: DataFrame, path: str) -> bytes:
        """Persist the prefix ordering for all batches, ranking prefixes that are frequent in the first batch last."""
        n_excerpts = F.greatest(F.ceil(F.length("text") / _EXCERPT_BYTES), F.lit(1))
        start = (F.pmod(F.xxhash64("doc_id"), n_excerpts) * _EXCERPT_BYTES).cast("int")
        sampled_texts = texts.sample(_EXCERPTS / max(texts.count(), _EXCERPTS), seed=0)
        excerpts = sampled_texts.select(
            F.substring("text", start + 1, _EXCERPT_BYTES)
        ).dropna()
        sample = b"".join(excerpt for (excerpt,) in excerpts.collect())
        slots = frequent_slots(sample).astype("<i4").tobytes()
        self.spark.createDataFrame(
            pa.table({"min_length": [self.min_length], "frequent": [slots]})
        ).write.parquet(path)
        return slots

    def _suffix_arrays(self, blocks: DataFrame, slots: bytes) -> DataFrame:
        is_frequent = np.zeros(1 << SLOT_BITS, bool)
        is_frequent[np.frombuffer(slots, "<i4")] = True
        mask_bc = self.spark.sparkContext.broadcast(is_frequent)
        min_length = self.min_length
        return materialize(
            blocks.mapInArrow(
                lambda batches: build_suffix_arrays(batches, min_length, mask_bc.value),
                SUFFIXES_SCHEMA,
            )
        )

    def _scanned(self, flag: str, batch_ids: list[int] | None) -> DataFrame:
        """Read these batches' merge-scan output, filtered on ``merges`` (a level) or ``matched`` (candidates)."""
        return (
            self.store.read("suffixes", f"{SUFFIXES_SCHEMA}, {flag} boolean", batch_ids)
            .filter(flag)
            .drop(flag)
        )


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = 200,
    n_batches: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Index ``docs`` in ``n_batches`` batches and return the result of ``SuffixIndex.without_repeats``."""
    index = SuffixIndex(
        docs.sparkSession, scratch_path(docs.sparkSession, "suffixes"), min_length
    )
    bucket = F.pmod(F.xxhash64(id_column), F.lit(n_batches))
    for batch_id in range(n_batches):
        index.add(docs.filter(bucket == batch_id), id_column, text_column)
    return index.without_repeats()


def _write_blocks(texts: DataFrame, batch_id: int, path: str) -> DataFrame:
    # A block id packs the batch id, the partition id (22 bits) and the row index within the partition (20 bits).
    row_index = F.monotonically_increasing_id().bitwiseAND(2**20 - 1)
    block_id = (
        F.lit(batch_id << 42)
        + F.shiftleft(F.spark_partition_id().cast("bigint"), 20)
        + row_index
    )
    blocks = texts.mapInArrow(
        lambda batches: pack_blocks(batches, _BLOCK_BYTES), BLOCKS_SCHEMA
    ).withColumn("block", block_id)
    blocks.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(path, compression="none")
    return texts.sparkSession.read.schema(blocks.schema).parquet(path)


def _with_flags(suffixes: DataFrame, **flags: bool) -> DataFrame:
    return suffixes.withColumns({name: F.lit(value) for name, value in flags.items()})


def _find_repeated_windows(contexts: DataFrame, min_length: int) -> DataFrame:
    """Find exact duplicates for skewed prefixes by counting every window, pre-aggregating before the shuffle."""
    shift = F.explode(F.sequence(F.lit(0), F.length("context") - min_length)).alias(
        "shift"
    )
    windows = (
        repartition_by_keys(contexts.distinct(), "block", "start", "context")
        .select("*", shift)
        .select(
            "block",
            (F.col("start") + F.col("shift")).alias("start"),
            F.substring("context", F.col("shift") + 1, min_length).alias("bytes"),
        )
    )
    window_counts = with_group_aggregates(
        windows, ["bytes"], "start", copies=F.count("*")
    )
    duplicates = window_counts.filter(
        (F.col("copies") > 1) & F.col("block").isNotNull()
    )
    return duplicates.select(
        "block", "start", (F.col("start") + min_length).alias("stop")
    )
