"""Exact deduplication against a history of distinct digests, indexed by minimal perfect hashing.

The history is sharded by digest. Within a shard, a minimal perfect hash of about three bits per
text (Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets", 2017) maps
each digest to a slot holding the full digest, the number of copies and the locator of the row to
keep. Unknown digests can also map to a slot, so every lookup compares the full digest.

Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. Among
duplicates, the row with the most code points is kept, with ties broken by smallest id, nulls last.
Exactly one of several identical rows is kept. Texts of any length are hashed during the scan.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.llm.arrays import binary_array, flatten_bytes, mix_hashes
from firmscope.llm.frames import (
    select_one_row_per_key,
    releasing_shuffles,
    row_key,
    text_or_empty,
)
from firmscope.sources.scratch import materialize, materialize_with_metrics

# Approximate upper bound on the texts per shard and on the rows a task looks up at once.
SHARD_TEXTS = 100_000

# Locator fields in sort order. The row with the lowest locator is kept.
_LOCATOR = ("negated_length", "lacks_id", "id", "serial")
_SLOT_DTYPE = np.dtype(
    [("digest", "<u8", 4), ("copies", "<i8"), *((name, "<i8") for name in _LOCATOR)]
)
_GROUPS_SCHEMA = "digest binary, copies bigint, " + ", ".join(
    f"{name} bigint" for name in _LOCATOR
)
_SHARDS_SCHEMA = "shard bigint, n_texts bigint, levels array<binary>, slots binary"


class PerfectHash:
    """Minimal perfect hash over multi-level bitmaps. Each digest sets a unique bit, whose rank is its slot."""

    def __init__(self, levels: list[bytes]):
        self.levels = levels

    @classmethod
    def build(cls, digests: np.ndarray) -> "PerfectHash":
        """Build the hash from distinct digests. Digests that collide at one level move to the next."""
        levels = []
        while len(digests):
            n_bits = 64 * math.ceil(len(digests) / 32)
            bits = cls._bits(digests, len(levels), n_bits)
            is_unique = np.bincount(bits, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").tobytes())
            digests = digests[~is_unique[bits]]
        return cls(levels)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot index. Unknown digests map to an arbitrary slot or -1."""
        slots = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        rank_offset = 0
        for level_index, level in enumerate(self.levels):
            is_set = np.unpackbits(
                np.frombuffer(level, np.uint8), bitorder="little"
            ).view(bool)
            ranks = rank_offset + np.cumsum(is_set)
            bits = self._bits(digests[pending], level_index, len(is_set))
            is_hit = is_set[bits]
            slots[pending[is_hit]] = ranks[bits[is_hit]] - 1
            pending, rank_offset = pending[~is_hit], ranks[-1]
        return slots

    @staticmethod
    def _bits(digests: np.ndarray, level: int, n_bits: int) -> np.ndarray:
        hashes = np.full(len(digests), level, np.uint64)
        for word in digests.T:
            hashes = mix_hashes(hashes + word)
        return (mix_hashes(hashes) % np.uint64(n_bits)).astype(np.int64)


def fingerprint(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Compute and materialize each row's ``doc_id``, ``row_key``, SHA-256 ``digest`` and ``locator``."""
    text = text_or_empty(text_column)
    doc_id = F.col(id_column).cast("bigint")
    normalized_text = text
    for space in " \t\n\v\f\r":
        normalized_text = F.replace(normalized_text, F.lit(space), F.lit(""))
    sort_keys = (
        -F.length(text),
        doc_id.isNull(),
        F.coalesce(doc_id, F.lit(0)),
        F.monotonically_increasing_id(),
    )
    locator = F.struct(
        *[value.cast("bigint").alias(name) for name, value in zip(_LOCATOR, sort_keys)]
    )
    fingerprints = docs.select(
        doc_id,
        row_key(id_column, text_column),
        F.unhex(F.sha2(normalized_text, 256)),
        locator,
    )
    return materialize(fingerprints.toDF("doc_id", "row_key", "digest", "locator"))


@dataclass(frozen=True)
class History:
    """Index of the distinct texts seen so far, stored as one row per non-empty shard."""

    shards: DataFrame
    n_shards: int
    n_texts: int

    @classmethod
    def empty(cls, spark: SparkSession) -> "History":
        """Create an empty history."""
        empty_shards = spark.createDataFrame([], _SHARDS_SCHEMA).limit(0)
        return cls(empty_shards, int(spark.conf.get("spark.sql.shuffle.partitions")), 0)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "History":
        """Load a history written by ``save``."""
        return cls(
            spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards"),
            *spark.read.parquet(f"{path}/sizes").first(),
        )

    def save(self, path: str) -> None:
        """Write the history to a new directory so that later runs can deduplicate against it."""
        self.shards.write.parquet(f"{path}/shards")
        sizes = F.lit(self.n_shards).alias("n_shards"), F.lit(self.n_texts).alias(
            "n_texts"
        )
        self.shards.sparkSession.range(1).select(*sizes).write.parquet(f"{path}/sizes")

    def absorb(self, fingerprints: DataFrame) -> "History":
        """Upsert the fingerprints by digest and return the result as a new history.

        Duplicates are aggregated before the shuffle. The shard count doubles when shards would grow too large.
        """
        groups = fingerprints.groupBy("digest").agg(
            F.count("*").alias("copies"), F.min("locator").alias("winner")
        )
        groups, metrics = materialize_with_metrics(
            groups.select("digest", "copies", "winner.*"), n=F.count("*")
        )
        n_shards, shards = self.n_shards, self.shards
        while n_shards * SHARD_TEXTS < self.n_texts + metrics["n"]:
            n_shards *= 2
        shard = _shard_id(n_shards)
        if n_shards != self.n_shards:
            existing = shards.mapInArrow(_unpack_shards, _GROUPS_SCHEMA).withColumn(
                "shard", shard
            )
            shards = existing.groupBy("shard").applyInArrow(
                lambda key, rows: _pack_shard(key, _as_slots(rows)), _SHARDS_SCHEMA
            )
        cogrouped = (
            groups.withColumn("shard", shard)
            .groupBy("shard")
            .cogroup(shards.groupBy("shard"))
        )
        shards, metrics = materialize_with_metrics(
            cogrouped.applyInArrow(_upsert_shard, _SHARDS_SCHEMA), n=F.sum("n_texts")
        )
        return History(shards, n_shards, metrics["n"] or 0)

    def look_up(self, fingerprints: DataFrame) -> DataFrame:
        """Add ``copies`` and ``winner`` from the history to each fingerprint, or nulls for unseen texts.

        Shards skewed by a hot key are salted so that their lookups are split into several groups.
        """
        sharded = fingerprints.withColumn("shard", _shard_id(self.n_shards))
        shard_sizes, metrics = materialize_with_metrics(
            sharded.groupBy("shard").count(), n=F.sum("count")
        )
        rows_per_piece = min(2 * (metrics["n"] or 0) // self.n_shards + 1, SHARD_TEXTS)
        n_pieces = F.col("n_pieces")
        shard_sizes = shard_sizes.select(
            "shard", F.ceil(F.col("count") / rows_per_piece).alias("n_pieces")
        )
        rows = sharded.join(shard_sizes, "shard").withColumn(
            "piece", F.pmod(F.xxhash64("locator"), n_pieces)
        )
        shards = self.shards.join(shard_sizes, "shard").withColumn(
            "piece", F.explode(F.sequence(F.lit(0), n_pieces - 1))
        )
        rows, shards = (
            df.drop("n_pieces").groupBy("shard", "piece") for df in (rows, shards)
        )
        output_template = fingerprints.select(
            "*",
            F.lit(None).cast("bigint").alias("copies"),
            F.col("locator").alias("winner"),
        )
        return rows.cogroup(shards).applyInArrow(
            _look_up_winners, output_template.schema
        )


def find_exact_duplicates(
    docs: DataFrame,
    n_batches: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``row_key`` for every row.

    Rows are added to a history in ``n_batches`` batches, which bounds the size of each shuffle
    without affecting the result. Empty input returns an empty result.
    """
    with releasing_shuffles(docs.sparkSession):
        fingerprints = fingerprint(docs, id_column, text_column)
        history = History.empty(docs.sparkSession)
        for batch in range(n_batches):
            history = history.absorb(
                fingerprints.filter(
                    F.pmod(F.xxhash64("locator"), F.lit(n_batches)) == batch
                )
            )
        matches = history.look_up(fingerprints)
    return matches.select(
        "doc_id",
        F.when(F.col("winner.lacks_id") == 0, F.col("winner.id")).alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("winner") == F.col("locator")).alias("kept"),
        "digest",
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep the top-ranked row for each distinct text, preserving the input columns."""
    winners = find_exact_duplicates(
        docs, id_column=id_column, text_column=text_column
    ).filter("kept")
    return select_one_row_per_key(docs, winners, id_column, text_column)


def drop_seen(
    docs: DataFrame,
    history: History,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, History]:
    """Return the deduplicated rows whose text is not in the history, along with the updated history."""
    with releasing_shuffles(docs.sparkSession):
        fingerprints = fingerprint(docs, id_column, text_column)
        unseen = history.look_up(fingerprints).filter(F.col("copies").isNull())
        winners = unseen.groupBy("digest").agg(
            F.min_by("row_key", "locator").alias("row_key")
        )
        return select_one_row_per_key(
            docs, winners, id_column, text_column
        ), history.absorb(fingerprints)


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards))


def _digests(rows: pa.Table) -> np.ndarray:
    return flatten_bytes(rows["digest"])[0].view("<u8").reshape(-1, 4)


def _as_slots(groups: pa.Table) -> np.ndarray:
    slots = np.empty(len(groups), _SLOT_DTYPE)
    slots["digest"] = _digests(groups)
    for name in ("copies", *_LOCATOR):
        slots[name] = groups[name].to_numpy()
    return slots


def _pack_shard(key: tuple, slots: np.ndarray) -> pa.Table:
    perfect_hash = PerfectHash.build(slots["digest"])
    ordered_slots = np.empty_like(slots)
    ordered_slots[perfect_hash.slots(slots["digest"])] = slots
    return pa.Table.from_pylist(
        [
            {
                "shard": key[0].as_py(),
                "n_texts": len(slots),
                "levels": perfect_hash.levels,
                "slots": ordered_slots.tobytes(),
            }
        ]
    )


def _unpack_shards(batches):
    for batch in batches:
        for packed in batch["slots"]:
            slots = np.frombuffer(packed.as_py(), _SLOT_DTYPE)
            digests = binary_array(
                slots["digest"].ravel().view(np.uint8), np.arange(len(slots) + 1) * 32
            )
            yield pa.record_batch(
                {"digest": digests}
                | {name: slots[name] for name in ("copies", *_LOCATOR)}
            )


def _probe(shard: pa.Table, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard's slots (empty if it is missing) and each digest's slot index (-1 if not found)."""
    shard_row = shard.to_pylist()[0] if len(shard) else {"levels": [], "slots": b""}
    slots = np.frombuffer(shard_row["slots"], _SLOT_DTYPE)
    indices = PerfectHash(shard_row["levels"]).slots(digests)
    candidates = np.flatnonzero(indices >= 0)
    indices[
        candidates[
            (slots["digest"][indices[candidates]] != digests[candidates]).any(axis=1)
        ]
    ] = -1
    return slots, indices


def _upsert_shard(key: tuple, groups: pa.Table, shard: pa.Table) -> pa.Table:
    incoming = _as_slots(groups)
    slots, indices = _probe(shard, incoming["digest"])
    updates = incoming[indices >= 0]
    update_indices = indices[indices >= 0]
    existing = slots[update_indices]
    should_replace = np.zeros(len(updates), bool)
    for name in reversed(_LOCATOR):
        should_replace = np.where(
            updates[name] == existing[name],
            should_replace,
            updates[name] < existing[name],
        )
    slots = np.concatenate([slots, incoming[indices < 0]])
    slots[update_indices[should_replace]] = updates[should_replace]
    slots["copies"][update_indices] = existing["copies"] + updates["copies"]
    return _pack_shard(key, slots)


def _look_up_winners(rows: pa.Table, shard: pa.Table) -> pa.Table:
    slots, indices = _probe(shard, _digests(rows))
    indices = pa.array(indices, mask=indices < 0)
    winners = pa.StructArray.from_arrays(
        [pa.array(slots[name]) for name in _LOCATOR], _LOCATOR
    )
    result = rows.drop_columns(["shard", "piece"]).append_column(
        "copies", pa.array(slots["copies"]).take(indices)
    )
    return result.append_column("winner", winners.take(indices))
