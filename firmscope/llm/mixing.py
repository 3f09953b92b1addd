"""Mix sources to target weights by hash-based sampling, using only DataFrame functions.

Each document is assigned a sampling hash (``draw``). A source is repeated for as many full epochs as
fit in its target, and the remainder is sampled from documents whose hash is below a threshold. The
threshold is found from histograms of word counts by hash bucket. Only the boundary bucket is refined,
so documents are never sorted. All budgets use the same hashes, so a smaller mix is a subset of a
larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmscope.llm.frames import text_or_empty, unused_name
from firmscope.operators.ordered import add_row_index
from firmscope.sources.scratch import materialize, materialize_with_metrics

_DRAW_BITS, _BUCKET_BITS = 60, 12
# Per-source tables are broadcast up to this measured size; larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 32 << 20


def count_words(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights`` in code point order, nulls last."""
    names = sources.select("source", F.col("source").isNull().alias("is_null"))
    indexed = add_row_index(names, ["is_null", "source"], "place")
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("place") % len(weights)).cast("int"),
    )
    return indexed.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class MixPlan:
    """A materialized sampling plan with one row per source and budget, and its measured size."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def store(cls, rows: DataFrame, **metrics: Column) -> tuple["MixPlan", dict]:
        row_bytes = F.coalesce(F.octet_length("source"), F.lit(0)) + 16 * len(
            rows.columns
        )
        materialized, metric_values = materialize_with_metrics(
            rows, n_bytes=F.sum(row_bytes), **metrics
        )
        return cls(materialized, metric_values["n_bytes"] or 0), metric_values

    def attach(
        self, docs: DataFrame, source: Column, plan_column: str, condition: Column
    ) -> DataFrame:
        """Join documents on source to the plan rows matching ``condition``, added as the struct ``plan_column``."""
        plan_df = self.rows.filter(condition).select(F.struct("*").alias(plan_column))
        if self.n_bytes <= MAX_BROADCAST_BYTES:
            plan_df = F.broadcast(plan_df)
        # In a plain shuffle join, adaptive query execution splits a skewed source.
        return docs.join(plan_df, source.eqNullSafe(F.col(plan_column)["source"]))


class Mixer:
    """Computes corpus word counts once and reuses them to plan and apply mixes.

    Null text counts as zero words, and null is treated as a regular source. Rows with the same id and
    text have the same hash, so they are sampled together. Documents are never truncated, so a source
    deviates from its target by at most half the size of the boundary document. Sources with no words
    or no weight are excluded, and an empty corpus produces empty results.

    Attributes:
        sizes: ``doc_id``, ``source``, ``size`` (word count) and ``draw`` (sampling hash) for each row.
        sources: ``source`` and ``source_size``.
    """

    def __init__(
        self,
        docs: DataFrame,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        self._docs = docs
        self._source = F.col(source_column).cast("string")
        self._draw = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), id_column, text_column), 64 - _DRAW_BITS
        )
        word_count = count_words(text_or_empty(text_column))
        doc_sizes = docs.select(id_column, self._source, word_count, self._draw)
        self.sizes = materialize(doc_sizes.toDF("doc_id", "source", "size", "draw"))
        self.sources, metrics = materialize_with_metrics(
            self.sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            total=F.sum("source_size"),
        )
        self._total = metrics["total"] or 0

    def plan(
        self, weights: DataFrame, budgets: Sequence[float] = (1.0,), max_epochs: int = 3
    ) -> MixPlan:
        """Compute the word ``target``, full ``epochs`` and hash ``threshold`` for each source and budget.

        Args:
            weights: ``source`` and ``weight``. Multiple weights for the same source are summed.
            budgets: Mix sizes as fractions of the corpus word count.
            max_epochs: Caps each target at this multiple of its source's size. The excess is
                redistributed to the other sources in proportion to their weights.
        """
        combined = self.sources.unionByName(
            weights.select("source", "weight"), allowMissingColumns=True
        )
        weighted = combined.groupBy("source").agg(
            F.sum("source_size").alias("source_size"),
            F.greatest(F.sum("weight").cast("double"), F.lit(0.0)).alias("weight"),
        )
        weighted = materialize(weighted.filter(F.col("source_size").isNotNull()))
        targets = [
            _allocate_word_budget(
                weighted, budget * self._total, max_epochs
            ).withColumn("budget", F.lit(float(budget)))
            for budget in dict.fromkeys(budgets)
        ]
        return _find_thresholds(self.sizes, reduce(DataFrame.unionByName, targets))

    def report(self, plan: MixPlan) -> DataFrame:
        """Return ``doc_id``, ``size``, source statistics and sampled ``copies`` for each row and budget."""
        joined = plan.attach(self.sizes, F.col("source"), "plan", F.lit(True))
        copies = _copy_count(F.col("plan"), F.col("draw")).alias("copies")
        return joined.select(
            "doc_id",
            "source",
            "size",
            "plan.source_size",
            "plan.budget",
            "plan.target",
            copies,
        )

    def apply(self, plan: MixPlan, budget: float = 1.0) -> DataFrame:
        """Return the mix for one planned budget, with one row per sampled copy and the input schema."""
        plan_column = unused_name()
        copy_column = unused_name()
        joined = plan.attach(
            self._docs, self._source, plan_column, F.col("budget") == budget
        )
        copies = _copy_count(F.col(plan_column), self._draw).cast("int")
        return joined.withColumn(
            copy_column, F.explode(F.array_repeat(F.lit(0), copies))
        ).drop(plan_column, copy_column)


def _copy_count(plan: Column, sample_hash: Column) -> Column:
    return plan["epochs"] + (sample_hash < plan["threshold"]).cast("int")


def _allocate_word_budget(
    sources: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: raise the words per unit weight until uncapped sources cover the remainder."""
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        new_words_per_weight = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if new_words_per_weight <= words_per_weight:
            target = F.least(weight * words_per_weight, cap.cast("double"))
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = new_words_per_weight


def _find_thresholds(sizes: DataFrame, targets: DataFrame) -> MixPlan:
    """Find the hash threshold for each target by iterative histogram refinement.

    While a row is unresolved, its threshold is the start of the bucket that must supply ``missing`` words.
    """
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remaining = F.col("target") - epochs * F.col("source_size")
    plan_df = targets.withColumns(
        {"epochs": epochs, "threshold": F.lit(0).cast("bigint"), "missing": remaining}
    )
    is_unresolved = F.col("missing") > 0
    plan, metrics = MixPlan.store(plan_df, n_open=F.count_if(is_unresolved))
    suffix_bits = _DRAW_BITS
    while metrics["n_open"]:
        docs = plan.attach(sizes, F.col("source"), "plan", is_unresolved)
        plan_df = plan.rows.filter(~is_unresolved).unionByName(
            _refine_thresholds(docs, suffix_bits)
        )
        plan, metrics = MixPlan.store(plan_df, n_open=F.count_if(is_unresolved))
        suffix_bits -= _BUCKET_BITS
    return plan


def _refine_thresholds(docs: DataFrame, suffix_bits: int) -> DataFrame:
    """Split each plan row's boundary bucket and move its threshold to the sub-bucket that reaches the target."""
    bucket_bits = suffix_bits - _BUCKET_BITS
    boundary_docs = docs.filter(
        F.shiftright("draw", suffix_bits) == F.shiftright("plan.threshold", suffix_bits)
    )
    bucket_start = F.shiftleft(F.shiftright("draw", bucket_bits), bucket_bits).alias(
        "start"
    )
    histogram = (
        boundary_docs.filter(F.col("size") > 0)
        .groupBy("plan", bucket_start)
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    words = F.col("words")
    remaining = F.col("missing")
    words_before = (
        F.sum(words).over(Window.partitionBy("plan").orderBy("start")) - words
    )
    boundary_buckets = histogram.withColumn(
        "missing", F.col("plan.missing") - words_before
    ).filter((remaining > 0) & (remaining <= words))
    # A bucket with a single hash value cannot be split. Include it if that gets closer to the target.
    is_single_hash = F.col("lowest") == F.col("highest")
    threshold = F.when(
        is_single_hash, F.col("lowest") + (2 * remaining >= words).cast("int")
    ).otherwise(F.col("start"))
    updated_plan = F.col("plan").withField("threshold", threshold)
    updated_plan = updated_plan.withField(
        "missing", F.when(is_single_hash, 0.0).otherwise(remaining)
    )
    return boundary_buckets.select(updated_plan.alias("plan")).select("plan.*")
