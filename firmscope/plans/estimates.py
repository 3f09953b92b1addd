"""Approximate aggregations using bounded-size sketches, for planning lookups without exact counts."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.functions.cells import is_missing, null_if_missing
from firmscope.functions.times import micros_between, utc_week_start
from firmscope.operators.bloom import build_filter, probe_filter
from firmscope.operators.lists import get_finished_rows
from firmscope.sources.scratch import save, scratch_path
from firmscope.sources.tables import read_list, read_table

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Frequent-items sketches are pre-aggregated into this many groups before the final single-task merge.
MERGE_GROUPS = 64


def weekly_domain_sketches(signups: DataFrame) -> DataFrame:
    """Count signups and build a HyperLogLog sketch of their domains per country and week."""
    country = null_if_missing(F.col("country")).alias("country")
    week = utc_week_start("signed_up_at").alias("week_start")
    return (
        signups.filter(~is_missing(F.col("domain")))
        .groupBy(country, week)
        .agg(
            F.count("*").alias("signups"),
            F.hll_sketch_agg("domain", SKETCH_BITS).alias("sketch"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches from any number of loads to estimate distinct domains over a country/week cube."""
    grain = F.lit(["country_week", "country", "week", "all"])[
        F.grouping_id().cast("int")
    ]
    estimates = sketches.cube("country", "week_start").agg(
        grain.alias("grain"),
        F.sum("signups").alias("n_signups"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_domains"),
    )
    return estimates.select(
        "grain", "country", "week_start", "n_signups", "approx_domains"
    )


def approx_distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct signup domains per country and week, to budget lookups."""
    sketches = weekly_domain_sketches(read_table(spark, data_dir, "signups"))
    return roll_up_sketches(save(sketches, scratch_path(spark, "sketches")))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per API key and overall, separately for answers and errors.

    Attempts with no end time or a negative duration are excluded. A null key marks the total across
    all keys.
    """
    attempts = read_table(spark, data_dir, "reply_log").select(
        "reply_id",
        "key_name",
        F.col("error_text").isNotNull().alias("errored"),
        micros_between("started", "ended").alias("micros"),
    )
    valid_attempts = attempts.filter(F.col("micros") >= 0).distinct()
    percentiles = 50, 90, 99
    quantiles = F.percentile_approx(
        "micros", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return valid_attempts.groupingSets(
        [["key_name", "errored"], ["errored"]], "key_name", "errored"
    ).agg(
        F.count("*").alias("n_tries"),
        *[
            quantiles[index].alias(f"p{percentile}_micros")
            for index, percentile in enumerate(percentiles)
        ],
        F.max("micros").alias("max_micros"),
    )


def approx_heavy_domains(
    spark: SparkSession, data_dir: str, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find heavy hitters worth caching: domains that make up at least ``share`` of the fetch log.

    There are no false negatives, no domain below ``share - tolerance`` is returned, and the error in
    each count is at most ``tolerance / 2`` times the log's row count.
    """
    # A frequent-items sketch with m counters has an error below 4 / m of the total row count.
    n_counters = math.ceil(8 / tolerance)
    top_k = math.ceil(1 / (share - tolerance))
    domains = read_table(spark, data_dir, "fetch_log").select("domain")
    partial_sketches = domains.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))
    ).agg(
        F.expr(f"approx_top_k_accumulate(domain, {n_counters})").alias("sketch"),
        F.count("*").alias("n_rows"),
    )
    top_domains = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {top_k})"
    )
    # Group by a constant, because Spark fails to combine sketches in a global aggregate of an empty log.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        top_domains.alias("top"), F.sum("n_rows").alias("n_total")
    )
    candidates = merged.select(
        F.inline("top").alias("domain", "approx_rows"), "n_total"
    )
    return candidates.filter(
        F.col("approx_rows") >= (share - tolerance / 2) * F.col("n_total")
    )


def build_known_domain_filter(rows: DataFrame) -> DataFrame:
    """Build a Bloom filter of a list's already enriched domains. It does not store the domain names."""
    return build_filter(
        get_finished_rows(rows).filter(F.col("domain").isNotNull()), "domain"
    )


def screen_domains(rows: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Probe a Bloom filter with a list's distinct domains. A false ``maybe_known`` means definitely new."""
    domains = rows.filter(~is_missing(F.col("domain"))).groupBy("domain")
    counts = domains.agg(F.count("*").alias("n_signups"))
    return probe_filter(counts, "domain", bloom_filter, "maybe_known")


def approx_known_domain_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify definitely new signup domains using a saved Bloom filter of the enriched domains.

    ``maybe_known`` is true for every enriched domain, with a false positive rate of about 1 in 500.
    """
    bloom_filter = build_known_domain_filter(read_list(spark, data_dir, "domain_list"))
    saved_filter = save(bloom_filter, scratch_path(spark, "known-domains"))
    return screen_domains(read_list(spark, data_dir, "signups"), saved_filter)
