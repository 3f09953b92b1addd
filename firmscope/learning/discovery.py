"""Discover industries missing from the vocabulary among the sites categorized as Other.

Clustering sites on their words alone groups them by language, template and parking service, so the
groups are seeded with the industry labels that the model suggested. A word is a keyword for an industry
if that industry's sites use it far more often than expected by chance. Each site, labelled or not, is then
assigned to the industry whose keywords it matches. A label that the texts do not support gets no group.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmscope.functions.cells import normalized_industry
from firmscope.learning.terms import words
from firmscope.operators.groups import salted_lookup, top_rows, with_group_aggregates
from firmscope.operators.lists import get_latest_records
from firmscope.operators.sites import attach_site_text, get_latest_reachable_sites
from firmscope.record import OTHER
from firmscope.sources.scratch import materialize, materialize_with_metrics
from firmscope.sources.tables import read_table

# Reserved groups that never propose an industry: placeholder pages, and sites with too few keyword matches.
PLACEHOLDER, UNCLEAR = -1, 0
# A page is a placeholder if at least this many sites have the same text, ignoring their domain names.
MIN_PLACEHOLDER_SITES = 5
# Keyword thresholds: the minimum number and fraction of an industry's sites that contain the word, and
# the minimum likelihood ratio of the word being industry-specific versus occurring by chance.
TELLING_SITES = 4
TELLING_SHARE = 0.3
TELLING_LIKELIHOOD_RATIO = 30
MIN_KEYWORD_MATCHES = 2
N_TOP_KEYWORDS = 8
# A group proposes its industry only if at least this fraction of its sites have that label.
PROPOSAL_SHARE = 0.3


def extract_group_keywords(sites: DataFrame, n_sites: int) -> DataFrame:
    """Extract keywords from partially grouped sites, as ``word``, ``weight`` and ``group_no``.

    A word that qualifies for several groups is assigned to the one with the most sites containing it.
    This merges variants such as ``bakery`` and ``bakery services`` into one group.
    """
    group_sizes = sites.groupBy("group_no").agg(F.count("*").alias("n_members"))
    usage = sites.select("group_no", F.explode("words").alias("word")).groupBy(
        "group_no", "word"
    )
    usage = usage.agg(F.count("*").alias("n_own")).withColumn(
        "n_all", F.sum("n_own").over(Window.partitionBy("word"))
    )

    observed = F.col("n_own")
    expected = F.col("n_all") * (F.col("n_members") / max(n_sites, 1))
    weight = F.log(observed / expected)
    is_significant = observed * weight - (observed - expected) >= math.log(
        TELLING_LIKELIHOOD_RATIO
    )
    min_count = F.greatest(
        F.lit(TELLING_SITES), TELLING_SHARE * F.col("n_members"), 2 * expected
    )
    keywords = usage.join(group_sizes, "group_no").filter(
        (observed >= min_count) & is_significant
    )
    best_group = F.min_by(
        F.struct("group_no", weight.alias("weight"), observed),
        F.struct(-observed, "group_no"),
    )
    return (
        keywords.groupBy("word")
        .agg(best_group.alias("claim"))
        .select("word", "claim.*")
    )


def group_sites(sites: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return ``domain`` and the best-scoring ``group_no`` for sites that match enough of a group's keywords."""
    site_words = salted_lookup(
        sites.select("domain", F.explode("words").alias("word")),
        keywords,
        "word",
        "domain",
    )
    scores = site_words.filter(F.col("group_no").isNotNull()).groupBy(
        "domain", "group_no"
    )
    scores = scores.agg(
        F.round(F.sum("weight"), 9).alias("weight"), F.count("*").alias("n_words")
    )
    best_group = F.min_by("group_no", F.struct(-F.col("weight"), "group_no")).alias(
        "group_no"
    )
    return (
        scores.filter(F.col("n_words") >= MIN_KEYWORD_MATCHES)
        .groupBy("domain")
        .agg(best_group)
    )


def describe_groups(grouped_sites: DataFrame, keywords: DataFrame) -> DataFrame:
    """Summarize each group with its kind, size, proposed industry (if any) and top keywords."""
    group_no = F.col("group_no")
    matches_seed = F.col("seed_no") == F.col("group_no")
    kind = (
        F.when(group_no == PLACEHOLDER, "placeholder")
        .when(group_no == UNCLEAR, "unclear")
        .otherwise("industry")
    )
    share = F.count_if(matches_seed) / F.count("*")
    groups = grouped_sites.groupBy(group_no).agg(
        kind.alias("kind"),
        F.count("*").alias("n_domains"),
        F.when(
            share >= PROPOSAL_SHARE, F.min(F.when(matches_seed, F.col("industry")))
        ).alias("proposed_industry"),
        F.when(group_no > 0, share).alias("proposal_share"),
        F.coalesce(F.min(F.when(matches_seed, F.col("domain"))), F.min("domain")).alias(
            "example_domain"
        ),
    )
    rank = F.row_number().over(
        Window.partitionBy(group_no).orderBy(F.desc("n_own"), "word")
    )
    top_keywords = keywords.withColumn("place", rank).filter(
        F.col("place") <= N_TOP_KEYWORDS
    )
    keyword_list = F.sort_array(F.collect_list(F.struct("place", "word")))[
        "word"
    ].alias("top_words")
    return groups.join(
        top_keywords.groupBy(group_no).agg(keyword_list), "group_no", "left"
    )


def discover_other_industries(
    spark: SparkSession, data_dir: str, n_groups: int = 100
) -> DataFrame:
    """Cluster the sites of domains whose latest record has category Other, and summarize each group.

    The ``n_groups`` most frequent industry labels seed the groups. Every site is in exactly one group.
    """
    records = get_latest_records(
        read_table(spark, data_dir, "domain_list"),
        "category",
        "other_industry_category",
    )
    other_domains = records.filter(F.col("category") == OTHER).select(
        "domain", normalized_industry().alias("industry")
    )
    fetch_log = read_table(spark, data_dir, "fetch_log")
    texts = attach_site_text(
        get_latest_reachable_sites(fetch_log).join(other_domains, "domain"), fetch_log
    )
    page_hash = F.xxhash64(F.replace("site_text", "domain")).alias("page")
    sites = materialize(
        texts.select(
            "domain", "industry", F.array_distinct(words()).alias("words"), page_hash
        )
    )
    is_original = F.count_if(F.size("words") > 0) < MIN_PLACEHOLDER_SITES
    sites, metrics = materialize_with_metrics(
        with_group_aggregates(sites, ["page"], "domain", is_own=is_original),
        n_own=F.count_if("is_own"),
    )

    industry_counts = (
        sites.filter(F.col("is_own") & F.col("industry").isNotNull())
        .groupBy("industry")
        .count()
    )
    seeds = top_rows(
        industry_counts, [F.desc("count"), F.col("industry")], n_groups
    ).select("industry", "place")
    sites = sites.join(
        F.broadcast(seeds.toDF("industry", "seed_no")), "industry", "left"
    )
    original_sites = sites.filter("is_own")
    seed_keywords = materialize(
        extract_group_keywords(
            original_sites.withColumn("group_no", F.col("seed_no")), metrics["n_own"]
        )
    )
    grouped_sites = materialize(
        sites.join(group_sites(original_sites, seed_keywords), "domain", "left")
    )
    group_no = F.coalesce(
        "group_no", F.when(F.col("is_own"), UNCLEAR).otherwise(PLACEHOLDER)
    )
    keywords = extract_group_keywords(grouped_sites.filter("is_own"), metrics["n_own"])
    return describe_groups(grouped_sites.withColumn("group_no", group_no), keywords)
