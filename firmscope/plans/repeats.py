"""Jobs for duplicate domains: category conflicts, consensus records and result reuse."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmscope.functions.cells import null_if_missing
from firmscope.functions.urls import normalize_domain
from firmscope.operators.groups import repartition_by_keys, with_group_aggregates
from firmscope.operators.lists import get_finished_rows
from firmscope.operators.ordered import fill_forward
from firmscope.sources.scratch import materialize
from firmscope.sources.tables import read_list, read_table

# Domains with more distinct categories than this are salted to spread their self-join across tasks.
CATEGORIES_PER_BLOCK = 64


def repeated_domain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category pairs the model assigned to the same domain, with domain counts.

    Counts per domain and category are multiplied to avoid a row-level self-join.
    ``overlap`` is the Jaccard index: domains with both categories divided by domains with either.
    """
    finished = get_finished_rows(read_list(spark, data_dir, "domain_list"))
    with_domain = finished.filter(F.col("domain").isNotNull())
    counts = materialize(with_domain.groupBy("domain", "category").count())
    conflicts = with_group_aggregates(
        counts, ["domain"], "category", n_categories=F.count("*")
    )
    conflicts = conflicts.filter(F.col("n_categories") > 1)

    def build_join_side(suffix: str, block: Column) -> DataFrame:
        category = F.col("category").alias(f"category_{suffix}")
        count = F.col("count").alias(f"rows_{suffix}")
        return repartition_by_keys(
            conflicts.select("domain", block.alias("block"), category, count),
            "domain",
            "block",
        )

    n_blocks = F.ceil(F.col("n_categories") / CATEGORIES_PER_BLOCK)
    left = build_join_side("a", F.pmod(F.xxhash64("category"), n_blocks))
    right = build_join_side("b", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    pairs = (
        left.join(right, ["domain", "block"])
        .filter(F.col("category_a") < F.col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(
            F.count("*").alias("n_domains"),
            F.sum(F.col("rows_a") * F.col("rows_b")).alias("n_row_pairs"),
        )
    )
    domains_per_category = counts.groupBy("category").count()
    union_size = F.col("reach_a") + F.col("reach_b") - F.col("n_domains")
    return (
        pairs.join(domains_per_category.toDF("category_a", "reach_a"), "category_a")
        .join(domains_per_category.toDF("category_b", "reach_b"), "category_b")
        .select(*pairs.columns, (F.col("n_domains") / union_size).alias("overlap"))
    )


def domain_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one consensus record per domain from its finished rows.

    Uses a confidence-weighted vote for category, the lower median for size and a majority vote for
    the email provider flag. Votes are pre-aggregated to one row per domain, field and value.
    """
    field = F.col("field_name")
    value = F.col("allowed_value")
    weight = F.col("weight")
    finished = get_finished_rows(read_list(spark, data_dir, "domain_list")).filter(
        F.col("domain").isNotNull()
    )
    votes = finished.unpivot(
        ["domain", "confidence"],
        ["category", "company_size", "email_provider"],
        "field_name",
        "allowed_value",
    )
    vote_weight = F.when(
        field == "category", F.least(F.greatest("confidence", F.lit(1)), F.lit(100))
    ).otherwise(1)
    totals = votes.groupBy("domain", field, value).agg(
        F.sum(vote_weight).alias("given")
    )
    totals = totals.join(
        read_table(spark, data_dir, "vocabulary"),
        ["field_name", "allowed_value"],
        "left",
    )
    totals = totals.withColumn(
        "weight", F.when(F.col("sort_no").isNotNull(), F.col("given"))
    )

    domain_window = Window.partitionBy("domain")
    size_votes = F.sum(F.when(field == "company_size", weight))
    reaches_median = 2 * size_votes.over(
        domain_window.orderBy("sort_no", value)
    ) >= size_votes.over(domain_window)

    def first_value_by(name: str, *order_by: Column) -> Column:
        return F.min_by(
            value,
            F.when((field == name) & weight.isNotNull(), F.struct(*order_by, value)),
        ).alias(name)

    category_weight = F.when(field == "category", weight)
    return (
        totals.withColumn("reaches_half", reaches_median)
        .groupBy("domain")
        .agg(
            F.sum(F.when(field == "company_size", F.col("given"))).alias("n_rows"),
            first_value_by("category", -weight),
            (F.max(category_weight) / F.sum(category_weight)).alias("agreement"),
            first_value_by("company_size", ~F.col("reaches_half"), F.col("sort_no")),
            first_value_by("email_provider", -weight),
        )
    )


def reuse_known_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each signup to the latest record available for its domain at signup time.

    Records and signups are unioned and forward-filled per domain, so a signup matches at most one record.
    """
    domain = F.nullif(
        normalize_domain(null_if_missing(F.col("domain"))), F.lit("")
    ).alias("domain")
    record = F.struct(
        F.col("row_id").alias("source_row_id"),
        F.col("added_at").alias("known_since"),
        "category",
        "company_size",
        "email_provider",
        "confidence",
    )
    known_records = get_finished_rows(
        read_table(spark, data_dir, "domain_list")
    ).select(domain, F.col("added_at").alias("at"), "row_id", record.alias("record"))
    signups = read_table(spark, data_dir, "signups").select(
        domain, F.col("signed_up_at").alias("at"), "row_id"
    )
    timeline = known_records.filter(F.col("domain").isNotNull()).unionByName(
        signups, allowMissingColumns=True
    )
    timeline = timeline.withColumn("is_signup", F.col("record").isNull())
    filled = fill_forward(timeline, "domain", ["at", "is_signup", "row_id"], "record")
    return filled.filter("is_signup").select("row_id", "domain", "record.*")
