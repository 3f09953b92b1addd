"""Segmentation reports on the enriched companies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmscope.functions.times import utc_week_start
from firmscope.operators.enrichment import enrich
from firmscope.operators.lists import get_latest_records
from firmscope.profiles import GAPFILL
from firmscope.record import CHOICES
from firmscope.sources.settings import allowed_values
from firmscope.sources.tables import read_list, read_logs, read_table

SIZE_COLUMNS = {
    "n_" + size.replace(" ", "_").replace("+", "_plus"): size
    for size in CHOICES["company_size"]
}


def signup_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate business signups by country, industry and company size, with all subtotals.

    Excludes unprocessed and email provider signups. ``summed_over`` is the grouping ID that
    distinguishes subtotal nulls from data nulls: 4 for country, 2 for category and 1 for size.
    """
    signups = enrich(
        read_list(spark, data_dir, "signups"), *read_logs(spark, data_dir), GAPFILL
    )
    business_signups = signups.filter(
        F.col("processed") & ~F.col("email_provider").eqNullSafe("Yes")
    )
    dimensions = "country", "category", "company_size"
    # Pre-aggregate by domain, since the cube expands each input row eight times.
    by_domain = business_signups.groupBy(*dimensions, "domain").agg(
        F.count("*").alias("signups"),
        F.sum(F.col("confidence").cast("double")).alias("confidences"),
    )
    cube = by_domain.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("summed_over"),
        F.sum("signups").alias("n_signups"),
        F.count_distinct("domain").alias("n_domains"),
        (F.sum("confidences") / F.sum("signups")).alias("mean_confidence"),
    )
    return cube.select(
        "summed_over", *dimensions, "n_signups", "n_domains", "mean_confidence"
    )


def size_mix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed domains by industry and size range, using the latest record for each domain."""
    categories = allowed_values(
        read_table(spark, data_dir, "vocabulary"), "category"
    ).drop("sort_no")
    records = get_latest_records(
        read_table(spark, data_dir, "domain_list"), "category", "company_size"
    )
    category = F.col("category")
    size = F.col("company_size")
    domains = records.select(
        F.when(category.isin(categories), category).alias("category"), size, "domain"
    )
    # Add a placeholder row with a null domain per category so that empty categories appear in the report.
    placeholders = categories.union(spark.range(1).select(F.lit(None))).toDF("category")
    rows = domains.unionByName(placeholders, allowMissingColumns=True)
    return rows.groupBy(category).agg(
        *[
            F.count_if(size == value).alias(name)
            for name, value in SIZE_COLUMNS.items()
        ],
        (F.count("domain") - F.count_if(size.isin(*SIZE_COLUMNS.values()))).alias(
            "n_unsized"
        ),
        F.count("domain").alias("n_domains"),
    )


def mail_provider_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly and rolling four-week share of email provider signups per country.

    Weeks start on Monday, UTC. The denominator includes only signups flagged Yes or No.
    """
    # Profiles only affect company size, so the default one yields the same flag without reading pages.
    signups = enrich(
        read_table(spark, data_dir, "signups"), *read_logs(spark, data_dir)
    )
    weekly_counts = signups.groupBy(
        "country", utc_week_start("signed_up_at").alias("week_start")
    ).agg(
        F.count("*").alias("n_signups"),
        F.count_if(F.col("email_provider") == "Yes").alias("n_provider"),
        F.count_if(F.col("email_provider") == "No").alias("n_company"),
    )
    n_provider = F.col("n_provider")
    n_classified = F.col("n_provider") + F.col("n_company")
    rolling_window = (
        Window.partitionBy("country")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-21, 0)
    )
    shares = {
        "provider_share": F.try_divide(n_provider, n_classified),
        "four_week_share": F.try_divide(
            F.sum(n_provider).over(rolling_window),
            F.sum(n_classified).over(rolling_window),
        ),
    }
    return weekly_counts.withColumns(shares)
