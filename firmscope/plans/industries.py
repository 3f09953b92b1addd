"""Reports on the free-text industries that the model assigns to category Other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.functions.cells import normalized_industry, is_missing
from firmscope.operators.groups import top_rows
from firmscope.operators.spelling import canonicalize_spellings
from firmscope.record import OTHER
from firmscope.sources.scratch import materialize
from firmscope.sources.tables import read_list


def get_rows_with_industry(list_df: DataFrame) -> DataFrame:
    """Return the rows that have an industry, with its raw ``spelling`` and lowercase ``industry``."""
    with_industry = list_df.withColumns(
        {
            "spelling": F.col("other_industry_category"),
            "industry": normalized_industry(),
        }
    )
    return with_industry.filter(F.col("industry").isNotNull())


def unify_industries(list_df: DataFrame) -> DataFrame:
    """Return each ``industry`` with its ``n_rows``, canonical spelling (``unified``) and edit ``distance`` to it."""
    counts = (
        get_rows_with_industry(list_df)
        .groupBy(F.col("industry").alias("text"))
        .agg(F.count("*").alias("n_rows"))
    )
    return canonicalize_spellings(materialize(counts)).withColumnRenamed(
        "text", "industry"
    )


def top_other_industries(
    spark: SparkSession, data_dir: str, places: int = 20
) -> DataFrame:
    """Return the top industries in category Other by domain count, as candidates for new categories."""
    list_df = read_list(spark, data_dir, "domain_list")
    other_rows = get_rows_with_industry(
        list_df.filter((F.col("category") == OTHER) & ~is_missing(F.col("domain")))
    )
    # Grouping sets compute both counts in one pass: each result row is for either a domain or a spelling.
    grouping_sets = [["industry", "domain"], ["industry", "spelling"]]
    counts = other_rows.groupingSets(
        grouping_sets, "industry", "domain", "spelling"
    ).agg(F.count("*").alias("uses"))
    spelling = F.col("spelling")
    frequency = F.col("uses")
    industries = counts.groupBy("industry").agg(
        F.min_by(
            spelling, F.when(spelling.isNotNull(), F.struct(-frequency, spelling))
        ).alias("usual_spelling"),
        F.count("domain").alias("n_domains"),
        F.sum(F.when(spelling.isNotNull(), frequency)).alias("n_rows"),
    )
    ranked = top_rows(industries, [F.desc("n_domains"), F.col("industry")], places)
    return ranked.select("industry", "place", "usual_spelling", "n_domains", "n_rows")


def unify_other_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each free-text industry to its most frequent spelling within an edit distance of two.

    Misspellings would otherwise split an industry's count. The mapping is applied once, not
    transitively.
    """
    return unify_industries(read_list(spark, data_dir, "domain_list"))
