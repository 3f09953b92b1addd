"""Domain labels from manual reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope.functions.cells import normalized_industry
from firmscope.operators.groups import last_per_group


def get_latest_labels(reviews: DataFrame, label_col: str) -> DataFrame:
    """Return each ``domain`` with its latest non-null ``label_col`` value as ``label``."""
    labelled = reviews.filter(F.col(label_col).isNotNull())
    latest = last_per_group(
        labelled, ["domain"], ["reviewed_at", "review_id"], [label_col]
    )
    return latest.select("domain", F.col(label_col).alias("label"))


def get_latest_industries(industry_reviews: DataFrame) -> DataFrame:
    """Return each ``domain`` with its latest non-missing industry, lowercased, as ``label``."""
    normalized = industry_reviews.withColumn("industry", normalized_industry())
    return get_latest_labels(
        normalized.withColumnRenamed("industry_review_id", "review_id"), "industry"
    )
