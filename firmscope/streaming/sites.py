"""Streaming jobs that process the fetch log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.functions.responses import has_response, is_html_page
from firmscope.operators.sites import resolve_sites
from firmscope.record import SITE_COLUMNS
from firmscope.streaming.job import UpsertJob


class SiteStatus(UpsertJob):
    """Track each row's website status, updating it as fetch attempts arrive."""

    sources = ["fetch_log"]
    keys = ["row_id"]
    schema = """
        row_id bigint, fetch_id bigint, attempt int, website_status string, website_reason string,
        n_attempts int"""

    def plan(self, fetch_log: DataFrame) -> DataFrame:
        n_attempts = F.size(F.array_remove("logged", False)).alias("n_attempts")
        return resolve_sites(fetch_log).select(
            "row_id", "fetch_id", "attempt", *SITE_COLUMNS, n_attempts
        )


class DomainStatus(UpsertJob):
    """Track each domain's latest response and the last time it served an HTML page."""

    sources = ["fetch_log"]
    keys = ["domain"]
    schema = """
        domain string, first_tried_at timestamp, last_tried_at timestamp, last_status_code int,
        last_url string, last_reachable_at timestamp"""

    def plan(self, fetch_log: DataFrame) -> DataFrame:
        response = F.struct("fetched_at", "fetch_id", "status_code", "url")
        latest_response = F.max(F.when(has_response(), response))
        return fetch_log.groupBy("domain").agg(
            F.min("fetched_at").alias("first_tried_at"),
            F.max("fetched_at").alias("last_tried_at"),
            latest_response["status_code"].alias("last_status_code"),
            latest_response["url"].alias("last_url"),
            F.max(F.when(is_html_page(), F.col("fetched_at"))).alias(
                "last_reachable_at"
            ),
        )


def stream_site_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetch log and return each row's website status."""
    return SiteStatus.replay(spark, data_dir)


def stream_domain_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetch log and return each domain's latest response and when it was last reachable."""
    return DomainStatus.replay(spark, data_dir)
