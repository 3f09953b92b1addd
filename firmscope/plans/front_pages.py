"""Jobs that extract data from each domain's latest home page beyond what the model prompt includes."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.functions.binding import bind_once
from firmscope.functions.head_counts import (
    head_count,
    extract_head_count_statement,
    size_range,
)
from firmscope.functions.html import link_targets
from firmscope.functions.urls import resolve_url, url_host
from firmscope.operators.calls import finished_answers
from firmscope.operators.reviews import get_latest_labels
from firmscope.operators.sites import (
    attach_page_facts,
    get_latest_reachable_sites,
    page_text,
)
from firmscope.record import CHOICES
from firmscope.sources.scratch import materialize_with_metrics, scratch_path
from firmscope.sources.store import BatchStore
from firmscope.sources.tables import read_logs, read_table

logger = logging.getLogger(__name__)

# The site sections with the most information about a company.
SECTIONS = ("about", "services", "products", "contact")


def audit_size_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's company size for each reachable domain with the head count on its page.

    ``evidence`` quotes the head count statement, and ``backed`` indicates whether the model's size
    matches it. Both are null if the page has no head count. Logs the fraction of sites with a head
    count and how well the stated sizes agree with the reviewed sizes.
    """
    fetch_log, reply_log = read_logs(spark, data_dir)
    sites = attach_page_facts(
        get_latest_reachable_sites(fetch_log),
        fetch_log,
        evidence=extract_head_count_statement(page_text()),
    )
    model_sizes = finished_answers(reply_log).select(
        "row_id", F.col("company_size").alias("model_size")
    )
    count = head_count(F.col("evidence"))
    stated_size = F.col("stated_size")
    audited = sites.join(model_sizes, "row_id", "left").select(
        "domain",
        "row_id",
        "model_size",
        "evidence",
        count.alias("head_count"),
        size_range(count).alias("stated_size"),
    )
    audited = audited.withColumn(
        "backed",
        F.when(stated_size.isNotNull(), stated_size.eqNullSafe(F.col("model_size"))),
    )

    ranges = F.lit(list(CHOICES["company_size"]))
    stated_rank, label_rank = (
        F.nullifzero(F.array_position(ranges, F.col(name)))
        for name in ("stated_size", "label")
    )
    reviewed, metrics = materialize_with_metrics(
        audited.join(
            get_latest_labels(
                read_table(spark, data_dir, "domain_reviews"), "company_size"
            ),
            "domain",
            "left",
        ),
        stating=F.avg(stated_size.isNotNull().cast("int")),
        near=F.avg((F.abs(stated_rank - label_rank) <= 1).cast("int")),
    )
    logger.info(
        "share of sites with a head count: %(stating)s; within one range of the review: %(near)s",
        metrics,
    )
    return reviewed.drop("label")


def queue_sections(fetch_log: DataFrame, output: str) -> DataFrame:
    """Replace the ``queue`` in ``output`` with each site's first internal link to each of the ``SECTIONS``."""
    page_url = F.col("url")

    def get_section_links(urls: Column) -> Column:
        def get_first_link(section: str) -> Column:
            matching_urls = F.filter(
                urls, lambda url: url.rlike(f"(?i)^https?://[^/?#]*+[^?#]*/{section}")
            )
            return F.struct(
                F.lit(section).alias("section"), F.get(matching_urls, 0).alias("url")
            )

        return F.filter(
            F.array(*map(get_first_link, SECTIONS)),
            lambda link: link["url"].isNotNull(),
        )

    urls = F.transform(
        link_targets(F.col("body")), lambda target: resolve_url(page_url, target)
    )
    internal_urls = F.filter(urls, lambda url: url_host(url) == url_host(page_url))
    sites = attach_page_facts(
        get_latest_reachable_sites(fetch_log),
        fetch_log,
        links=bind_once(internal_urls, get_section_links),
    )
    queue = sites.select("domain", "fetch_id", F.inline("links")).select(
        "domain", "section", "fetch_id", "url"
    )
    return BatchStore(fetch_log.sparkSession, output).replace("queue", queue)


def queue_section_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue each site's own About, Services, Products and Contact pages for a second crawl."""
    return queue_sections(
        read_table(spark, data_dir, "fetch_log"), scratch_path(spark, "sections")
    )
