"""Fetch log jobs: website checks, page text extraction, prompt rendering and crawl reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmscope.functions.html import visible_text
from firmscope.functions.prompts import render_prompt
from firmscope.functions.responses import ERROR_LABELS
from firmscope.functions.text import snippet
from firmscope.functions.urls import URL_PREFIXES, url_host
from firmscope.operators.enrichment import get_prompt_inputs
from firmscope.operators.groups import with_group_aggregates
from firmscope.operators.lists import get_todo_rows
from firmscope.operators.ordered import number_consecutive_runs
from firmscope.operators.sites import (
    attach_site_text,
    classify_attempts,
    is_reachable,
    get_latest_reachable_sites,
    resolve_sites,
    resolve_sites_with_text,
)
from firmscope.profiles import GAPFILL, STANDARD, Profile
from firmscope.record import SITE_COLUMNS
from firmscope.sources.scratch import materialize, scratch_path
from firmscope.sources.settings import iter_profile_pages
from firmscope.sources.store import BatchStore
from firmscope.sources.tables import read_list, read_table, ensure_parallelism

# Text shared by at least this many domains is treated as a parked page, template or mirror.
PLACEHOLDER_MIN_DOMAINS = 3


def classify_fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct fetch attempt as reachable or unreachable, with a reason."""
    attempts = classify_attempts(read_table(spark, data_dir, "fetch_log"))
    return attempts.select(
        "fetch_id", "row_id", "attempt", "answered", *SITE_COLUMNS
    ).distinct()


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full visible text from each response body."""
    bodies = read_table(spark, data_dir, "fetch_log").select("fetch_id", "body")
    bodies = ensure_parallelism(bodies.filter(F.col("body").isNotNull()))
    texts = bodies.select("fetch_id", visible_text(F.col("body")).alias("page_text"))
    return texts.dropDuplicates(["fetch_id"]).withColumn(
        "n_chars", F.length("page_text")
    )


def run_website_check(fetch_log: DataFrame, output_dir: str) -> DataFrame:
    """Replace the ``sites`` table in ``output_dir`` with each row's site status, reason and text."""
    sites = resolve_sites_with_text(fetch_log)
    sites = sites.select(
        "row_id", "fetch_id", "domain", "attempt", *SITE_COLUMNS, "site_text"
    )
    return BatchStore(fetch_log.sparkSession, output_dir).replace("sites", sites)


def check_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each row's site status, reason and text snippet from its fetch attempts."""
    fetch_log = ensure_parallelism(read_table(spark, data_dir, "fetch_log"))
    return run_website_check(fetch_log, scratch_path(spark, "sites"))


def crawl_page_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract prompt snippets from an existing crawl and flag truncation at each profile's limit."""
    pages = ensure_parallelism(read_table(spark, data_dir, "pages"))
    texts = pages.withColumn("text", visible_text(F.coalesce("html", F.lit(""))))
    limits = STANDARD.snippet_len, GAPFILL.snippet_len
    return texts.withColumn("n_chars", F.length("text")).select(
        "page_id",
        url_host(F.col("url")).alias("domain"),
        snippet(F.col("text"), STANDARD.snippet_len).alias("snippet"),
        "n_chars",
        *[(F.col("n_chars") > limit).alias(f"cut_at_{limit}") for limit in limits],
    )


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render one prompt per stored profile for each pending row that has a website check."""
    pending = get_todo_rows(read_list(spark, data_dir, "domain_list"))
    inputs = get_prompt_inputs(pending, read_table(spark, data_dir, "fetch_log"))

    def render_for_profiles(profiles: Sequence[Profile]) -> DataFrame:
        variants = F.array(
            *[
                F.struct(F.lit(profile.name), render_prompt(profile))
                for profile in profiles
            ]
        )
        return inputs.select(
            "row_id",
            F.inline(variants.cast("array<struct<profile_name:string,prompt:string>>")),
        )

    profile_pages = iter_profile_pages(spark, data_dir)
    prompts = render_for_profiles(next(profile_pages, ()))
    for page in profile_pages:
        prompts = prompts.union(materialize(render_for_profiles(page)))
    return prompts.withColumn("n_chars", F.length("prompt"))


def url_variant_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each of the four URL variants was needed, responded and returned a page.

    Shows whether the fallback URLs justify their fetch time. ``reachable_so_far`` is the cumulative
    share of all checked rows that were reachable by that attempt.
    """
    attempts = range(1, len(URL_PREFIXES) + 1)
    deciding_attempt = F.col("attempt")
    attempt_metrics = [
        F.struct(
            F.lit(attempt).alias("attempt"),
            F.count_if(
                F.col("logged")[attempt - 1] & (deciding_attempt >= attempt)
            ).alias("n_tried"),
            F.count_if(F.col("answered") & (deciding_attempt == attempt)).alias(
                "n_answered"
            ),
            F.count_if(is_reachable() & (deciding_attempt == attempt)).alias(
                "n_reachable"
            ),
            F.avg((is_reachable() & (deciding_attempt <= attempt)).cast("int")).alias(
                "reachable_so_far"
            ),
        )
        for attempt in attempts
    ]
    sites = resolve_sites(read_table(spark, data_dir, "fetch_log"))
    return sites.agg(F.array(*attempt_metrics).alias("yields")).select(
        F.inline("yields")
    )


def unreachable_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unreachable sites by run and reason group, with each group's per-run and overall share.

    A ``run_share`` far above ``overall_share`` suggests a problem with the crawler's network rather
    than with the sites.
    """
    status_code = F.col("status_code")
    reason = F.col("website_reason")
    reason_group = (
        F.when(is_reachable(), None)
        .when(status_code < 400, "not_html")
        .when(status_code < 500, "client_error")
        .when(status_code >= 500, "server_error")
        .when(reason.isin(*ERROR_LABELS), reason)
        .otherwise("other")
    )
    fetch_log = read_table(spark, data_dir, "fetch_log")
    sites = resolve_sites(fetch_log, ["run_name", "domain", "status_code"])
    reason_counts = sites.groupBy("run_name", reason_group.alias("reason_group")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.when(~is_reachable(), F.col("domain"))).alias("n_domains"),
    )

    # These windows are cheap because the aggregation leaves at most eight rows per run.
    def sum_rows_by(*keys: str):
        return F.sum("n_rows").over(Window.partitionBy(*keys))

    shares = {
        "run_share": F.col("n_rows") / sum_rows_by("run_name"),
        "overall_share": sum_rows_by("reason_group") / sum_rows_by(),
    }
    return reason_counts.withColumns(shares).filter(F.col("reason_group").isNotNull())


def site_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each domain's site status history as validity periods (SCD Type 2).

    A period covers consecutive checks with the same status. It is valid from its first check to
    the first check of the next period. The latest period has a null ``valid_to``.
    """
    sites = resolve_sites(
        read_table(spark, data_dir, "fetch_log"), ["domain", "fetched_at"]
    )
    order_by = ["fetched_at", "row_id"]
    checks = sites.select("domain", *order_by, *SITE_COLUMNS)
    numbered = number_consecutive_runs(
        checks, "domain", order_by, "website_status", "period_no"
    )

    # Copy each check into the previous period, where the earliest copy determines valid_to.
    is_own_period = F.col("own")
    exploded = numbered.withColumn("own", F.explode(F.lit([True, False])))
    period_no = (
        (F.col("period_no") - (~is_own_period).cast("int"))
        .cast("int")
        .alias("period_no")
    )
    periods = exploded.groupBy("domain", period_no).agg(
        F.min(F.when(is_own_period, F.struct(*order_by, *SITE_COLUMNS))).alias("first"),
        F.min(F.when(~is_own_period, F.col("fetched_at"))).alias("valid_to"),
        F.count_if(is_own_period).alias("n_checks"),
    )
    return periods.filter(F.col("period_no") > 0).select(
        "domain",
        "period_no",
        "first.website_status",
        F.col("first.website_reason").alias("first_reason"),
        F.col("first.fetched_at").alias("valid_from"),
        "valid_to",
        "n_checks",
    )


def placeholder_page_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of domains whose site text is identical after masking the domain name.

    These are parked, generic or mirrored sites, which do not each need a separate model call.
    """
    fetch_log = read_table(spark, data_dir, "fetch_log")
    texts = attach_site_text(get_latest_reachable_sites(fetch_log), fetch_log)
    masked = texts.select(
        "domain", F.replace("site_text", "domain", F.lit("*")).alias("shared_text")
    )
    grouped = with_group_aggregates(
        materialize(masked.withColumn("digest", F.unhex(F.sha2("shared_text", 256)))),
        ["digest"],
        "domain",
        first_domain=F.min("domain"),
        n_domains=F.count("*"),
    )
    return grouped.filter(F.col("n_domains") >= PLACEHOLDER_MIN_DOMAINS).drop("digest")
