"""Website checks: resolve each row's site status from its logged URL attempts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.functions.html import visible_text
from firmscope.functions.responses import (
    has_response,
    is_html_page,
    website_reason,
    website_status,
)
from firmscope.functions.text import snippet
from firmscope.functions.urls import URL_PREFIXES
from firmscope.operators.groups import pivot_attempts
from firmscope.operators.id_sets import id_extent, filter_by_ids
from firmscope.profiles import SITE_TEXT_LENGTH
from firmscope.record import REACHABLE
from firmscope.sources.scratch import materialize_with_metrics


def is_reachable() -> Column:
    """Check whether a row's website loaded."""
    return F.col("website_status") == REACHABLE


def classify_attempts(fetch_log: DataFrame) -> DataFrame:
    """Add ``answered``, ``website_status`` and ``website_reason`` to every log entry."""
    return fetch_log.withColumns(
        {
            "answered": has_response(),
            "website_status": website_status(),
            "website_reason": website_reason(),
        }
    )


def resolve_sites(fetch_log: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select one log entry per ``row_id``: its first response, even a 404, or else its last error.

    Returns that entry's ``fetch_id``, ``attempt``, ``answered``, ``website_status``,
    ``website_reason`` and ``carry`` columns, plus ``logged``, which flags which of the four
    attempts are in the log. Page bodies are not read. Supports streaming DataFrames.
    """
    entry = F.struct(
        "fetch_id", "attempt", "answered", "website_status", "website_reason", *carry
    )
    pivoted, attempts = pivot_attempts(
        classify_attempts(fetch_log), ["row_id"], "fetch_id", len(URL_PREFIXES), entry
    )
    selected_entry = F.coalesce(
        *[F.when(attempt["answered"], attempt) for attempt in attempts],
        *reversed(attempts)
    )
    logged_flags = F.array(*[attempt.isNotNull() for attempt in attempts])
    resolved = pivoted.select(
        "row_id", selected_entry.alias("deciding"), logged_flags.alias("logged")
    )
    return resolved.select("row_id", "deciding.*", "logged")


def resolve_sites_with_text(fetch_log: DataFrame) -> DataFrame:
    """Like ``resolve_sites``, but add ``domain`` and ``site_text`` in a single pass over the log.

    Snippets are extracted at the scan, so page bodies are never shuffled. If only some rows need
    their text, ``attach_site_text`` is cheaper.
    """
    text = F.when(is_html_page(), site_text()).otherwise("")
    return resolve_sites(
        fetch_log.withColumn("site_text", text), ["domain", "site_text"]
    )


def attach_page_facts(
    sites: DataFrame, fetch_log: DataFrame, only: Column | None = None, **facts: Column
) -> DataFrame:
    """Add ``facts``, expressions evaluated on the selected log entry, to resolved sites.

    ``sites`` is materialized first. Facts are computed at the scan, so page bodies are never
    shuffled at any input size. Unreachable sites get nulls. Rows that fail the condition ``only``,
    which must never be null, also get nulls and incur no extraction cost.
    """
    include = F.lit(True) if only is None else only
    sites, metrics = materialize_with_metrics(
        sites, extent=id_extent(F.when(include, F.col("fetch_id")))
    )
    columns = ["fetch_id", *(fact.alias(name) for name, fact in facts.items())]
    pages = filter_by_ids(
        fetch_log.filter(is_html_page()),
        sites.filter(include),
        "fetch_id",
        metrics["extent"],
        columns,
    )
    # Force a sort-merge join: Spark estimates a few bytes per string and would broadcast the facts.
    with_facts = sites.filter(include).join(
        pages.dropDuplicates(["fetch_id"]).hint("merge"), "fetch_id", "left"
    )
    return with_facts.unionByName(sites.filter(~include), allowMissingColumns=True)


def attach_site_text(sites: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Add ``site_text`` to resolved sites, leaving it empty unless the site was reachable."""
    return attach_page_facts(sites, fetch_log, site_text=site_text()).fillna(
        {"site_text": ""}
    )


def get_latest_reachable_sites(fetch_log: DataFrame) -> DataFrame:
    """Return each ``domain`` with its highest reachable ``row_id`` and that row's ``fetch_id``."""
    reachable = resolve_sites(fetch_log, ["domain"]).filter(is_reachable())
    return reachable.groupBy("domain").agg(
        F.max("row_id").alias("row_id"),
        F.max_by("fetch_id", "row_id").alias("fetch_id"),
    )


def page_text() -> Column:
    """Extract the full visible text from a log entry's page body."""
    return visible_text(F.coalesce("body", F.lit("")))


def site_text() -> Column:
    """Truncate ``page_text`` to the snippet length retained by a website check."""
    return snippet(page_text(), SITE_TEXT_LENGTH)
