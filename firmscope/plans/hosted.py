"""Enrichment against the live web and a hosted model, throttled to stay within API key quotas."""

from pyspark.sql import DataFrame

from firmscope.plans.enrichment import EnrichedList, run_live_enrichment
from firmscope.profiles import STANDARD, Profile
from firmscope.providers.asking import ModelService
from firmscope.providers.clients import WebFetcher
from firmscope.providers.logs import CallLogs
from firmscope.providers.tasks import Pace


def run_hosted_enrichment(
    rows: DataFrame,
    service: ModelService,
    output: str,
    profile: Profile = STANDARD,
    fetcher: WebFetcher | None = None,
    save_every: int = 1000,
    fetch_threads: int = 16,
    ask_tasks: int | None = None,
    once_per_domain: bool = False,
    stop_after: int | None = None,
) -> EnrichedList:
    """Run live enrichment on a list, logging calls to ``output/logs`` so that a stopped run can resume.

    Fetching is I/O-bound, so each core fetches ``fetch_threads`` sites concurrently. Model calls are
    rate-limited, so by default one task runs per API key, with the profile's delay between rows.
    A batch has ``save_every`` rows per model task, so its duration is about the same on any cluster.
    """
    ask_tasks = ask_tasks or len(service.keys)
    return run_live_enrichment(
        rows,
        fetcher or WebFetcher(),
        service,
        CallLogs(rows.sparkSession, f"{output}/logs", save_every * ask_tasks),
        output,
        profile,
        fetch_pace=Pace(threads=fetch_threads),
        ask_pace=Pace(ask_tasks, row_pause_seconds=profile.row_pause_seconds),
        once_per_domain=once_per_domain,
        stop_after=stop_after,
    )
