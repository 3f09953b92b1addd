"""Enrichment jobs for the three profiles, plus the once-per-domain and live variants."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.operators.calls import DEFAULT_MAX_ATTEMPTS
from firmscope.operators.enrichment import (
    enrich,
    build_lookup_records,
    resolve_company_sizes,
    enrich_by_domain,
)
from firmscope.operators.lists import get_todo_rows
from firmscope.plans.incremental import SavedRecords
from firmscope.profiles import EVIDENCE, GAPFILL, STANDARD, Profile
from firmscope.providers.asking import ModelService
from firmscope.providers.fetching import Fetch
from firmscope.providers.logs import CallLogs
from firmscope.providers.tasks import Pace
from firmscope.record import RUN_COLUMNS
from firmscope.sources.csv_files import write_csv_list
from firmscope.sources.scratch import save_with_metrics, scratch_path, scratch_scope
from firmscope.sources.settings import read_profile
from firmscope.sources.store import BatchStore
from firmscope.sources.tables import read_list, read_logs

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EnrichedList:
    """Result of an enrichment run: the output rows, their directory and the run metrics."""

    rows: DataFrame
    folder: str
    n_rows: int
    n_processed: int
    started: datetime
    ended: datetime

    @property
    def elapsed(self) -> timedelta:
        """Duration of the run."""
        return self.ended - self.started

    def __str__(self) -> str:
        processed_ratio = self.n_processed / max(self.n_rows, 1)
        return (
            f"processed {self.n_processed} of {self.n_rows} rows ({processed_ratio:.1%}) into {self.folder}; "
            f"start {self.started:%F %T}, end {self.ended:%F %T}, elapsed {self.elapsed}"
        )


def run_enrichment(
    rows: DataFrame,
    fetch_log: DataFrame,
    reply_log: DataFrame,
    output: str,
    profile: Profile = STANDARD,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
) -> EnrichedList:
    """Enrich a list from the fetch and reply logs and publish it as the current version of ``output``."""
    started = datetime.now(UTC)
    return write_enriched(
        enrich(rows, fetch_log, reply_log, profile, max_attempts), output, started
    )


def run_live_enrichment(
    rows: DataFrame,
    fetch: Fetch,
    service: ModelService,
    logs: CallLogs,
    output: str,
    profile: Profile = STANDARD,
    fetch_pace: Pace = Pace(),
    ask_pace: Pace = Pace(),
    once_per_domain: bool = False,
    stop_after: int | None = None,
) -> EnrichedList:
    """Enrich a list by calling the fetch and model providers for its pending rows.

    Each batch is fetched, sent to the model, resolved, saved and reported before the next begins, so
    ``get_live_records`` always reflects the current state of the list. A run that is interrupted, or
    that reaches ``stop_after`` rows, still writes the partially enriched list, and a restart reuses
    every logged call. With ``once_per_domain``, only a domain's first pending row is looked up, and
    its other pending rows reuse the result.
    """
    started = datetime.now(UTC)
    pending_rows = get_todo_rows(rows)
    rows_total = rows.count()
    if once_per_domain:
        pending_rows = pending_rows.groupBy("domain").agg(
            F.min("row_id").alias("row_id")
        )
    logs.refuse_another_list("fetch_log", pending_rows)
    saved_records = get_live_records(logs, profile)

    def write_list() -> EnrichedList:
        if once_per_domain:
            enriched = enrich_by_domain(
                rows,
                logs.read("fetch_log"),
                logs.read("reply_log"),
                profile,
                service.tries,
            )
        else:
            enriched = saved_records.applied_to(rows).drop("saved_in_run")
        return write_enriched(enriched, output, started)

    remaining_rows = pending_rows.join(saved_records.read(), "row_id", "left_anti")
    try:
        for batch_with_logs in logs.look_up(
            remaining_rows, fetch, profile, service, fetch_pace, ask_pace, stop_after
        ):
            with scratch_scope(logs.spark):
                saved_records.save(*batch_with_logs, service.tries, rows_total)
    except KeyboardInterrupt:
        write_list()
        raise
    return write_list()


def get_live_records(logs: CallLogs, profile: Profile = STANDARD) -> SavedRecords:
    """Return the records and progress reports saved so far by the live run that uses ``logs``."""
    return SavedRecords(logs.spark, f"{logs.root}/saved", profile)


def write_enriched(enriched: DataFrame, output: str, started: datetime) -> EnrichedList:
    """Write an enriched list as ``parquet`` with all columns, and as ``csv`` in row order.

    The CSV files contain the input columns except ``row_id``, followed by any result columns
    missing from the input.
    """
    spark = enriched.sparkSession
    store = BatchStore(spark, output)
    with store.new_version() as version_dir:
        saved_rows, metrics = save_with_metrics(
            enriched,
            f"{version_dir}/parquet",
            n_rows=F.count("*"),
            n_processed=F.count_if("processed"),
        )
        write_csv_list(
            saved_rows.orderBy("row_id").drop("row_id", *RUN_COLUMNS),
            f"{version_dir}/csv",
        )
    version_dir = store.current()
    rows = spark.read.schema(enriched.schema).parquet(f"{version_dir}/parquet")
    result = EnrichedList(
        rows, version_dir, **metrics, started=started, ended=datetime.now(UTC)
    )
    logger.info("%s", result)
    return result


def enrich_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every pending row of the domain list that has a logged lookup.

    Other rows keep their cleaned values and have ``processed`` set to false. A row whose logs are
    incomplete stays pending for the next run.
    """
    return _run_profile(spark, data_dir, "domain_list", STANDARD)


def enrich_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the domain list, including each processed row's prompt and accepted answer for auditing."""
    return _run_profile(
        spark, data_dir, "domain_list", read_profile(spark, data_dir, EVIDENCE.name)
    )


def enrich_gapfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the signups, inferring company size from site keywords when the model gives none."""
    return _run_profile(spark, data_dir, "signups", GAPFILL)


def enrich_once_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the domain list, reusing one lookup per domain for all of its pending rows.

    ``source_row_id`` identifies the row whose record was used, and is null if none was applied.
    """
    rows = read_list(spark, data_dir, "domain_list")
    return enrich_by_domain(rows, *read_logs(spark, data_dir)).drop("processed")


def size_keyword_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged lookup's company size before and after the keyword fallback, with its source.

    ``size_source`` is ``model``, ``keyword``, ``default`` if no keyword matched, or ``failure``.
    """
    fetch_log, reply_log = read_logs(spark, data_dir)
    lookups = build_lookup_records(fetch_log, reply_log).select(
        "row_id", "fetch_id", "failed", "company_size"
    )
    resolved_sizes = resolve_company_sizes(lookups, fetch_log, GAPFILL)
    return resolved_sizes.select("row_id", "model_size", "company_size", "size_source")


def _run_profile(
    spark: SparkSession, data_dir: str, list_name: str, profile: Profile
) -> DataFrame:
    rows = read_list(spark, data_dir, list_name)
    output = scratch_path(spark, profile.name)
    return run_enrichment(rows, *read_logs(spark, data_dir), output, profile).rows
