"""Enrich lists of company web domains, and report on the lists and the runs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from firmscope.catalog import JOBS
from firmscope.learning import answer_risk, site_models
from firmscope.operators.calls import CALL_COLUMNS, DEFAULT_MAX_ATTEMPTS, resolve_calls
from firmscope.operators.enrichment import enrich
from firmscope.operators.lists import prepare_list
from firmscope.plans import (
    enrichment,
    hosted,
    incremental,
    ingest,
    lists,
    quality,
    sites,
    uploads,
)
from firmscope.profiles import PROFILES
from firmscope.providers.asking import ModelService
from firmscope.providers.clients import ChatModel, keys_from_environment
from firmscope.session import get_submitted_session
from firmscope.sources.csv_files import read_csv_list, read_upload_folder
from firmscope.sources.store import BatchStore
from firmscope.sources.tables import read_validated, read_list, read_logs, read_table
from firmscope.streaming.calls import ModelCalls, QuotaWindows, ResponseAnswerPairs
from firmscope.streaming.signups import EnrichedSignups, NewDomains
from firmscope.streaming.sites import DomainStatus, SiteStatus

LOG_TYPES = {log_type.name: log_type for log_type in (ingest.FETCHES, ingest.REPLIES)}
STREAMS = {
    "enriched-signups": EnrichedSignups,
    "new-domains": NewDomains,
    "site-status": SiteStatus,
    "domain-status": DomainStatus,
    "model-calls": ModelCalls,
    "quota-windows": QuotaWindows,
    "response-answer-pairs": ResponseAnswerPairs,
}
MODELS = ("category", "company-size", "mail-provider", "website-rating", "answer-risk")

Options = argparse.Namespace


def _enrich(spark: SparkSession, options: Options) -> None:
    """Enrich a domain list from a fetch log and a reply log."""
    started_at = datetime.now(UTC)
    domains = _read_list(spark, options)
    logs = _read_logs(spark, options)
    profile = PROFILES[options.profile]
    if options.batch_rows is None:
        print(
            enrichment.run_enrichment(
                domains, *logs, options.output, profile, options.tries
            )
        )
        return
    saved_records = incremental.SavedRecords(spark, f"{options.output}/saved", profile)
    for progress in saved_records.save_batches(
        domains, *logs, options.tries, options.batch_rows
    ):
        print(progress)
    print(
        enrichment.write_enriched(
            saved_records.applied_to(domains), options.output, started_at
        )
    )


def _enrich_live(spark: SparkSession, options: Options) -> None:
    """Enrich a domain list from the web and a hosted model, using API keys from FIRMSCOPE_MODEL_KEY_<name>."""
    model = ChatModel(options.model_url, options.model_name)
    service = ModelService(model, keys_from_environment(), options.tries)
    result = hosted.run_hosted_enrichment(
        _read_list(spark, options),
        service,
        options.output,
        PROFILES[options.profile],
        save_every=options.save_every,
        fetch_threads=options.fetch_threads,
        ask_tasks=options.ask_tasks,
        once_per_domain=options.once_per_domain,
        stop_after=options.stop_after,
    )
    print(result)


def _enrich_uploads(spark: SparkSession, options: Options) -> None:
    """Enrich each CSV file in a directory. The files may have different schemas."""
    files = read_upload_folder(spark, options.input, f"{options.output}/registry")
    uploads.enrich_uploads(
        files, *_read_logs(spark, options), options.output, PROFILES[options.profile]
    )


def _schema(spark: SparkSession, options: Options) -> None:
    """Print the schema of a domain list after normalization."""
    prepare_list(_read_list(spark, options)).printSchema()


def _export(spark: SparkSession, options: Options) -> None:
    """Export a normalized domain list as CSV."""
    lists.export_list(_read_list(spark, options), options.output)


def _check_sites(spark: SparkSession, options: Options) -> None:
    """Derive each row's website status and text from a fetch log."""
    sites.run_website_check(
        read_validated(spark, options.input, "fetch_log"), options.output
    )


def _resolve_calls(spark: SparkSession, options: Options) -> None:
    """Aggregate each row's attempts in a reply log into a single outcome."""
    calls = resolve_calls(
        read_validated(spark, options.input, "reply_log"), options.tries
    )
    BatchStore(spark, options.output).replace(
        "calls", calls.select("row_id", *CALL_COLUMNS)
    )


def _ingest(spark: SparkSession, options: Options) -> None:
    """Ingest raw log files into a date-partitioned table, quarantining invalid records."""
    ingest.IngestedLog(spark, options.output, LOG_TYPES[options.log]).load(
        options.input
    )


def _publish(spark: SparkSession, options: Options) -> None:
    """Enrich the domain list and publish the records that pass validation."""
    enriched = enrich(
        read_list(spark, options.data, "domain_list"), *read_logs(spark, options.data)
    )
    quality.publish(
        enriched, read_table(spark, options.data, "vocabulary"), options.output
    )


def _stream(spark: SparkSession, options: Options) -> None:
    """Process new files in INPUT/<table>.parquet, once or continuously."""
    job_type = STREAMS[options.stream]
    static_tables = ()
    if job_type is EnrichedSignups:
        if options.every:
            raise ValueError(
                "enriched-signups reads the logs once, as it starts: run it without --every"
            )
        static_tables = read_logs(spark, options.data or options.input)
    elif job_type is NewDomains:
        static_tables = (
            read_list(spark, options.data or options.input, "domain_list"),
        )
    job = job_type(spark, options.input, options.output, *static_tables)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()


def _train(spark: SparkSession, options: Options) -> None:
    """Train a model on the reviewed domains, and save it with its scores for all domains."""
    fetch_log, domains, reviews = (
        read_table(spark, options.data, name)
        for name in ("fetch_log", "domain_list", "domain_reviews")
    )
    with BatchStore(spark, options.output).new_version() as version_dir:
        model_path = f"{version_dir}/model"
        match options.model:
            case "category":
                result = site_models.train_category(fetch_log, reviews, model_path)
            case "company-size":
                vocabulary = read_table(spark, options.data, "vocabulary")
                result = site_models.train_company_size(
                    fetch_log, reviews, vocabulary, model_path
                )
            case "mail-provider":
                result = site_models.train_mail_provider(fetch_log, reviews, model_path)
            case "website-rating":
                result = site_models.train_website_rating(
                    fetch_log, reviews, model_path
                )
            case _:
                result = answer_risk.train_answer_risk(domains, reviews, model_path)
        result.scored.write.parquet(f"{version_dir}/table=scores")
    print(f"held-out {result.measure}: {result.quality}")


def _report(spark: SparkSession, options: Options) -> None:
    """Run a job on a data directory, and preview the result or save it in full."""
    result = JOBS[options.report](spark, options.data)
    if options.output:
        BatchStore(spark, options.output).replace(options.report, result)
    else:
        result.show(truncate=60)


_ARGUMENTS = {
    "list": {"help": "CSV file or folder, or a .parquet table with a unique row_id"},
    "input": {"help": "file or folder to read"},
    "output": {"help": "folder to write to; each run writes a batch=N into it"},
    "data": {"help": "folder with the tables as NAME.parquet"},
    "log": {"choices": LOG_TYPES},
    "stream": {"choices": STREAMS},
    "model": {"choices": MODELS},
    "report": {
        "choices": sorted(JOBS),
        "metavar": "report",
        "help": "one of: %(choices)s",
    },
    "--fetch-log": {"required": True, "help": "Parquet files of URL attempts"},
    "--reply-log": {"required": True, "help": "Parquet files of model tries"},
    "--profile": {"choices": PROFILES, "default": "standard"},
    "--tries": {
        "type": int,
        "default": DEFAULT_MAX_ATTEMPTS,
        "help": "tries per model call",
    },
    "--batch-rows": {
        "type": int,
        "help": "save in batches of this size, and resume after a stop",
    },
    "--model-url": {"required": True, "help": "address of a chat-completions endpoint"},
    "--model-name": {"required": True},
    "--save-every": {
        "type": int,
        "default": 1000,
        "help": "rows that each asking task does between saves",
    },
    "--fetch-threads": {
        "type": int,
        "default": 16,
        "help": "sites that each task fetches at once",
    },
    "--ask-tasks": {
        "type": int,
        "help": "tasks that ask the model; by default one per key",
    },
    "--once-per-domain": {
        "action": "store_true",
        "help": "look up each distinct domain only once",
    },
    "--stop-after": {
        "type": int,
        "help": "look up only this many more rows, then write the list",
    },
    "--data": {"help": "folder with the static tables; by default INPUT"},
    "--every": {"help": "keep running with this interval, such as '1 minute'"},
    "--output": {"help": "folder to save the whole result to"},
}
_COMMANDS: dict[Callable[[SparkSession, Options], None], str] = {
    _enrich: "list output --fetch-log --reply-log --profile --tries --batch-rows",
    _enrich_live: """list output --model-url --model-name --profile --tries --save-every
        --fetch-threads --ask-tasks --once-per-domain --stop-after""",
    _enrich_uploads: "input output --fetch-log --reply-log --profile",
    _schema: "list",
    _export: "list output",
    _check_sites: "input output",
    _resolve_calls: "input output --tries",
    _ingest: "log input output",
    _publish: "data output",
    _stream: "stream input output --data --every",
    _train: "model data output",
    _report: "report data --output",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="firmscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("firmscope").setLevel(logging.INFO)
    options.run(get_submitted_session(), options)


def _read_list(spark: SparkSession, options: Options) -> DataFrame:
    if options.list.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(options.list)
    return read_csv_list(
        spark,
        options.list,
        f"{options.output}/_quarantine" if "output" in options else None,
    )


def _read_logs(spark: SparkSession, options: Options) -> tuple[DataFrame, DataFrame]:
    return (
        read_validated(spark, options.fetch_log, "fetch_log"),
        read_validated(spark, options.reply_log, "reply_log"),
    )
