"""Run reports: progress, timing, cost and API key usage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmscope.functions.replies import TERMINAL_ROUTES, ROUTES
from firmscope.functions.times import MINUTE, SECOND, time_bucket, micros_between
from firmscope.functions.urls import URL_PREFIXES
from firmscope.operators.calls import (
    DEFAULT_MAX_ATTEMPTS,
    is_finished,
    resolve_calls,
    classify_attempts_by_route,
)
from firmscope.operators.enrichment import build_lookup_records
from firmscope.operators.groups import top_rows, with_group_aggregates
from firmscope.operators.lists import add_result_columns, row_route
from firmscope.sources.scratch import materialize, materialize_with_metrics
from firmscope.sources.tables import LIST_NAMES, read_list, read_logs, read_table

# Maximum gap between a key's consecutive quota errors within a single outage.
OUTAGE_GAP = 5 * MINUTE


def run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each list that are done, missing a domain, processed or waiting.

    ``n_processed`` includes ``n_failed``. ``percent_processed`` is relative to all rows in the list.
    """
    lookups = build_lookup_records(*read_logs(spark, data_dir)).select(
        "row_id", "failed"
    )
    rows = _read_routed_lists(spark, data_dir).join(lookups, "row_id", "left")
    # Add a placeholder row with a null route per list so that empty lists appear in the report.
    list_names = spark.range(1).select(
        F.explode(F.lit(list(LIST_NAMES))).alias("list_name")
    )
    route, failed = F.col("route"), F.col("failed")
    counts = (
        rows.unionByName(list_names, allowMissingColumns=True)
        .groupBy("list_name")
        .agg(
            F.count(route).alias("n_rows"),
            F.count_if(route == "done").alias("n_done"),
            F.count_if(route == "no_domain").alias("n_no_domain"),
            F.count_if((route == "todo") & failed.isNotNull()).alias("n_processed"),
            F.count_if((route == "todo") & failed.isNull()).alias("n_waiting"),
            F.count_if((route == "todo") & failed).alias("n_failed"),
        )
    )
    percent = _rounded_ratio(100 * F.col("n_processed"), F.col("n_rows"), 1)
    return counts.withColumn("percent_processed", percent)


def reconcile_lists_and_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outstanding or unnecessary work for every row ID in a list or log.

    ``needs_fetch``, ``needs_call`` and ``needs_retry`` show where a row resumes after an interruption.
    ``needless`` and ``unlisted`` flag calls for rows that needed none or are not in any list.
    """
    fetch_log, reply_log = read_logs(spark, data_dir)
    list_rows = _read_routed_lists(spark, data_dir).select(
        "row_id", F.struct("list_name", "route").alias("listing")
    )
    fetches = fetch_log.select(
        "row_id",
        "fetch_id",
        F.col("attempt").between(1, len(URL_PREFIXES)).alias("checked"),
    )
    combined = _union_all(
        list_rows,
        fetches.distinct(),
        reply_log.select("row_id", "reply_id").distinct(),
        resolve_calls(reply_log, carry=[]).select(
            "row_id", is_finished().alias("finished")
        ),
    )
    by_row = combined.groupBy("row_id").agg(
        F.min("listing").alias("listing"),
        F.count("fetch_id").alias("n_fetches"),
        F.count("reply_id").alias("n_tries"),
        F.count_if("checked").alias("n_checks"),
        F.max("finished").alias("finished"),
    )
    needs_work = F.col("listing.route") == "todo"
    state = (
        F.when(F.col("listing").isNull(), "unlisted")
        .when(~needs_work & (F.col("n_fetches") + F.col("n_tries") == 0), "skipped")
        .when(~needs_work, "needless")
        .when(F.col("n_checks") == 0, "needs_fetch")
        .when(F.col("finished").isNull(), "needs_call")
        .when(~F.col("finished"), "needs_retry")
        .otherwise("complete")
    )
    return by_row.select(
        "row_id", "listing.list_name", state.alias("work_state"), "n_fetches", "n_tries"
    )


def call_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency of each finished call in seconds, including retries and backoff."""
    calls = resolve_calls(
        read_table(spark, data_dir, "reply_log"), carry=["started", "ended"]
    )
    finished = calls.filter(is_finished()).select(
        "row_id", "outcome", "tries_used", "first_try.started", "ended"
    )
    return finished.withColumn(
        "seconds", _rounded_ratio(micros_between("started", "ended"), F.lit(SECOND), 2)
    )


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retry successes and backoff time per success, by the first attempt's failure route."""
    calls = resolve_calls(read_table(spark, data_dir, "reply_log"), carry=[])
    first_route = F.col("first_try.route")
    succeeded = F.col("outcome") == "ok"
    retried = calls.filter(is_finished() & ~first_route.isin(*TERMINAL_ROUTES))
    return retried.groupBy(first_route.alias("first_route")).agg(
        F.count("*").alias("n_calls"),
        F.count_if(succeeded).alias("n_answered"),
        F.count_if(succeeded & (F.col("tries_used") == DEFAULT_MAX_ATTEMPTS)).alias(
            "n_answered_last"
        ),
        F.try_divide(F.sum("backoff_seconds"), F.count_if(succeeded)).alias(
            "seconds_per_answer"
        ),
    )


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end, elapsed time and throughput of each run."""
    fetch_log, reply_log = read_logs(spark, data_dir)
    entries = _union_all(
        fetch_log.select(
            "run_name", "row_id", "fetch_id", F.col("fetched_at").alias("started")
        ),
        reply_log.select("run_name", "row_id", "reply_id", "started", "ended"),
    )
    runs = (
        entries.distinct()
        .groupBy("run_name")
        .agg(
            F.min(F.least("started", "ended")).alias("run_start"),
            F.max(F.greatest("started", "ended")).alias("run_end"),
            F.count("fetch_id").alias("n_fetches"),
            F.count("reply_id").alias("n_tries"),
            F.count_distinct("row_id").alias("n_rows"),
        )
    )
    elapsed = micros_between("run_start", "run_end") / SECOND
    return runs.select(
        "run_name",
        "run_start",
        "run_end",
        elapsed.alias("elapsed_seconds"),
        "n_fetches",
        "n_tries",
        "n_rows",
        F.try_divide(3600 * F.col("n_rows"), elapsed).alias("rows_per_hour"),
    )


def repeated_call_cost(
    spark: SparkSession, data_dir: str, places: int = 100
) -> DataFrame:
    """Return the top ``places`` domains by redundant calls, i.e. calls for rows after the first.

    This is what deduplicating lookups by domain would save. ``waste_share`` is relative to all
    redundant calls, including those for domains outside the ranking.
    """
    fetch_log, reply_log = read_logs(spark, data_dir)
    entries = _union_all(
        fetch_log.select(
            "domain", "row_id", "fetch_id", F.octet_length("body").alias("size")
        ),
        reply_log.select("domain", "row_id", "reply_id"),
    )
    by_row = (
        entries.distinct()
        .groupBy("domain", "row_id")
        .agg(
            F.count("fetch_id").alias("fetches"),
            F.count("reply_id").alias("tries"),
            F.sum(F.coalesce("size", F.lit(0))).alias("bytes"),
        )
    )
    avoidable_costs = [
        (F.sum(metric) - F.min_by(metric, "row_id")).alias(f"avoidable_{metric}")
        for metric in ("fetches", "tries", "bytes")
    ]
    by_domain = by_row.groupBy("domain").agg(
        F.count("*").alias("n_rows"), *avoidable_costs
    )
    redundant_calls = F.col("avoidable_fetches") + F.col("avoidable_tries")
    duplicates, metrics = materialize_with_metrics(
        by_domain.filter(F.col("n_rows") > 1), waste=F.sum(redundant_calls)
    )
    return top_rows(
        duplicates, [redundant_calls.desc(), F.col("domain")], places
    ).select(
        "domain",
        "place",
        *by_domain.columns[1:],
        (redundant_calls / F.lit(metrics["waste"])).alias("waste_share"),
    )


def api_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts by route and successes before the first quota error, per API key and run."""
    group_keys = ["key_name", "run_name"]
    route = F.col("route")
    started = F.col("started")
    attempts = classify_attempts_by_route(read_table(spark, data_dir, "reply_log"))
    attempts = materialize(
        attempts.select("reply_id", *group_keys, route, started).distinct()
    )
    first_quota_at = F.min(F.when(route == "quota", started))
    before_quota_error = F.coalesce(started < F.col("quota_at"), F.lit(True))
    return (
        with_group_aggregates(attempts, group_keys, "reply_id", quota_at=first_quota_at)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_tries"),
            *[F.count_if(route == name).alias(f"n_{name}") for name in ROUTES],
            first_quota_at.alias("first_quota_at"),
            F.count_if((route == "ok") & before_quota_error).alias("ok_before_quota"),
        )
    )


def quota_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each API key's quota errors into outages and report when the key recovered.

    Key cardinality is low, so attempts are pre-aggregated into time buckets and only the buckets
    are sorted. Buckets are ``OUTAGE_GAP`` wide, so all errors in one belong to the same outage.
    """
    started = F.col("started")
    is_quota_error = F.col("route") == "quota"
    attempts = classify_attempts_by_route(read_table(spark, data_dir, "reply_log"))
    attempts = materialize(
        attempts.select("key_name", "reply_id", "row_id", "route", started).distinct()
    )
    attempts = attempts.filter(F.col("route").isin("quota", "ok"))
    attempts = attempts.withColumn("slot", time_bucket(started, OUTAGE_GAP))
    buckets = attempts.groupBy("key_name", "slot").agg(
        F.min(F.when(is_quota_error, started)).alias("first_error"),
        F.max(F.when(is_quota_error, started)).alias("last_error"),
        F.min(F.when(~is_quota_error, started)).alias("first_ok"),
    )

    outage_attempts = attempts.join(
        materialize(_get_slot_outages(buckets)), ["key_name", "slot"]
    )
    errors_and_recoveries = outage_attempts.filter(
        is_quota_error | (started > F.col("last_error_at"))
    )
    return errors_and_recoveries.groupBy(
        "key_name", "first_error_at", "last_error_at"
    ).agg(
        F.count_if(is_quota_error).alias("n_tries"),
        F.count_distinct(F.when(is_quota_error, F.col("row_id"))).alias("n_rows"),
        F.least(
            F.min(F.when(~is_quota_error, started)), F.max_by("later_ok", "slot")
        ).alias("recovered_at"),
    )


def _get_slot_outages(buckets: DataFrame) -> DataFrame:
    """For each time bucket with errors, return its outage bounds and the first success in a later bucket."""
    key_window = Window.partitionBy("key_name").orderBy("slot")
    lookahead_window = key_window.orderBy(F.desc("slot")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    gap = micros_between(F.lag("last_error").over(key_window), "first_error")
    outage_window = Window.partitionBy("key_name", "first_error_at")
    return (
        buckets.withColumn("later_ok", F.min("first_ok").over(lookahead_window))
        .filter(F.col("first_error").isNotNull())
        .withColumn(
            "onset", F.when(gap.isNull() | (gap > OUTAGE_GAP), F.col("first_error"))
        )
        .withColumn("first_error_at", F.max("onset").over(key_window))
        .withColumn("last_error_at", F.max("last_error").over(outage_window))
        .select("key_name", "slot", "first_error_at", "last_error_at", "later_ok")
    )


def _read_routed_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union_all(
        *[
            add_result_columns(read_list(spark, data_dir, name)).select(
                "row_id", F.lit(name).alias("list_name"), row_route().alias("route")
            )
            for name in LIST_NAMES
        ]
    )


def _union_all(df: DataFrame, *others: DataFrame) -> DataFrame:
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def _rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two integers and round half away from zero, using decimals to avoid floating-point error."""
    return F.round(
        F.try_divide(numerator.cast("decimal(20,0)"), denominator), decimals
    ).cast("double")
