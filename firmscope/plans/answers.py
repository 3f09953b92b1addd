"""Model response jobs: classify attempts, resolve calls, and parse and validate answers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmscope.functions.cells import is_pending
from firmscope.functions.strict_json import (
    has_key,
    is_string_field,
    is_object,
    key_types,
    json_skeleton,
    parse_fields,
)
from firmscope.functions.urls import drop_www, normalize_domain
from firmscope.operators.calls import (
    CALL_COLUMNS,
    DEFAULT_MAX_ATTEMPTS,
    finished_answers,
    is_finished,
    parse_answers,
    resolve_calls,
    classify_attempts_by_route,
)
from firmscope.operators.enrichment import build_lookup_records
from firmscope.operators.groups import with_group_aggregates
from firmscope.operators.lists import needs_lookup, prepare_list
from firmscope.operators.sites import resolve_sites
from firmscope.record import ANSWER_COLUMNS
from firmscope.sources.scratch import materialize
from firmscope.sources.tables import read_list, read_logs, read_table

EXPECTED_KEYS = ["domain", *ANSWER_COLUMNS]


def route_model_tries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated attempts, each with its route and the JSON extracted from its reply."""
    attempts = classify_attempts_by_route(read_table(spark, data_dir, "reply_log"))
    return attempts.select(
        "reply_id", "row_id", "attempt", "route", "json_span"
    ).distinct()


def resolve_model_calls(
    spark: SparkSession, data_dir: str, tries: int = DEFAULT_MAX_ATTEMPTS
) -> DataFrame:
    """Aggregate each row's attempts into one outcome, with its API key rotations and backoff time."""
    calls = resolve_calls(read_table(spark, data_dir, "reply_log"), tries)
    return calls.select("row_id", *CALL_COLUMNS)


def parse_model_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each finished call's answer into a typed record, using default values on failure."""
    answers = finished_answers(read_table(spark, data_dir, "reply_log"))
    return answers.select("row_id", "failed", *ANSWER_COLUMNS)


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, attempts and backoff time by failure cause and website status.

    The cause is the call's outcome, ``invalid_json``, ``bad_confidence``, ``no_category`` for a
    valid answer that leaves the row pending, or ``none``.
    """
    fetch_log, reply_log = read_logs(spark, data_dir)
    calls = parse_answers(resolve_calls(reply_log))
    cause = F.coalesce(
        "failure",
        F.when(is_pending(F.col("category")), "no_category").otherwise("none"),
    )
    status = F.coalesce("website_status", F.lit("unchecked"))
    cause_stats = (
        calls.join(resolve_sites(fetch_log), "row_id", "left")
        .groupBy(cause.alias("cause"), status.alias("website_status"))
        .agg(
            F.count("*").alias("n_calls"),
            F.sum("tries_used").alias("n_tries"),
            F.sum("backoff_seconds").alias("backoff_seconds"),
        )
    )
    calls_per_status = F.sum("n_calls").over(Window.partitionBy("website_status"))
    return cause_stats.withColumn("status_share", F.col("n_calls") / calls_per_status)


def reply_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON keys and value types in each run's valid answers.

    Detects schema drift in the model's output early. A missing expected key has the type
    ``absent``, and ``run_share`` is the fraction of the run's valid answers.
    """
    attempts = classify_attempts_by_route(read_table(spark, data_dir, "reply_log"))
    shape = F.col("shape")
    types = F.col("types")
    key = F.col("json_key")
    # JSON shapes have low cardinality, so aggregate first and parse each shape instead of each answer.
    shapes = attempts.select(
        "reply_id", "run_name", json_skeleton(F.col("json_span")).alias("shape")
    ).distinct()
    shapes = shapes.groupBy("run_name", shape).count()
    typed_shapes = shapes.withColumn(
        "types", F.when(is_object(shape, parse_fields(shape, [])), key_types(shape))
    )

    keys = typed_shapes.withColumn(
        "json_key", F.explode(F.array_union(types["key"], F.lit(EXPECTED_KEYS)))
    )
    last_member = F.try_element_at(
        F.filter(types, lambda member: member["key"] == key), F.lit(-1)
    )
    json_type = F.coalesce(last_member["type"], F.lit("absent"))
    counts = keys.groupBy("run_name", "json_key", json_type.alias("json_type"))
    counts = materialize(counts.agg(F.sum("count").alias("n_replies")))
    # Every answer is counted exactly once per expected key, so any one of them gives the run total.
    totals = counts.filter(F.col("json_key") == EXPECTED_KEYS[0]).groupBy("run_name")
    return counts.join(
        totals.agg(F.sum("n_replies").alias("total")), "run_name"
    ).select(
        "run_name",
        "json_key",
        "json_type",
        F.col("json_key").isin(EXPECTED_KEYS).alias("expected"),
        "n_replies",
        (F.col("n_replies") / F.col("total")).alias("run_share"),
    )


def echo_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted answers whose ``domain`` field does not match the requested domain.

    Such an answer may describe another company. ``kind`` is ``absent``, ``not_text``, ``spelling``
    if only case, surrounding whitespace or ``www.`` differ, or ``different``.
    """
    calls = resolve_calls(
        read_table(spark, data_dir, "reply_log"), carry=["json_span", "domain"]
    )
    json_span = F.col("json_span")
    answer = F.col("answer")
    domain = F.col("domain")
    echoed_domain = answer["domain"]
    mismatch_kind = (
        F.when(~is_object(json_span, answer), None)
        .when(echoed_domain.isNull() & ~has_key(json_span, "domain"), "absent")
        .when(~is_string_field(json_span, answer, "domain"), "not_text")
        .when(echoed_domain == domain, None)
        .when(
            drop_www(normalize_domain(echoed_domain))
            == drop_www(normalize_domain(domain)),
            "spelling",
        )
        .otherwise("different")
    )
    # The explode blocks predicate pushdown through the projection, so answers are parsed only once.
    parsed = calls.withColumn("answer", parse_fields(json_span, ["domain"]))
    mismatches = parsed.withColumn("kind", F.explode(F.array(mismatch_kind))).filter(
        F.col("kind").isNotNull()
    )
    echoed_text = F.when(F.col("kind") != "not_text", echoed_domain)
    return mismatches.select("row_id", domain, echoed_text.alias("echoed"), "kind")


def rerun_until_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rerun passes to each pending row, stopping at the first pass that assigns a category.

    No iteration is needed: a row's result comes from its last finished pass, ignoring any
    passes after the first one that resolved it.
    """
    first_pass = build_lookup_records(*read_logs(spark, data_dir)).withColumn(
        "pass_no", F.lit(1)
    )
    reruns = read_table(spark, data_dir, "rerun_log").filter(F.col("pass_no") >= 2)
    calls = resolve_calls(reruns, keys=["row_id", "pass_no"], entry_id="rerun_id")
    columns = "row_id", "pass_no", *ANSWER_COLUMNS
    passes = first_pass.select(*columns).union(
        parse_answers(calls.filter(is_finished())).select(*columns)
    )

    pass_no = F.col("pass_no")
    is_resolved = ~is_pending(F.col("category"))
    passes = with_group_aggregates(
        materialize(passes),
        ["row_id"],
        "pass_no",
        settled_in=F.min(F.when(is_resolved, pass_no)),
    )
    latest_records = (
        passes.filter(pass_no <= F.coalesce("settled_in", pass_no))
        .groupBy("row_id")
        .agg(
            F.max_by(F.struct(*ANSWER_COLUMNS), pass_no).alias("record"),
            F.count("*").cast("int").alias("n_passes"),
            F.max(pass_no).alias("last_pass"),
        )
    )
    pending_rows = prepare_list(
        read_list(spark, data_dir, "domain_list").filter(needs_lookup())
    )
    return (
        pending_rows.join(latest_records, "row_id", "left")
        .withColumn("record", F.coalesce("record", F.struct(*ANSWER_COLUMNS)))
        .select(
            "row_id",
            "record.*",
            F.coalesce("n_passes", F.lit(0)).alias("n_passes"),
            "last_pass",
        )
        .withColumn("settled", is_resolved)
    )
