"""Enrichment: build records from the fetch and reply logs and apply them to a list's pending rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.functions.binding import bind_once
from firmscope.functions.cells import quoted_col
from firmscope.functions.prompts import render_prompt
from firmscope.functions.text import contains_any, snippet
from firmscope.operators.calls import DEFAULT_MAX_ATTEMPTS, finished_answers
from firmscope.operators.groups import salted_lookup
from firmscope.operators.lists import needs_lookup, prepare_list, get_todo_rows
from firmscope.operators.sites import (
    attach_page_facts,
    attach_site_text,
    resolve_sites,
    site_text,
)
from firmscope.profiles import STANDARD, Profile
from firmscope.record import ANSWER_COLUMNS, RESULT_COLUMNS, SITE_COLUMNS


def enrich(
    list_df: DataFrame,
    fetch_log: DataFrame,
    reply_log: DataFrame,
    profile: Profile = STANDARD,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
) -> DataFrame:
    """Clean the list, populate the eight result columns from the logs and add a ``processed`` flag.

    ``list_df`` requires ``domain`` and a unique ``row_id``; other columns are passed through. A row
    is processed if it is pending, has a domain, and the logs contain its website check and a
    finished model call. All joins are on ``row_id``, so a frequent domain causes no skew. A profile
    with ``audit`` adds ``prompt`` and ``json_span``.
    """
    lookups = build_lookup_records(fetch_log, reply_log, max_attempts)
    if profile.size_rules or profile.audit:
        # Both options read page text, so limit that work to the rows in this list.
        lookups = lookups.join(get_todo_rows(list_df), "row_id")
    finalize = audit_records if profile.audit else finish_records
    return apply_records(prepare_list(list_df), finalize(lookups, fetch_log, profile))


def build_lookup_records(
    fetch_log: DataFrame, reply_log: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS
) -> DataFrame:
    """Return the result columns for every ``row_id`` with a website check and a finished call."""
    sites = resolve_sites(fetch_log).select("row_id", "fetch_id", *SITE_COLUMNS)
    answers = finished_answers(reply_log, max_attempts)
    return answers.select("row_id", "failed", "json_span", *ANSWER_COLUMNS).join(
        sites, "row_id"
    )


def finish_records(
    lookups: DataFrame, fetch_log: DataFrame, profile: Profile, *carry: str
) -> DataFrame:
    """Apply the profile to lookups and select ``row_id``, the eight result columns and ``carry``."""
    projected = lookups.select(
        *dict.fromkeys(("row_id", "fetch_id", "failed", *RESULT_COLUMNS, *carry))
    )
    return resolve_company_sizes(projected, fetch_log, profile).select(
        "row_id", *RESULT_COLUMNS, *carry
    )


def audit_records(
    lookups: DataFrame, fetch_log: DataFrame, profile: Profile, *carry: str
) -> DataFrame:
    """Like ``finish_records``, but add ``prompt`` and ``json_span``. Lookups must have ``domain``."""
    records = resolve_company_sizes(lookups, fetch_log, profile)
    return attach_site_text(records, fetch_log).select(
        "row_id",
        *RESULT_COLUMNS,
        *carry,
        render_prompt(profile).alias("prompt"),
        "json_span",
    )


def resolve_company_sizes(
    lookups: DataFrame, fetch_log: DataFrame, profile: Profile
) -> DataFrame:
    """Set ``company_size`` according to the profile and add ``model_size`` and ``size_source``.

    Site text is extracted only for the few answers that leave the size unknown.
    """
    failed = F.col("failed")
    size = F.col("company_size")
    with_sizes = lookups.withColumns(
        {
            "model_size": size,
            "company_size": F.when(failed, profile.failure_size).otherwise(size),
            "size_source": F.when(failed, "failure").otherwise("model"),
        }
    )
    rules = profile.size_rules
    if rules is None:
        return with_sizes

    def match_first_rule(text: Column) -> Column:
        matches = [
            F.when(contains_any(text, keywords), size_label)
            for size_label, keywords in rules.keywords
        ]
        return F.coalesce(*matches, F.lit(None).cast("string"))

    needs_size = ~failed & F.col("model_size").isin(*rules.unanswered).eqNullSafe(True)
    text = F.lower(snippet(site_text(), profile.snippet_len))
    match = F.col("match")
    size_source = (
        F.when(match.isNotNull(), "keyword")
        .when(needs_size, "default")
        .otherwise(F.col("size_source"))
    )
    return (
        attach_page_facts(
            with_sizes,
            fetch_log,
            only=needs_size,
            match=bind_once(text, match_first_rule),
        )
        .withColumn(
            "company_size", F.coalesce(match, F.when(needs_size, rules.default), size)
        )
        .withColumn("size_source", size_source)
        .select(*with_sizes.columns)
    )


def apply_records(prepared_list: DataFrame, records: DataFrame) -> DataFrame:
    """Update the list rows that need a lookup from ``records``, which has one row per ``row_id``.

    All eight result columns are replaced together, so a new null overwrites an old value. Any extra
    columns in ``records`` are appended after ``processed``.
    """
    fields = [name for name in records.columns if name != "row_id"]
    record_structs = records.select("row_id", F.struct(*fields).alias("_record"))
    return _apply_record(
        prepared_list.join(record_structs, "row_id", "left"), prepared_list.columns
    )


def enrich_by_domain(
    list_df: DataFrame,
    fetch_log: DataFrame,
    reply_log: DataFrame,
    profile: Profile = STANDARD,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
) -> DataFrame:
    """Like ``enrich``, but all pending rows of a domain share the record of ``source_row_id``.

    The source is the domain's first looked-up row with a successful call, or its first if all failed.
    """
    todo_rows = get_todo_rows(list_df)
    lookups = (
        build_lookup_records(fetch_log, reply_log, max_attempts)
        .drop("json_span")
        .join(todo_rows, "row_id")
    )
    record = F.struct(*RESULT_COLUMNS, F.col("row_id").alias("source_row_id"))
    best_record = F.min_by(record, F.struct("failed", "row_id")).alias("_record")
    domain_records = (
        resolve_company_sizes(lookups, fetch_log, profile)
        .groupBy("domain")
        .agg(best_record)
    )
    prepared_list = prepare_list(list_df)
    return _apply_record(
        salted_lookup(prepared_list, domain_records, "domain", "row_id"),
        prepared_list.columns,
    )


def get_prompt_inputs(todo_rows: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Return the ``todo_rows`` that have a website check, with the columns needed to render a prompt."""
    sites = resolve_sites(fetch_log).select("row_id", "fetch_id", "website_status")
    return attach_site_text(todo_rows.join(sites, "row_id"), fetch_log)


def _apply_record(joined: DataFrame, list_columns: list[str]) -> DataFrame:
    """Update the list rows that need a lookup from their joined ``_record`` struct."""
    record = F.col("_record")
    processed = F.col("processed")
    extra_columns = [
        name
        for name in joined.schema["_record"].dataType.names
        if name not in RESULT_COLUMNS
    ]

    def update_column(name: str) -> Column:
        if name not in RESULT_COLUMNS:
            return quoted_col(name)
        return F.when(processed, record[name]).otherwise(F.col(name)).alias(name)

    return joined.withColumn("processed", record.isNotNull() & needs_lookup()).select(
        *[
            update_column(name)
            for name in list_columns
            if name not in ("processed", *extra_columns)
        ],
        processed,
        *[F.when(processed, record[name]).alias(name) for name in extra_columns],
    )
