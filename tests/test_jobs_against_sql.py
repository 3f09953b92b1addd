"""Check that every job with an exact result matches its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from firmscope.plans import (
    answers,
    answers_sql,
    enrichment,
    enrichment_sql,
    incremental,
    incremental_sql,
    industries,
    industries_sql,
    ingest,
    ingest_sql,
    lists,
    lists_sql,
    quality,
    quality_sql,
    redirects,
    redirects_sql,
    repeats,
    repeats_sql,
    runs,
    runs_sql,
    segments,
    segments_sql,
    sites,
    sites_sql,
)
from firmscope.streaming import calls as call_streams
from firmscope.streaming import calls_sql as call_streams_sql
from firmscope.streaming import signups as signup_streams
from firmscope.streaming import sites as site_streams
from firmscope.streaming import sites_sql as site_streams_sql
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, fetched, listed, write_tables

JOBS = {
    enrichment.enrich_standard: enrichment_sql.ENRICHED_LIST,
    enrichment.enrich_evidence: enrichment_sql.AUDITED_LIST,
    enrichment.enrich_gapfill: enrichment_sql.ENRICHED_SIGNUPS,
    enrichment.enrich_once_per_domain: enrichment_sql.LIST_WITH_SHARED_RECORDS,
    enrichment.size_keyword_fallback: enrichment_sql.FILLED_SIZES,
    incremental.merge_records_into_list: incremental_sql.CHANGED_CELLS,
    incremental.upsert_domain_directory: incremental_sql.DOMAIN_DIRECTORY,
    lists.repair_domain_list: lists_sql.CLEANED_LIST,
    lists.export_list_csv: lists_sql.CSV_RECORDS,
    lists.reimport_list_csv: lists_sql.RENUMBERED_LIST,
    lists.route_rows: lists_sql.ROW_ROUTES,
    lists.list_completeness: lists_sql.COLUMN_COMPLETENESS,
    lists.audit_domain_spelling: lists_sql.MISSPELT_DOMAINS,
    lists.candidate_urls: lists_sql.CANDIDATE_URLS,
    ingest.ingest_fetch_log: ingest_sql.FETCH_LEDGER,
    ingest.ingest_reply_log: ingest_sql.REPLY_LEDGER,
    sites.classify_fetch_attempts: sites_sql.ATTEMPT_OUTCOMES,
    sites.extract_page_text: sites_sql.PAGE_TEXTS,
    sites.check_websites: sites_sql.WEBSITE_CHECKS,
    sites.crawl_page_snippets: sites_sql.CRAWL_SNIPPETS,
    sites.render_prompts: sites_sql.PROMPTS,
    sites.url_variant_yield: sites_sql.ADDRESS_YIELDS,
    sites.unreachable_reasons: sites_sql.UNREACHABLE_REASONS,
    sites.site_status_periods: sites_sql.STATUS_PERIODS,
    sites.placeholder_page_groups: sites_sql.PLACEHOLDER_GROUPS,
    answers.route_model_tries: answers_sql.ATTEMPT_ROUTES,
    answers.resolve_model_calls: answers_sql.CALL_OUTCOMES,
    answers.parse_model_records: answers_sql.MODEL_RECORDS,
    answers.failure_causes: answers_sql.FAILURE_CAUSES,
    answers.reply_key_drift: answers_sql.KEY_DRIFT,
    answers.echo_mismatches: answers_sql.ECHO_MISMATCHES,
    answers.rerun_until_settled: answers_sql.RESOLVED_RECORDS,
    runs.api_key_usage: runs_sql.KEY_USAGE,
    runs.quota_outages: runs_sql.QUOTA_OUTAGES,
    runs.run_progress: runs_sql.LIST_PROGRESS,
    runs.call_latency: runs_sql.CALL_LATENCIES,
    runs.retry_yield: runs_sql.RETRY_YIELDS,
    runs.run_durations: runs_sql.RUN_DURATIONS,
    runs.reconcile_lists_and_logs: runs_sql.WORK_STATES,
    runs.repeated_call_cost: runs_sql.WASTED_CALLS,
    quality.vocabulary_violations: quality_sql.VOCABULARY_VIOLATIONS,
    quality.cross_field_violations: quality_sql.CONTRADICTIONS,
    quality.confidence_bands: quality_sql.CONFIDENCE_BANDS,
    quality.publish_valid_records: quality_sql.PUBLISHING_DECISIONS,
    quality.size_source_accuracy: quality_sql.SIZE_ACCURACY,
    quality.recheck_queue: quality_sql.RECHECK_QUEUE,
    quality.confidence_calibration: quality_sql.CALIBRATION,
    repeats.repeated_domain_conflicts: repeats_sql.CATEGORY_CONFLICTS,
    repeats.domain_consensus: repeats_sql.DOMAIN_CONSENSUS,
    repeats.reuse_known_results: repeats_sql.KNOWN_RECORDS_AT_SIGNUP,
    segments.signup_segment_cube: segments_sql.SIGNUP_CUBE,
    segments.size_mix_by_category: segments_sql.SIZE_MIX,
    segments.mail_provider_share: segments_sql.PROVIDER_SHARES,
    quality.score_records_against_reviews: quality_sql.ANSWER_SCORES,
    industries.top_other_industries: industries_sql.TOP_INDUSTRIES,
    industries.unify_other_industries: industries_sql.UNIFIED_INDUSTRIES,
    redirects.follow_redirects: redirects_sql.LANDING_PAGES,
    redirects.domain_alias_groups: redirects_sql.ALIAS_GROUPS,
    signup_streams.stream_enrich_signups: enrichment_sql.ENRICHED_SIGNUPS,
    site_streams.stream_site_status: site_streams_sql.SITE_STATUS,
    site_streams.stream_domain_status_upsert: site_streams_sql.DOMAIN_STATUS,
    call_streams.stream_model_calls: answers_sql.CALL_OUTCOMES,
    call_streams.stream_join_logs: call_streams_sql.RESPONSE_ANSWER_PAIRS,
    call_streams.stream_quota_windows: call_streams_sql.QUOTA_WINDOWS,
}
EXPECTED_ROW_COUNTS_ON_EMPTY_INPUT = {
    lists.list_completeness: 11,
    sites.url_variant_yield: 4,
    runs.run_progress: 2,
    segments.size_mix_by_category: 12,
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", JOBS)
def test_job_on_sample_edge_case_and_empty_tables(
    spark, large_plans, sample_dir, awkward_dir, empty_dir, job
):
    def run_and_compare(session, data_dir):
        return assert_matches_sql(job(session, data_dir), data_dir, JOBS[job])

    # Jobs this small leave most cores idle, so run all three concurrently.
    with ThreadPoolExecutor() as pool:
        sample_future = pool.submit(run_and_compare, spark, sample_dir)
        edge_case_future = pool.submit(run_and_compare, large_plans, awkward_dir)
        empty_future = pool.submit(lambda: job(spark, empty_dir).collect())
    assert sample_future.result() > 0
    assert edge_case_future.result() > 0
    assert len(empty_future.result()) == EXPECTED_ROW_COUNTS_ON_EMPTY_INPUT.get(job, 0)


@pytest.mark.parametrize(
    "job",
    [
        sites.render_prompts,
        quality.vocabulary_violations,
        quality.publish_valid_records,
        repeats.domain_consensus,
        segments.size_mix_by_category,
    ],
)
def test_handles_edge_case_vocabulary_and_no_prompt_profiles(spark, tables, job):
    values = [
        ("company_size", "solo", 2),
        ("company_size", "500+", 2),
        ("company_size", "Unknown", 1),
    ]
    values += [("website", "nan", 1), ("colour", "Other", 1)]
    vocabulary = [
        dict(zip(("field_name", "allowed_value", "sort_no"), value)) for value in values
    ]
    data_dir = tables(
        **generate_edge_case_tables(seed=5)
        | {"vocabulary": vocabulary, "prompt_profiles": []}
    )
    assert_matches_sql(job(spark, data_dir), data_dir, JOBS[job])


@pytest.mark.parametrize(
    "job",
    [
        quality.vocabulary_violations,
        quality.publish_valid_records,
        repeats.domain_consensus,
        segments.size_mix_by_category,
    ],
)
def test_handles_large_vocabulary(spark, tables, job):
    vocabulary = [
        {"field_name": "category", "allowed_value": f"kind {n}", "sort_no": n}
        for n in range(3000)
    ]
    data_dir = tables(
        domain_list=[listed(n, f"{n % 3}.test", f"kind {500 * n}") for n in range(9)],
        vocabulary=vocabulary,
    )
    assert assert_matches_sql(job(spark, data_dir), data_dir, JOBS[job]) > 0


def test_renders_prompts_when_profiles_exceed_single_plan_limit(spark, tables):
    profiles = [
        {"profile_name": str(n), "snippet_len": n, "prompt_template": "{text}!"}
        for n in range(105)
    ]
    data_dir = tables(
        domain_list=[listed(1, "a.test")],
        fetch_log=[fetched(1)],
        prompt_profiles=profiles,
    )
    assert (
        assert_matches_sql(
            sites.render_prompts(spark, data_dir), data_dir, sites_sql.PROMPTS
        )
        == 105
    )


def test_finds_all_conflicts_when_domain_categories_exceed_block_size(spark, tables):
    data_dir = tables(
        domain_list=[listed(n, "hot.test", f"kind {n % 150}") for n in range(400)]
    )
    result_df = repeats.repeated_domain_conflicts(spark, data_dir)
    assert (
        assert_matches_sql(result_df, data_dir, repeats_sql.CATEGORY_CONFLICTS)
        == 150 * 149 // 2
    )


def test_sql_comparison_detects_changed_value_and_missing_row(spark, sample_dir):
    routes_df = lists.route_rows(spark, sample_dir)
    for bad_df in (
        routes_df.replace("no_domain", "todo"),
        routes_df.orderBy("row_id").limit(routes_df.count() - 1),
    ):
        with pytest.raises(AssertionError):
            assert_matches_sql(bad_df, sample_dir, lists_sql.ROW_ROUTES)
