"""Report tests on small inputs with hand-computed expected rows, covering ties, nulls and boundary values."""

from datetime import date

from pytest import approx

from firmscope.plans import answers, industries, quality, repeats, runs, segments, sites
from tests.support import (
    at,
    fetched,
    listed,
    make_lookup_logs,
    make_reply,
    make_signup,
    collect_tuples,
)

VALID_LABELS = {
    "company_size": "solo",
    "email_provider": "No",
    "website": "no_info",
    "confidence": "100",
}


def make_review(review_id: int, domain: str, **labels) -> dict:
    return {
        "review_id": review_id,
        "industry_review_id": review_id,
        "domain": domain,
        "reviewed_at": at(),
    } | labels


def test_run_progress_rounds_half_up_and_includes_empty_lists(spark, tables):
    rows = [
        listed(0, "a"),
        listed(1, "a"),
        listed(2, "N/A"),
        *[listed(n, "a", "Other") for n in range(3, 16)],
    ]
    data_dir = tables(
        domain_list=rows, **make_lookup_logs({0: {"confidence": None}, 3: {}})
    )
    assert collect_tuples(runs.run_progress(spark, data_dir)) == [
        ("domain_list", 16, 13, 1, 1, 1, 1, 6.3),
        ("signups", 0, 0, 0, 0, 0, 0, None),
    ]


def test_reconciliation_assigns_each_processing_state(spark, tables):
    duplicate = fetched(6)
    data_dir = tables(
        domain_list=[
            listed(1, None),
            listed(2, "a", "Other"),
            listed(3, "a"),
            listed(4, "a"),
            listed(5, "a"),
        ],
        signups=[make_signup(6, "a")],
        fetch_log=[
            fetched(0),
            fetched(2),
            fetched(3, 5),
            fetched(4),
            fetched(5),
            duplicate,
            duplicate,
        ],
        reply_log=[make_reply(5, error_text="429"), make_reply(6, error_text="500")],
    )
    assert collect_tuples(runs.reconcile_lists_and_logs(spark, data_dir)) == [
        (0, None, "unlisted", 1, 0),
        (1, "domain_list", "skipped", 0, 0),
        (2, "domain_list", "needless", 1, 0),
        (3, "domain_list", "needs_fetch", 1, 0),
        (4, "domain_list", "needs_call", 1, 0),
        (5, "domain_list", "needs_retry", 1, 1),
        (6, "signups", "complete", 1, 1),
    ]


def test_call_latency_spans_used_attempts_and_rounds_half_away_from_zero(spark, tables):
    log = [
        make_reply(1, 1, ""),
        make_reply(1, 2, {}, ended=at(milliseconds=1005)),
        make_reply(1, 3, {}, ended=at(9)),
    ]
    log += [
        make_reply(2, 1, {}, ended=at(milliseconds=-5)),
        make_reply(3, error_text="500", ended=None),
        make_reply(4, 1, ""),
    ]
    actual = collect_tuples(
        runs.call_latency(spark, tables(reply_log=log)),
        "row_id",
        "outcome",
        "tries_used",
        "seconds",
    )
    assert actual == [(1, "ok", 2, 1.01), (2, "ok", 1, -0.01), (3, "fatal", 1, None)]


def test_retry_yield_counts_recoveries_by_initial_error(spark, tables):
    log = [make_reply(row_id, 1, error_text="429") for row_id in (1, 2, 3)] + [
        make_reply(1, 2, {}),
        make_reply(2, 2, ""),
        make_reply(2, 3, {}),
    ]
    log += [
        make_reply(4, 1, ""),
        make_reply(4, 2, error_text="500"),
        make_reply(5, 1, {}),
    ]
    assert collect_tuples(runs.retry_yield(spark, tables(reply_log=log))) == [
        ("empty", 1, 0, 0, None),
        ("quota", 2, 2, 1, 70),
    ]


def test_run_duration_spans_earliest_to_latest_event_time(spark, tables):
    duplicate = fetched(1, fetched_at=at(20), logged_at=at(days=3))
    data_dir = tables(
        fetch_log=[duplicate, duplicate],
        reply_log=[
            make_reply(2, ended=at(-10)),
            make_reply(1, run_name="short", ended=None),
        ],
    )
    assert collect_tuples(runs.run_durations(spark, data_dir)) == [
        ("night-1", at(-10), at(20), 1800, 1, 1, 2, 4),
        ("short", at(), at(), 0, 0, 1, 1, None),
    ]


def test_repeated_call_cost_counts_calls_after_first_row_per_domain(spark, tables):
    data_dir = tables(
        fetch_log=[
            fetched(1),
            fetched(2, body="é"),
            fetched(4, domain="b"),
            fetched(5, domain="b", body=None),
            fetched(9, domain="d"),
        ],
        reply_log=[make_reply(row_id, domain="c") for row_id in (6, 7, 8)],
    )
    assert collect_tuples(runs.repeated_call_cost(spark, data_dir, places=2)) == [
        ("a.test", 2, 2, 1, 0, 2, 0.25),
        ("c", 1, 3, 0, 2, 0, 0.5),
    ]


def test_api_key_usage_counts_successes_strictly_before_quota_error(spark, tables):
    log = [
        make_reply(1, 1, {}),
        make_reply(2, 1, {}, started=at(1)),
        make_reply(3, 4, error_text="quota", started=at(1)),
    ]
    log += [
        make_reply(4, 1, reply, key_name="second") for reply in ({}, "", "403", "prose")
    ]
    assert collect_tuples(runs.api_key_usage(spark, tables(reply_log=log + log))) == [
        ("first", "night-1", 3, 2, 1, 0, 0, 0, at(1), 1),
        ("second", "night-1", 4, 1, 0, 1, 1, 1, None, 1),
    ]


def test_gap_of_exactly_five_minutes_does_not_split_outage(spark, tables):
    after_gap = at(14, microseconds=1)
    log = [
        make_reply(1, error_text="429", started=started)
        for started in (at(4), at(9), after_gap)
    ]
    log += [
        make_reply(2, 1, {}, started=started) for started in (at(6), at(9), after_gap)
    ]
    assert collect_tuples(runs.quota_outages(spark, tables(reply_log=log))) == [
        ("first", at(4), at(9), 2, 1, after_gap),
        ("first", after_gap, after_gap, 1, 1, None),
    ]


def test_reports_out_of_vocabulary_values(spark, tables):
    rows = [
        listed(1, "a", "Other", **VALID_LABELS),
        listed(2, "a", "other", **VALID_LABELS),
        listed(3, "a", "Unknown"),
    ]
    rows += [
        listed(n, "a", "Other", **VALID_LABELS | {"website": rating})
        for n, rating in ((4, "N/A"), (5, None))
    ]
    violations_df = quality.vocabulary_violations(spark, tables(domain_list=rows))
    assert collect_tuples(violations_df) == [
        ("category", "other", 1, 2, 0.25),
        ("website", None, 2, 4, 0.5),
    ]


def test_reports_each_cross_field_violation(spark, tables):
    rows = [
        listed(
            1,
            "a",
            "Other",
            other_industry_category="N/A",
            website_status="unreachable",
            website="no_info",
        ),
        listed(
            2,
            None,
            "Healthcare",
            other_industry_category=" ",
            website_status="reachable",
            website="unreachable",
        ),
        listed(3, "a", "Healthcare", website_status="unreachable"),
    ]
    assert collect_tuples(
        quality.cross_field_violations(spark, tables(domain_list=rows))
    ) == [
        (1, "other_missing", "a"),
        (1, "rated_though_down", "a"),
        (2, "other_unexpected", None),
        (2, "unrated_though_up", None),
    ]


def test_confidence_band_boundaries(spark, tables):
    scores = ["101", "100", "90", "89.9", "70", "40", "39", "high"]
    rows = [listed(n, "a", "Other", confidence=score) for n, score in enumerate(scores)]
    assert collect_tuples(
        quality.confidence_bands(spark, tables(domain_list=rows))
    ) == [
        (None, "invalid", 1, 101, 0.125),
        (None, "low", 1, 40, 0.125),
        (None, "moderate", 2, 79.5, 0.25),
        (None, "very_confident", 2, 95, 0.25),
        (None, "very_low", 2, 19.5, 0.25),
    ]


def test_calibration_uses_latest_record_and_latest_label(spark, tables):
    rows = [
        listed(1, "a", "X", confidence="10"),
        listed(2, "a", "X", confidence="90"),
        listed(3, "b", "X", confidence="100"),
    ]
    reviews = [
        make_review(1, "a", category="Y"),
        make_review(2, "a", category="X"),
        make_review(3, "a"),
        make_review(4, "b", category="x"),
    ]
    calibration_df = quality.confidence_calibration(
        spark, tables(domain_list=[*rows, listed(4, "c", "X")], domain_reviews=reviews)
    )
    assert collect_tuples(calibration_df) == [
        ("very_confident", 2, 1, 0.5, 95, approx(0.505))
    ]


def test_computes_precision_and_recall_per_value(spark, tables):
    industry_by_domain = {"a": "Farming", "b": "farmin", "c": " farming", "d": "N/A"}
    labels = [("a", "FARMING"), ("a", " "), ("b", "farming"), ("d", "boat  tours")]
    data_dir = tables(
        domain_list=[
            listed(ord(domain), domain, "Other", other_industry_category=text)
            for domain, text in industry_by_domain.items()
        ],
        domain_reviews=[
            make_review(1, "a", category="Other"),
            make_review(2, "b", category="X"),
            make_review(3, "z", category="X"),
        ],
        industry_reviews=[
            make_review(n, domain, other_industry_category=text)
            for n, (domain, text) in enumerate(labels)
        ],
    )
    assert collect_tuples(quality.score_records_against_reviews(spark, data_dir)) == [
        ("category", "Other", 2, 1, 1, 0.5, 1),
        ("category", "X", 0, 1, 0, None, 0),
        ("other_industry_category", None, 1, 0, 0, 0, None),
        ("other_industry_category", "boat tours", 0, 1, 0, None, 0),
        ("other_industry_category", "farming", 2, 2, 2, 1, 1),
    ]


def test_company_size_accuracy_is_grouped_by_source(spark, tables):
    logs = make_lookup_logs(
        {
            1: {"company_size": "500+"},
            2: {"company_size": "solo"},
            3: {},
            4: {"confidence": []},
        }
    )
    data_dir = tables(
        signups=[make_signup(n, "a") for n in range(1, 5)],
        domain_reviews=[make_review(1, "a", company_size="500+")],
        **logs
    )
    assert collect_tuples(quality.size_source_accuracy(spark, data_dir)) == [
        ("default", 1, 0, 5),
        ("failure", 1, 0, 6),
        ("model", 1, 1, 0),
    ]


def test_publishes_only_valid_records(spark, tables):
    rows = [
        listed(1, "a", "Healthcare", **VALID_LABELS),
        listed(2, "nan", "Other", **VALID_LABELS | {"confidence": "101"}),
    ]
    data_dir = tables(
        domain_list=[*rows, listed(3, "a"), listed(4, "a")],
        **make_lookup_logs({3: VALID_LABELS | {"category": None}})
    )
    assert collect_tuples(quality.publish_valid_records(spark, data_dir)) == [
        (1, "a", "Healthcare", [], True),
        (2, None, "Other", ["confidence", "domain", "other_missing"], False),
        (3, "a", None, ["category"], False),
    ]


def test_recheck_queue_flags_site_recovery_only_after_later_fetch(spark, tables):
    unreachable_fields = {
        "website_status": "unreachable",
        "company_size": "solo",
        "confidence": "70",
    }
    data_dir = tables(
        domain_list=[
            listed(1, "a", "X", **unreachable_fields),
            listed(2, "b", "X", **unreachable_fields),
            listed(3, "c", "X", confidence="69"),
        ],
        fetch_log=[
            fetched(8, domain="a"),
            fetched(9, domain="b", fetched_at=at(microseconds=1)),
        ],
    )
    assert collect_tuples(quality.recheck_queue(spark, data_dir)) == [
        ("b", 2, 70, ["site_back"]),
        ("c", 3, 69, ["low_confidence", "no_size"]),
    ]


def test_segment_cube_distinguishes_subtotals_from_null_countries(spark, tables):
    logs = make_lookup_logs(
        {
            1: {"confidence": 10},
            2: {"confidence": 30, "email_provider": None},
            3: {"email_provider": "Yes"},
        }
    )
    data_dir = tables(
        signups=[
            make_signup(1, "a"),
            make_signup(2, "a", country=None),
            make_signup(3, "b"),
            make_signup(4, "c"),
        ],
        **logs
    )
    cube_df = segments.signup_segment_cube(spark, data_dir)
    assert cube_df.count() == 12
    assert collect_tuples(cube_df.filter("summed_over % 4 = 3")) == [
        (3, None, None, None, 1, 1, 30),
        (3, "Peru", None, None, 1, 1, 10),
        (7, None, None, None, 2, 1, 20),
    ]


def test_size_mix_counts_each_domain_once(spark, tables):
    rows = [
        listed(1, "a", "Other", company_size="solo"),
        listed(2, "a", "Other", company_size="500+"),
        listed(3, "b", "other"),
    ]
    size_mix = collect_tuples(
        segments.size_mix_by_category(spark, tables(domain_list=rows))
    )
    assert len(size_mix) == 12
    assert [row for row in size_mix if row[-1]] == [
        (None, *[0] * 8, 1, 1),
        ("Other", *[0] * 7, 1, 0, 1),
    ]


def test_mail_provider_share_rolling_window_spans_four_calendar_weeks(spark, tables):
    signup_times = {1: at(microseconds=-1), 2: at(), 3: at(days=21), 4: at(days=28)}
    logs = make_lookup_logs(
        {
            1: {"email_provider": "Yes"},
            2: {"email_provider": "No"},
            3: {"email_provider": "yes"},
        }
    )
    data_dir = tables(
        signups=[
            make_signup(row_id, "a", signed_up_at=time)
            for row_id, time in signup_times.items()
        ],
        **logs
    )
    assert collect_tuples(segments.mail_provider_share(spark, data_dir)) == [
        ("Peru", date(2025, 2, 24), 1, 1, 0, 1, 1),
        ("Peru", date(2025, 3, 3), 1, 0, 1, 0, 0.5),
        ("Peru", date(2025, 3, 24), 1, 0, 0, None, 0),
        ("Peru", date(2025, 3, 31), 1, 0, 0, None, None),
    ]


def test_reports_each_failure_cause(spark, tables):
    replies = [
        "",
        "prose",
        "{broken}",
        {"confidence": "85%"},
        {"category": " Unknown "},
        {"category": "Other"},
    ]
    data_dir = tables(
        reply_log=[make_reply(n, 1, reply) for n, reply in enumerate(replies)],
        fetch_log=[fetched(4), fetched(5)],
    )
    assert collect_tuples(answers.failure_causes(spark, data_dir)) == [
        ("bad_confidence", "unchecked", 1, 1, 0, 0.25),
        ("fatal", "unchecked", 1, 1, 0, 0.25),
        ("invalid_json", "unchecked", 1, 1, 0, 0.25),
        ("no_category", "reachable", 1, 1, 0, 0.5),
        ("none", "reachable", 1, 1, 0, 0.5),
        ("waiting", "unchecked", 1, 1, 20, 0.25),
    ]


def test_url_variant_yield_ignores_attempts_after_first_response(spark, tables):
    log = [
        fetched(1, 1, None),
        fetched(1, 2),
        fetched(2, 1, 404),
        fetched(2, 1),
        fetched(2, 3),
        fetched(3, 5),
    ]
    yield_df = sites.url_variant_yield(spark, tables(fetch_log=log))
    assert collect_tuples(yield_df) == [
        (1, 2, 1, 0, 0),
        (2, 1, 1, 1, 0.5),
        (3, 0, 0, 0, 0.5),
        (4, 0, 0, 0, 0.5),
    ]


def test_unreachable_reason_group_boundaries(spark, tables):
    log = [
        fetched(1),
        fetched(2, 1, 399, content_type=None),
        fetched(3, 1, 400),
        fetched(4, 1, 499),
    ]
    log += [
        fetched(5, 1, 500, run_name="b"),
        fetched(6, 1, 404, run_name="b"),
        fetched(7, 1, None, run_name="b"),
    ]
    log.append(fetched(8, 1, None, error_class="ConnectTimeout", run_name="b"))
    assert collect_tuples(sites.unreachable_reasons(spark, tables(fetch_log=log))) == [
        ("b", "Timeout", 1, 1, 0.25, 0.125),
        ("b", "client_error", 1, 1, 0.25, 0.375),
        ("b", "other", 1, 1, 0.25, 0.125),
        ("b", "server_error", 1, 1, 0.25, 0.125),
        ("night-1", "client_error", 2, 1, 0.5, 0.375),
        ("night-1", "not_html", 1, 1, 0.25, 0.125),
    ]


def test_domain_consensus_clamps_weights_and_breaks_ties(spark, tables):
    rows = [
        listed(
            1,
            "a",
            "Other",
            confidence="950",
            company_size="100 to 200",
            email_provider="Yes",
        ),
        listed(
            2,
            "a",
            "Healthcare",
            confidence="99",
            company_size="solo",
            email_provider="No",
        ),
        listed(3, "a", "Healthcare", confidence="-5", company_size="huge"),
        listed(4, "b", "other"),
    ]
    assert collect_tuples(
        repeats.domain_consensus(spark, tables(domain_list=rows))
    ) == [
        ("a", 3, "Healthcare", 0.5, "solo", "No"),
        ("b", 1, None, None, None, None),
    ]


def test_ranks_industries_by_domain_count_then_name(spark, tables):
    domain_industries = [
        ("a", "Zoo"),
        ("b", " zoo"),
        ("c", "CAFÉ  bar"),
        ("c", "café bar"),
        ("c", "café bar"),
        ("d", "dairy"),
        (None, "dairy"),
    ]
    rows = [
        listed(n, domain, "Other", other_industry_category=text)
        for n, (domain, text) in enumerate(domain_industries)
    ]
    ranked_df = industries.top_other_industries(
        spark, tables(domain_list=rows), places=2
    )
    assert collect_tuples(ranked_df) == [
        ("café bar", 2, "café bar", 1, 3),
        ("zoo", 1, " zoo", 2, 2),
    ]
