"""Test the list, site, answer and redirect jobs against hand-computed expected rows."""

from firmscope.plans import (
    answers,
    enrichment,
    incremental,
    industries,
    lists,
    redirects,
    repeats,
    sites,
)
from firmscope.streaming import calls as call_streams
from firmscope.streaming import sites as site_streams
from tests.support import (
    at,
    fetched,
    listed,
    make_lookup_logs,
    make_reply,
    make_signup,
    collect_tuples,
)


def test_repairs_routes_and_exports_domain_list(spark, tables):
    rows = [
        listed(9, " ", " Unknown "),
        listed(4, "N/A", "unknown", confidence="-3.9", website='a,"b"'),
        listed(7, ""),
    ]
    data_dir = tables(domain_list=rows)
    assert collect_tuples(
        lists.repair_domain_list(spark, data_dir), "domain", "confidence"
    ) == [(None, -3), (None, 0), (" ", 0)]
    assert collect_tuples(lists.route_rows(spark, data_dir)) == [
        (4, None, "done"),
        (7, None, "no_domain"),
        (9, " ", "todo"),
    ]
    urls = ["https:// ", "http:// ", "https://www. ", "http://www. "]
    assert collect_tuples(lists.candidate_urls(spark, data_dir)) == [
        (9, attempt, url) for attempt, url in enumerate(urls, 1)
    ]
    assert collect_tuples(lists.export_list_csv(spark, data_dir))[0] == (
        4,
        0,
        ',unknown,nan,nan,-3,nan,"a,""b""",nan,nan',
    )
    reimported_df = lists.reimport_list_csv(spark, data_dir)
    assert collect_tuples(reimported_df, "row_id", "domain", "website") == [
        (0, None, 'a,"b"'),
        (1, None, None),
        (2, " ", None),
    ]


def test_reports_completeness_and_audits_domain_spelling(spark, tables):
    domains = [
        None,
        "",
        "\u00a0",
        " Unknown",
        "a.test",
        "a.test",
        "HTTP://me@www.a.test/x",
    ]
    data_dir = tables(
        signups=[make_signup(n, domain) for n, domain in enumerate(domains)]
    )
    assert ("signups", "domain", 1, 1, 1, 1, 3, 2, 22) in collect_tuples(
        lists.list_completeness(spark, data_dir)
    )
    assert collect_tuples(lists.audit_domain_spelling(spark, data_dir)) == [
        (" Unknown", "unknown", False, False, 1),
        ("HTTP://me@www.a.test/x", "a.test", True, True, 1),
        ("\u00a0", "", False, False, 1),
    ]


def test_reuses_first_valid_record_per_domain_and_applies_size_fallback(spark, tables):
    logs = make_lookup_logs(
        {1: {"confidence": "high"}, 2: {"category": "Other"}, 5: {"company_size": None}}
    )
    logs["fetch_log"][1]["body"] = "An AGENCY, run independently"
    data_dir = tables(
        domain_list=[listed(1, "a"), listed(2, "a"), listed(3, "a"), listed(4, "A")],
        **logs,
    )
    enriched_df = enrichment.enrich_once_per_domain(spark, data_dir)
    assert (
        collect_tuples(enriched_df, "category", "source_row_id")
        == [(None, None)] + [("Other", 2)] * 3
    )
    assert collect_tuples(enrichment.size_keyword_fallback(spark, data_dir)) == [
        (1, "Unknown", "1 to 5", "failure"),
        (2, "Unknown", "solo", "keyword"),
        (5, None, None, "model"),
    ]


def test_reports_duplicate_domain_conflicts_and_reuses_latest_record(spark, tables):
    rows = [
        listed(1, "a", "X"),
        listed(2, "a", "X"),
        listed(3, "a", "Y"),
        listed(0, " A", "Y", added_at=at(1)),
    ]
    signups = [
        make_signup(5, "A "),
        make_signup(6, "a", signed_up_at=at(microseconds=-1)),
    ]
    data_dir = tables(domain_list=rows, signups=signups)
    assert collect_tuples(repeats.repeated_domain_conflicts(spark, data_dir)) == [
        ("X", "Y", 1, 2, 0.5)
    ]
    assert collect_tuples(
        repeats.reuse_known_results(spark, data_dir), "row_id", "source_row_id"
    ) == [(5, 3), (6, None)]
    directory_df = incremental.upsert_domain_directory(spark, data_dir)
    assert collect_tuples(
        directory_df, "domain", "row_id", "first_added", "last_added", "n_rows"
    ) == [("a", 0, at(), at(1), 4)]


def test_spelling_canonicalization_is_not_transitive(spark, tables):
    names = ["farming"] * 3 + ["Farmi"] * 2 + ["far"]
    data_dir = tables(
        domain_list=[
            listed(n, "a", other_industry_category=name) for n, name in enumerate(names)
        ]
    )
    expected = [
        ("far", 1, "farmi", 2),
        ("farmi", 2, "farming", 2),
        ("farming", 3, "farming", 0),
    ]
    assert (
        collect_tuples(industries.unify_other_industries(spark, data_dir)) == expected
    )


def test_derives_checks_periods_and_domain_status_from_fetch_attempts(spark, tables):
    log = [
        fetched(1, 1, None, error_class="ProxyError"),
        fetched(1, 2, body="a<b>&amp;"),
        fetched(1, 3, 404, body=None),
    ]
    log += [
        fetched(2, content_type="TEXT/HTML", body="", fetched_at=at(1)),
        fetched(3, 1, None, fetched_at=at(2)),
    ]
    data_dir = tables(fetch_log=log + log)
    assert collect_tuples(
        sites.classify_fetch_attempts(spark, data_dir).drop("fetch_id")
    ) == [
        (1, 1, False, "unreachable", "Connection Error"),
        (1, 2, True, "reachable", "200"),
        (1, 3, True, "unreachable", "404"),
        (2, 1, True, "unreachable", "200"),
        (3, 1, False, "unreachable", None),
    ]
    assert collect_tuples(
        sites.extract_page_text(spark, data_dir).drop("fetch_id")
    ) == [("", 0), ("a &", 3)]
    checks = collect_tuples(
        sites.check_websites(spark, data_dir), "row_id", "attempt", "site_text"
    )
    assert checks == [(1, 2, "a &"), (2, 1, ""), (3, 1, "")]
    assert collect_tuples(sites.site_status_periods(spark, data_dir)) == [
        ("a.test", 1, "reachable", "200", at(), at(1), 1),
        ("a.test", 2, "unreachable", "200", at(1), None, 2),
    ]
    status_df = site_streams.stream_domain_status_upsert(spark, data_dir)
    assert collect_tuples(status_df) == [
        ("a.test", at(), at(2), 200, "https://a.test", at())
    ]


def test_snippet_limits_and_placeholder_page_groups(spark, tables):
    pages = [
        {"page_id": 1, "url": "x://WWW.A.test:1/", "html": "é" * 4000},
        {"page_id": 2, "url": "a.test"},
    ]
    log = [
        fetched(n, domain=name, body=f"<i>{name}</i> is for sale")
        for n, name in enumerate(["1.x", "2.x", "3.x"])
    ]
    data_dir = tables(pages=pages, fetch_log=log + [fetched(n) for n in (7, 8, 9)])
    snippets = collect_tuples(sites.crawl_page_snippets(spark, data_dir))
    assert snippets == [
        (1, "a.test", "é" * 4000, 4000, False, True),
        (2, None, "", 0, False, False),
    ]
    groups = collect_tuples(sites.placeholder_page_groups(spark, data_dir))
    assert groups == [
        (name, "* is for sale", "1.x", 3) for name in ("1.x", "2.x", "3.x")
    ]


def test_detects_echo_mismatches_and_json_type_drift(spark, tables):
    replies = [
        {"domain": "a.test"},
        {"domain": " WWW.a.test"},
        {"domain": "b"},
        '{"domain":"a.test","domain":1}',
        {},
    ]
    data_dir = tables(
        reply_log=[
            make_reply(n, 1, reply) for n, reply in enumerate([*replies, "{broken}"])
        ]
    )
    assert collect_tuples(answers.echo_mismatches(spark, data_dir).drop("domain")) == [
        (1, " WWW.a.test", "spelling"),
        (2, "b", "different"),
        (3, None, "not_text"),
        (4, None, "absent"),
    ]
    drift_df = answers.reply_key_drift(spark, data_dir).filter("json_key = 'domain'")
    assert collect_tuples(drift_df, "json_type", "run_share") == [
        ("absent", 0.2),
        ("number", 0.2),
        ("string", 0.6),
    ]


def test_applies_rerun_passes_until_row_is_resolved(spark, tables):
    passes = [
        (1, 2, ""),
        (1, 3, {"category": "N/A"}),
        (1, 5, {"category": "X"}),
        (1, 6, {}),
        (2, 1, {"category": "X"}),
    ]
    reruns = [
        make_reply(row_id, 1, reply, rerun_id=n, pass_no=pass_no)
        for n, (row_id, pass_no, reply) in enumerate(passes)
    ]
    data_dir = tables(
        domain_list=[listed(1, "a"), listed(2, "a")],
        rerun_log=reruns,
        **make_lookup_logs({1: {}}),
    )
    actual = collect_tuples(
        answers.rerun_until_settled(spark, data_dir),
        "row_id",
        "category",
        "n_passes",
        "last_pass",
        "settled",
    )
    assert actual == [(1, "X", 3, 5, True), (2, None, 0, None, False)]


def test_redirects_use_latest_hop_and_alias_groups_use_all_hops(spark, tables):
    hops = [
        ("x://a", "x://loop"),
        ("x://a", "x://b"),
        ("x://b", "x://www.C:1"),
        ("x://loop", "x://loop"),
        ("x://d", None),
    ]
    hops = [
        {"hop_id": n, "from_url": source, "to_url": target, "seen_at": at()}
        for n, (source, target) in enumerate(hops)
    ]
    data_dir = tables(redirect_hops=hops)
    assert collect_tuples(redirects.follow_redirects(spark, data_dir)) == [
        ("x://a", "resolved", "x://www.C:1", 2),
        ("x://b", "resolved", "x://www.C:1", 1),
        ("x://d", "resolved", "x://d", 0),
        ("x://loop", "too_many_redirects", None, None),
    ]
    groups = collect_tuples(redirects.domain_alias_groups(spark, data_dir))
    assert groups == [
        ("a", "a", 4),
        ("b", "a", 4),
        ("c", "a", 4),
        ("d", "d", 1),
        ("loop", "a", 4),
    ]


def test_stream_window_and_join_interval_boundaries(spark, tables):
    log = [
        make_reply(1, 1, {}, started=at(10, microseconds=offset_us))
        for offset_us in (0, 1)
    ]
    log += [make_reply(2, error_text=code, started=at(5)) for code in ("429", "403")]
    data_dir = tables(fetch_log=[fetched(1, 1, 404)], reply_log=log + log)
    joined_df = call_streams.stream_join_logs(spark, data_dir).drop(
        "fetch_id", "reply_id"
    )
    assert collect_tuples(joined_df) == [(1, "unreachable", "{}", 600_000_000)]
    assert collect_tuples(
        call_streams.stream_quota_windows(spark, data_dir).drop("key_name")
    ) == [
        (at(0), 2, 1, 1, True),
        (at(5), 4, 1, 1, False),
        (at(10), 2, 0, 0, False),
    ]
