"""Tests for extracting head counts and section links from front pages. The pages are synthetic."""

import logging

from pyspark.sql import functions as F

from firmscope.functions.head_counts import (
    head_count,
    extract_head_count_statement,
    size_range,
)
from firmscope.functions.html import link_targets
from firmscope.functions.urls import resolve_url
from firmscope.operators.reviews import get_latest_labels
from firmscope.plans.front_pages import audit_size_evidence, queue_section_pages
from firmscope.record import CHOICES
from firmscope.sources.tables import read_table
from tests.support import assert_values, fetched, make_reply, collect_tuples


def test_extracts_head_counts_and_ignores_other_numbers(spark):
    expected = {
        "A Team of 4. Since 1999": 4,
        "with a staff of over 1,200, worldwide": 1200,
        "we employ about 85 people": 85,
        "12.500+ full-time employees": 12500,
        "our 9-person crew": 9,
        "More than 393 people chose us. 7 of us work here": 7,
        "0 employees, 2.5 colleagues, $30 staff discount, a team of 100%": None,
        None: None,
    }
    assert_values(
        spark, lambda text: head_count(extract_head_count_statement(text)), expected
    )
    ranges = {
        "1": "solo",
        "2": "1 to 5",
        "5": "1 to 5",
        "6": "5 to 20",
        "500": "200 to 500",
        "501": "500+",
        None: None,
    }
    assert_values(spark, lambda count: size_range(count.cast("bigint")), ranges)


def test_size_audit_compares_full_text_of_latest_page_with_model_answer(spark, tables):
    pages = {
        1: ("a", "9 employees"),
        2: ("a", "x " * 5000 + "a <b>crew</b> of 20"),
        3: ("b", "3 founders"),
        4: ("c", None),
    }
    data_dir = tables(
        fetch_log=[
            fetched(row_id, domain=domain, body=body)
            for row_id, (domain, body) in pages.items()
        ],
        reply_log=[
            make_reply(row_id, 1, {"company_size": "5 to 20"}) for row_id in (2, 4)
        ],
    )
    assert collect_tuples(audit_size_evidence(spark, data_dir)) == [
        ("a", 2, "5 to 20", "crew of 20", 20, "5 to 20", True),
        ("b", 3, None, "3 founders", 3, "1 to 5", False),
        ("c", 4, "5 to 20", None, None, None, None),
    ]


def test_stated_sizes_agree_with_review_labels(spark, sample_dir, caplog):
    size_rank = CHOICES["company_size"].index
    with caplog.at_level(logging.INFO, "firmscope"):
        audit_df = audit_size_evidence(spark, sample_dir)
    labels_df = get_latest_labels(
        read_table(spark, sample_dir, "domain_reviews"), "company_size"
    )
    pairs = collect_tuples(audit_df.join(labels_df, "domain"), "stated_size", "label")
    within_one_bucket = [
        abs(size_rank(stated) - size_rank(label)) <= 1
        for stated, label in pairs
        if stated
    ]
    assert len(within_one_bucket) >= 0.3 * len(pairs) and sum(
        within_one_bucket
    ) >= 0.9 * len(within_one_bucket)
    assert caplog.messages[-1].endswith(
        str(sum(within_one_bucket) / len(within_one_bucket))
    )


def test_extracts_links_only_from_complete_visible_tags(spark):
    expected = {
        '<A title="x > href=no" HREF = " /a?b&amp;c " href=second>': ["/a?b&c"],
        "<a\nhref=/b/><a data-href=no href='c\"'><a href><a name=top>": [
            "/b/",
            'c"',
            "",
        ],
        "<!-- <a href=no> --><script><a href=no></script><abbr href=no><p title='<a href=no>'>": [],
        '<a href="/cut" title="x>': [],
        None: None,
    }
    assert_values(spark, link_targets, expected)


def test_url_resolution_follows_rfc_3986(spark):
    same_site = {
        "g": "/b/c/g",
        "./g/": "/b/c/g/",
        "/./G": "/G",
        "?y": "/b/c/d;p?y",
        "#s": "/b/c/d;p?q",
        "": "/b/c/d;p?q",
    }
    same_site |= {
        ".": "/b/c/",
        "..": "/b/",
        "../../../g": "/g",
        "g..": "/b/c/g..",
        "g?y/../x#s": "/b/c/g?y/../x",
    }
    same_site |= {"g//../h": "/b/c/g/h", "?": "/b/c/d;p?"}
    expected = {
        reference: f"http://a{path_and_query}"
        for reference, path_and_query in same_site.items()
    }
    expected |= {
        "//g": "http://g",
        "mailto:g": "mailto:g",
        "HTTPS://G/a/../%7e": "HTTPS://G/%7e",
    }
    assert_values(
        spark,
        lambda reference: resolve_url(F.lit("http://a/b/c/d;p?q"), reference),
        expected,
    )


def test_queues_first_same_site_link_per_section(spark, tables):
    targets = [
        "https://b.test/about",
        "ftp://a.test/about",
        "/x?/about",
        "en/About-us#team",
        "/about",
    ]
    targets += ["//WWW.a.test:8080/products/contact.html", "/our-services"]
    page = fetched(2, body="".join(f'<a href="{target}">' for target in targets))
    data_dir = tables(
        fetch_log=[
            fetched(1, body="<a href=/services>"),
            page,
            page,
            fetched(3, domain="c.test", body=None),
        ]
    )
    assert collect_tuples(queue_section_pages(spark, data_dir)) == [
        ("a.test", "about", page["fetch_id"], "https://a.test/en/About-us"),
        (
            "a.test",
            "contact",
            page["fetch_id"],
            "https://WWW.a.test:8080/products/contact.html",
        ),
        (
            "a.test",
            "products",
            page["fetch_id"],
            "https://WWW.a.test:8080/products/contact.html",
        ),
    ]
