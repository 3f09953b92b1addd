"""Tests for URL rules, using Python regular expressions as a reference. URLs and credentials are synthetic."""

import random
import re

import pytest

from firmscope.llm.jobs import SITE_RULES
from firmscope.llm.url_filter import BLOCKLIST_RULES, Rule, classify_urls, site_rule
from tests.llm.support import add_conflicting_columns
from tests.support import records, make_df, collect_tuples


def pages(spark, urls):
    return make_df(spark, [(url,) for url in urls], "url string").repartition(3)


def glob_to_regex(glob):
    wildcards = {"?": "[^/]", "*": "[^/]*"}
    tokens = re.findall(r"\*+|.", glob)
    return re.compile(
        "".join(
            ".*" if "**" in token else wildcards.get(token) or re.escape(token)
            for token in tokens
        ),
        re.S,
    )


def test_longest_matching_site_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/fr/\n://b": ("net", "/fr/\n://b", "net/fr/", "block"),
        "http://a.org/b.net/es/": ("a.org", "/b.net/es/", None, "allow"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        f"http://{'a' * 50_000}.net/es/": (
            f"{'a' * 50_000}.net",
            "/es/",
            "net/es/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_rows = collect_tuples(
        classify_urls(
            add_conflicting_columns(pages(spark, [*expected] * 2)), SITE_RULES
        ),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert len(classified_rows) == 2 * len(expected)
    assert {row[0]: row[1:] for row in classified_rows} == expected


def test_url_variants_match_rules_after_normalization(spark):
    expected = {
        "http://me:pass@word@Example.com.:8080/en/a": ("example.com", "/en/a", "block"),
        "http://example.com/%65%6E/a+b%2Fc%20%zz%2565%": (
            "example.com",
            "/en/a+b%2Fc%20%zz%2565%",
            "block",
        ),
        "http://example.com/../de/./%2e%2E/en//x/..": ("example.com", "/en//", "block"),
        "http://example.com/en/../.well-known/...": (
            "example.com",
            "/.well-known/...",
            "allow",
        ),
        "http://[::1]:80?a": ("[::1]", "/", "allow"),
        None: ("", "", "allow"),
    }
    classified_df = classify_urls(
        add_conflicting_columns(pages(spark, expected)), SITE_RULES, normalize=True
    )
    assert {
        row[0]: row[1:]
        for row in collect_tuples(classified_df, "url", "host", "path", "verdict")
    } == expected


def test_blocklist_applies_when_no_site_rule_matches(spark):
    expected = {
        "http://best-casino.test": ("*casino*", "block"),
        "http://ads.shop.test/a": ("*.ads.*/**", "block"),
        "http://shop.test/get/setup.exe?v=2": ("**/*.exe", "block"),
        "http://casino.example.com/de/": ("com/", "allow"),
        "http://roads.oil-spills.test/casino/ads.html": (None, "allow"),
    }
    classified_df = classify_urls(pages(spark, expected), SITE_RULES + BLOCKLIST_RULES)
    assert {
        row[0]: row[1:]
        for row in collect_tuples(classified_df, "url", "rule", "verdict")
    } == expected


def test_random_globs_match_regex_reference(spark):
    rng = random.Random(12)
    globs = [
        "".join(
            [rng.choice(".*"), *rng.choices([*"aabbé./?*", "**"], k=rng.randint(5, 9))]
        )
        for _ in range(300)
    ]
    rules = [
        Rule(str(n), glob, rng.choice(["allow", "block"]), -glob.count("*"))
        for n, glob in enumerate(globs)
    ]
    ranked_rules = [
        (rule, glob_to_regex(rule.glob))
        for rule in sorted(
            rules, key=lambda rule: (-rule.priority, rule.verdict == "allow")
        )
    ]
    urls = [
        "x://" + "".join(rng.choices("aabbé😀./", k=rng.randint(0, 10)))
        for _ in range(3000)
    ]
    classified_rows = records(classify_urls(pages(spark, urls), rules, default="block"))
    for row in classified_rows:
        matches = (
            (rule.name, rule.verdict)
            for rule, regex in ranked_rules
            if regex.fullmatch("." + row["url"][4:])
        )
        assert (row["rule"], row["verdict"]) == next(matches, (None, "block"))
    assert len({row["rule"] for row in classified_rows}) > 50


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    assert collect_tuples(
        classify_urls(pages(spark, ["http://a/"]), []), "rule", "verdict"
    ) == [(None, "allow")]
    assert collect_tuples(classify_urls(pages(spark, []), SITE_RULES)) == []
    with pytest.raises(ValueError, match="needs a path"):
        site_rule("block", "net")
    with pytest.raises(ValueError, match="allow or block"):
        site_rule("maybe", "net/")
