"""Tests for missing-value markers, pending categories, lenient integer parsing, whitespace and URLs."""

import random
import sys
from decimal import Decimal

from pyspark.sql import functions as F

from firmscope.functions.cells import (
    NA_VALUES,
    is_pending,
    lenient_int,
    null_if_missing,
)
from firmscope.functions.text import snippet, squeeze, strip
from firmscope.functions.urls import bare_domain, is_host_name, url_host
from tests.support import assert_values, evaluate

ALL_WHITESPACE = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace())


def test_only_exact_na_values_become_null(spark):
    unchanged = {text: text for text in (" None ", "none", "NAN", "Unknown", " ")}
    assert_values(spark, null_if_missing, dict.fromkeys(NA_VALUES) | unchanged)


def test_pending_categories(spark):
    pending = [
        None,
        "",
        "N/A",
        "None",
        "Unknown",
        " nan ",
        "\u00a0NaN\x1c",
        ALL_WHITESPACE,
        "Unknown\n",
    ]
    finished = ["unknown", " None ", " N/A", "Other", "nan nan", "\u200bnan"]
    assert_values(
        spark, is_pending, dict.fromkeys(pending, True) | dict.fromkeys(finished, False)
    )


def test_lenient_int_parses_numbers_and_defaults_to_zero(spark):
    valid = {
        "85": 85,
        " 40\t": 40,
        "85.7": 85,
        "-3.9": -3,
        "1e2": 100,
        "+.5E+2": 50,
        "5.": 5,
        "950e-1": 95,
        "0.99999999999999999999": 0,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "0" * 40 + "7": 7,
    }
    invalid = [
        None,
        "",
        ".",
        "85%",
        "85d",
        "inf",
        "0x10",
        "1_0",
        "٨٥",
        "\u00a085",
        "1e",
        "1e99999999999",
    ]
    out_of_range = ["9223372036854775808", "1e19", "1e2147483647"]
    assert_values(spark, lenient_int, valid | dict.fromkeys(invalid + out_of_range, 0))


def test_lenient_int_matches_python_decimal(spark):
    rng = random.Random(1)
    texts = [
        f"{rng.choice('+-')}{rng.getrandbits(rng.randrange(70))}.{rng.getrandbits(70)}e{rng.randint(-22, 22)}"
        for _ in range(2000)
    ]
    exact_values = {text: int(Decimal(text)) for text in texts}
    assert_values(
        spark,
        lenient_int,
        {t: n if -(2**63) <= n < 2**63 else 0 for t, n in exact_values.items()},
    )


def test_whitespace_handling_matches_python(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(ALL_WHITESPACE + "   ab𝒳\u200b\u180e\ufeff" * 3, k=8))
        for _ in range(2000)
    ]
    assert_values(spark, strip, {text: text.strip() for text in texts})
    assert_values(spark, squeeze, {text: " ".join(text.split()) for text in texts})


def test_strip_handles_long_whitespace_runs_in_linear_time(spark):
    text = "a" + " " * 2_000_000 + "b "
    assert evaluate(spark, lambda c: F.length(strip(c)), [text]) == [2_000_002]


def test_snippet_length_is_measured_in_code_points(spark):
    assert_values(spark, lambda c: snippet(c, 2), {"𝒳😀é": "𝒳😀", "a b": "a ", "": ""})
    assert_values(spark, lambda c: snippet(c, -1), {"abc": ""})


def test_url_host_extraction(spark):
    hosts = {
        "HTTPS://WWW.Ä.Test:80/a": "Ä.test",
        "http://www.www.a.test?x://b": "www.a.test",
        "http://me@a.test#top": "me@a.test",
    }
    assert_values(
        spark,
        url_host,
        hosts | dict.fromkeys([None, "a.test", "http://www.", "x:///a://b"]),
    )


def test_domain_normalization_and_hostname_validation(spark):
    expected_domains = {
        " HTTP://me@you@WWW.A.test/x@y ": "a.test",
        "ftp://a.test": "ftp:",
        "http://": "",
        "a@": "",
    }
    assert_values(spark, bare_domain, expected_domains)
    valid_hosts = ["дом.test", "a" * 63 + ".b", "-.-", "a." * 126 + "a"]
    invalid_hosts = [
        "",
        "a",
        "a..b",
        "a.b.",
        "a_b.c",
        "a.b\n",
        "a" * 64 + ".b",
        "a." * 126 + "ab",
    ]
    assert_values(
        spark,
        is_host_name,
        dict.fromkeys(valid_hosts, True) | dict.fromkeys(invalid_hosts, False),
    )
