"""Tests that estimates stay within their error bounds on inputs too large for the sketches to be exact."""

import math
import random
from collections import Counter, defaultdict

import pytest

from firmscope.plans import estimates
from firmscope.sources.tables import read_list
from tests.support import (
    at,
    fetched,
    listed,
    records,
    make_reply,
    make_signup,
    collect_tuples,
)


def test_distinct_domains(large_plans, tables):
    rng = random.Random(13)
    rows = [make_signup(-1, None), make_signup(-2, "N/A")]
    groups = defaultdict(list)
    for row_id in range(90_000):
        country = rng.choices(["Peru", "Fiji", None, "nan"], [900, 1, 50, 50])[0]
        day = rng.randrange(-1, 14)
        domain = rng.choice(
            [
                "hot.test",
                f"{rng.randrange(50_000)}.test",
                f"{rng.randrange(50_000)}.test",
            ]
        )
        rows.append(
            make_signup(
                row_id, domain, country=country, signed_up_at=at(days=day, hours=23)
            )
        )
        country = None if country == "nan" else country
        week = at(days=day - day % 7).date()
        group_keys = [
            ("country_week", country, week),
            ("country", country, None),
            ("week", None, week),
        ]
        for group_key in [*group_keys, ("all", None, None)]:
            groups[group_key].append(domain)

    actual = collect_tuples(
        estimates.approx_distinct_domains(large_plans, tables(signups=rows))
    )
    assert Counter(row[:3] for row in actual) == Counter(groups.keys())
    for *group_key, n_signups, estimate in actual:
        domains = groups[tuple(group_key)]
        assert n_signups == len(domains)
        assert estimate == pytest.approx(len(set(domains)), rel=0.05, abs=2)


def test_latency_quantiles(large_plans, tables):
    rng, groups = random.Random(14), defaultdict(list)
    rows = [make_reply(0, ended=None), make_reply(0, ended=at(-1))]
    for key in ["rare", *rng.choices(["first", "second"], k=60_000)]:
        micros = int(rng.lognormvariate(13, 1))
        error = rng.choice([None, None, ""])
        entry = make_reply(
            0, key_name=key, error_text=error, ended=at(microseconds=micros)
        )
        rows += [entry] * (5 if micros > 2_000_000 else 1)
        for key_name in (key, None):
            groups[key_name, error is not None].append(micros)

    actual = records(
        estimates.approx_latency_quantiles(large_plans, tables(reply_log=rows))
    )
    assert len(actual) == len(groups)
    for row in actual:
        latencies = sorted(groups[row["key_name"], row["errored"]])
        n = len(latencies)
        assert (row["n_tries"], row["max_micros"]) == (n, latencies[-1])
        for percentile in (50, 90, 99):
            min_rank = math.floor((percentile - 0.5) / 100 * n)
            max_rank = math.ceil((percentile + 0.5) / 100 * n + 1)
            assert (
                latencies[max(min_rank, 1) - 1]
                <= row[f"p{percentile}_micros"]
                <= latencies[min(max_rank, n) - 1]
            )


def test_heavy_hitter_domains(spark, tables):
    counts = {"hot.test": 40_000} | {f"heavy{n}.test": 600 for n in range(20)}
    counts |= {f"near{n}.test": 479 for n in range(20)}
    counts |= {f"{n}.test": 1 for n in range(120_000 - sum(counts.values()))}
    domains = list(Counter(counts).elements())
    random.Random(15).shuffle(domains)

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400000")
    data_dir = tables(fetch_log=[fetched(0, domain=domain) for domain in domains])
    actual = collect_tuples(estimates.approx_heavy_domains(session, data_dir))
    assert [row[0] for row in actual] == sorted(
        domain for domain, n in counts.items() if n >= 600
    )
    assert all(
        abs(estimate - counts[domain]) <= 60 and total == 120_000
        for domain, estimate, total in actual
    )


def test_known_domain_filter_has_no_false_negatives(spark, tables):
    data_dir = tables(
        domain_list=[
            listed(n, f"{n}.test", "Other" if n < 20_000 else "Unknown")
            for n in range(30_000)
        ],
        signups=[make_signup(n, f"{n}.test") for n in range(40_000)]
        + [make_signup(-1, "0.test"), make_signup(-2, "nan")],
    )
    actual = {
        domain: values
        for domain, *values in collect_tuples(
            estimates.approx_known_domain_screen(spark, data_dir)
        )
    }
    assert len(actual) == 40_000
    assert actual["0.test"] == [2, True]
    assert all(actual[f"{n}.test"][1] for n in range(20_000))
    assert sum(actual[f"{n}.test"][1] for n in range(20_000, 40_000)) <= 100

    filter_df = estimates.build_known_domain_filter(
        read_list(spark, data_dir, "domain_list")
    )
    assert {dtype for _, dtype in filter_df.dtypes} == {"bigint"}


def test_estimates_handle_empty_input(spark, tables):
    data_dir = tables(signups=[make_signup(1, None)])
    for job in (
        estimates.approx_distinct_domains,
        estimates.approx_latency_quantiles,
        estimates.approx_heavy_domains,
    ):
        assert collect_tuples(job(spark, data_dir)) == []
    data_dir = tables(signups=[make_signup(1, "a.test")])
    assert collect_tuples(estimates.approx_known_domain_screen(spark, data_dir)) == [
        ("a.test", 1, False)
    ]
