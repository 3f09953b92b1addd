"""End-to-end tests for the enrichment job. Domains, pages and replies are synthetic."""

import random
from dataclasses import replace

import pytest

from firmscope import EVIDENCE, GAPFILL, SizeRules, enrich
from firmscope.operators.lists import prepare_list, clean_list
from firmscope.plans.enrichment import enrich_evidence, run_enrichment
from firmscope.plans.lists import export_list
from firmscope.record import RESULT_COLUMNS, TEXT_RESULT_COLUMNS
from firmscope.sources.csv_files import read_csv_list
from firmscope.sources.store import BatchStore
from tests.support import (
    read_csv_content,
    fetched,
    make_table_df,
    listed,
    make_reply,
    collect_tuples,
)

HEADER = ",".join(["domain", *RESULT_COLUMNS])


def make_log_dfs(spark, fetches, replies):
    return make_table_df(spark, "fetch_log", fetches), make_table_df(
        spark, "reply_log", replies
    )


def answer(category, company_size, other_industry, website):
    field_names = "category", "company_size", "other_industry_category", "website"
    return dict(
        zip(field_names, (category, company_size, other_industry, website)),
        email_provider="No",
        confidence=95,
    )


def test_enriches_only_pending_rows_of_partially_filled_csv(spark, tmp_path):
    source = tmp_path / "list.csv"
    source.write_text(
        f"{HEADER}\n"
        "a.test,Other,Unknown,No,35,Unclear business,no_info,reachable,200\n"
        "b.test,E-commerce and Retail,20 to 50,No,95,N/A,no_info,reachable,200\n"
        "loop.test,,,,,,,,\n"
        "a.test,,,,,,,,\n"
        ",,,,,,,,\n"
    )
    redirect_error = {
        "error_class": "TooManyRedirects",
        "error_text": "Exceeded 30 redirects.",
    }
    fetches = [
        fetched(2, attempt, None, **redirect_error) for attempt in range(1, 5)
    ] + [fetched(n) for n in (0, 3, 4)]
    replies = [
        make_reply(2, 1, answer("Other", "solo", "Personal Site", "unreachable"))
    ]
    replies += [
        make_reply(n, 1, answer("Healthcare", "50 to 100", "N/A", "much_info"))
        for n in (0, 3, 4)
    ]

    run = run_enrichment(
        read_csv_list(spark, str(source)),
        *make_log_dfs(spark, fetches, replies),
        f"{tmp_path}/out",
    )

    assert read_csv_content(run.folder + "/csv") == (
        f"{HEADER}\n"
        "a.test,Other,Unknown,No,35,Unclear business,no_info,reachable,200\n"
        "b.test,E-commerce and Retail,20 to 50,No,95,nan,no_info,reachable,200\n"
        "loop.test,Other,solo,No,95,Personal Site,unreachable,unreachable,Exceeded 30 redirects.\n"
        "a.test,Healthcare,50 to 100,No,95,N/A,much_info,reachable,200\n"
        ",nan,nan,nan,0,nan,nan,nan,nan\n"
    )
    assert (run.n_rows, run.n_processed) == (5, 2)
    assert "processed 2 of 5 rows (40.0%)" in str(run)


def test_appends_result_columns_after_input_columns(spark, tmp_path):
    source = tmp_path / "list.csv"
    source.write_bytes(
        '\ufeffcountry,domain,a.b`c,Category\r\nPeru,a.test,"x\ny",1\r\nNA,b.test,, 2\r\n'.encode()
    )
    run = run_enrichment(
        read_csv_list(spark, str(source)),
        *make_log_dfs(spark, [fetched(0)], [make_reply(0, 1, error_text="500")]),
        f"{tmp_path}/out",
        GAPFILL,
    )
    assert read_csv_content(run.folder + "/csv") == (
        f"country,domain,a.b`c,Category_,{','.join(RESULT_COLUMNS)}\n"
        'Peru,a.test,"x\ny",1,Unknown,1 to 5,Unknown,0,N/A,Unknown,reachable,200\n'
        ",b.test,, 2,,,,0,,,,\n"
    )


def test_rerun_on_enriched_output_processes_only_pending_rows(spark):
    list_df = make_table_df(
        spark, "domain_list", [listed(1, "a.test"), listed(2, "b.test")]
    )
    fetches = [fetched(1), fetched(2)]
    first_df = enrich(
        list_df,
        *make_log_dfs(
            spark,
            fetches,
            [make_reply(1, 1, {"category": "Other"}), make_reply(2, 1, {})],
        ),
    )
    second_df = enrich(
        first_df,
        *make_log_dfs(
            spark,
            fetches,
            [make_reply(n, 1, {"category": "Healthcare"}) for n in (1, 2)],
        ),
    )
    assert second_df.columns == first_df.columns
    assert collect_tuples(second_df, "row_id", "category", "processed") == [
        (1, "Other", False),
        (2, "Healthcare", True),
    ]


def test_rejects_list_without_domain_column(spark, tmp_path):
    (tmp_path / "list.csv").write_text("country;domain\nPeru;a.test\n")
    with pytest.raises(ValueError, match="no column named domain"):
        read_csv_list(spark, str(tmp_path))


def test_row_ids_follow_file_order_across_splits(spark, tmp_path):
    (tmp_path / "a.csv").write_text("domain\n" + "".join(f"{n}\n" for n in range(100)))
    (tmp_path / "b.csv").write_text(
        "domain\n" + "".join(f"{n}\n" for n in range(100, 3000))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    list_df = read_csv_list(session, str(tmp_path))
    assert collect_tuples(list_df) == [(n, str(n)) for n in range(3000)]


def test_size_rules(spark):
    cases = [
        ({}, "An Agency, run INDEPENDENTLY", "solo"),
        ({"company_size": ""}, "a small<br>team", "1 to 5"),
        ({"company_size": "N/A"}, "<script>freelancer</script>", "5 to 20"),
        ({"company_size": "nan"}, "x" * 2994 + "startup", "5 to 20"),
        ({"company_size": "nan"}, "x" * 2993 + "startup", "1 to 5"),
        ({"company_size": None}, "startup", None),
        ({"company_size": "unknown"}, "startup", "unknown"),
        ({"confidence": "high"}, "freelancer", "1 to 5"),
    ]
    list_df = make_table_df(
        spark, "domain_list", [listed(n, "a.test") for n in range(len(cases))]
    )
    log_dfs = make_log_dfs(
        spark,
        [fetched(n, body=page) for n, (_, page, _) in enumerate(cases)],
        [make_reply(n, 1, reply) for n, (reply, _, _) in enumerate(cases)],
    )
    sizes = collect_tuples(enrich(list_df, *log_dfs, GAPFILL), "row_id", "company_size")
    assert sizes == [(n, size) for n, (*_, size) in enumerate(cases)]

    custom_profile = replace(
        GAPFILL, size_rules=SizeRules(keywords=(("500+", ("y, r",)),), default="solo")
    )
    assert collect_tuples(
        enrich(list_df, *log_dfs, custom_profile), "row_id", "company_size"
    )[:2] == [(0, "500+"), (1, "solo")]


def test_audit_retains_prompt_and_invalid_json_span(spark):
    list_df = make_table_df(
        spark, "domain_list", [listed(1, "{text}$1"), listed(2, "a.test", "Other")]
    )
    log_dfs = make_log_dfs(
        spark,
        [fetched(n, body="{domain} \\") for n in (1, 2)],
        [make_reply(n, 1, "a {b} c") for n in (1, 2)],
    )
    profile = replace(EVIDENCE, prompt_template="{domain}|{status}|{text}|{other}")
    assert collect_tuples(
        enrich(list_df, *log_dfs, profile), "row_id", "category", "prompt", "json_span"
    ) == [
        (1, "Unknown", "{text}$1|reachable|{domain} \\|{other}", "{b}"),
        (2, "Other", None, None),
    ]


def test_audit_prompt_is_null_without_stored_profile(spark, tables):
    data_dir = tables(
        domain_list=[listed(1, "a.test")],
        fetch_log=[fetched(1)],
        reply_log=[make_reply(1, 1, {})],
        prompt_profiles=[],
    )
    assert collect_tuples(
        enrich_evidence(spark, data_dir), "processed", "prompt", "json_span"
    ) == [(True, None, "{}")]


def test_export_matches_returned_records_and_round_trips(large_plans, tmp_path):
    rng = random.Random(11)

    def random_value():
        return rng.choice(
            [
                None,
                "".join(rng.choices([*'#,"\\ \t\r\né𝒳a', "nan"], k=rng.randrange(4))),
            ]
        )

    rows = [
        {"row_id": row_id, "confidence": "7.5"}
        | {name: random_value() for name in ("domain", *TEXT_RESULT_COLUMNS)}
        for row_id in rng.sample(range(400), 400)
    ]
    list_df = make_table_df(large_plans, "domain_list", rows).drop("added_at")
    export_list(list_df.limit(3), str(tmp_path))
    exported_records = collect_tuples(
        export_list(list_df, str(tmp_path)), "record_no", "csv_record"
    )

    export_dir = BatchStore(large_plans, str(tmp_path)).current()
    assert read_csv_content(export_dir) == "".join(
        f"{line}\n" for line in [HEADER, *[text for _, text in exported_records]]
    )
    assert collect_tuples(
        prepare_list(read_csv_list(large_plans, export_dir))
    ) == collect_tuples(clean_list(clean_list(list_df)))
