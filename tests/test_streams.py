"""Streaming job tests covering late, duplicate and out-of-order data, and crash recovery."""

import logging
import random
import shutil
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmscope.plans.answers_sql import CALL_OUTCOMES
from firmscope.plans.common_sql import null_if_missing
from firmscope.plans.lists_sql import FINISHED_ROWS
from firmscope.sources.scratch import materialize
from firmscope.sources.tables import table_path
from firmscope.streaming import calls, calls_sql, signups, sites, sites_sql
from firmscope.streaming.history import History
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    fetched,
    make_table_df,
    listed,
    make_reply,
    make_df,
    run_sql,
    make_signup,
    collect_tuples,
)

JOBS = {
    sites.SiteStatus: sites_sql.SITE_STATUS,
    sites.DomainStatus: sites_sql.DOMAIN_STATUS,
    calls.ModelCalls: CALL_OUTCOMES,
    calls.QuotaWindows: calls_sql.QUOTA_WINDOWS,
    calls.ResponseAnswerPairs: calls_sql.RESPONSE_ANSWER_PAIRS,
}


def ingest_batch(job, **tables: list[dict]) -> None:
    for name, rows in tables.items():
        table_dir = Path(table_path(job.inbox, name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows), table_dir / f"{uuid.uuid4()}.parquet"
        )
    job.catch_up()


@pytest.mark.parametrize("job_type", JOBS)
def test_out_of_order_overlapping_batches_match_reference_sql(
    spark, tables, tmp_path, job_type
):
    logs = {name: generate_edge_case_tables(seed=3)[name] for name in job_type.sources}
    for rows in logs.values():
        random.Random(12).shuffle(rows)
    job = job_type(spark, f"{tmp_path}/inbox", f"{tmp_path}/job")
    for batch_slice in (slice(500, None), slice(0, 600)):
        ingest_batch(job, **{name: rows[batch_slice] for name, rows in logs.items()})
    assert_matches_sql(job.read(), tables(**logs), JOBS[job_type])


def test_attempt_arriving_weeks_late_updates_call_outcome(spark, tmp_path):
    late_reply = make_reply(1, 1, error_text="500", started=at(days=-40))
    job = calls.ModelCalls(spark, f"{tmp_path}/inbox", f"{tmp_path}/job")
    ingest_batch(
        job, reply_log=[make_reply(1, 1, error_text="429"), make_reply(1, 2, {})]
    )
    assert collect_tuples(job.read()) == [(1, "ok", 2, 1, 60, "{}")]
    ingest_batch(job, reply_log=[late_reply])
    assert collect_tuples(job.read()) == [(1, "fatal", 1, 0, 0, None)]


def test_written_but_uncommitted_batch_is_replayed(spark, tmp_path):
    crashed_job = sites.SiteStatus(spark, f"{tmp_path}/inbox", f"{tmp_path}/crashed")
    ingest_batch(
        crashed_job, fetch_log=[fetched(row_id, 1, 404) for row_id in range(40)]
    )
    # Omit Spark's commit log from the copy to simulate a crash just before the batch is committed.
    shutil.copytree(
        tmp_path / "crashed",
        tmp_path / "job",
        ignore=shutil.ignore_patterns("commits", "state"),
    )

    job = sites.SiteStatus(spark, crashed_job.inbox, f"{tmp_path}/job")
    ingest_batch(job, fetch_log=[fetched(row_id, 2) for row_id in range(40)])
    job.catch_up()
    assert collect_tuples(job.read(), "row_id", "website_reason", "n_attempts") == [
        (n, "404", 2) for n in range(40)
    ]


def test_history_prunes_date_partitions_and_supports_replay(spark, tmp_path):
    def make_entries(*days):
        return make_df(
            spark, [(day, at(days=day)) for day in days], "id bigint, at timestamp"
        )

    history = History(spark, str(tmp_path), ["id"], "at", reach_days=1)
    history.sight(make_entries(0, 4, 5, 9), 0)
    for _ in range(2):
        result = history.sight(make_entries(5, 6), 1)
        assert (
            collect_tuples(result.new, "id"),
            collect_tuples(result.earlier, "id"),
        ) == ([(6,)], [(4,), (5,)])
        assert len(result.earlier.inputFiles()) == 2
    assert collect_tuples(history.sight(make_entries(6, 7), 2).new, "id") == [(7,)]


def test_signups_are_appended_once_and_progress_is_logged(spark, tmp_path, caplog):
    logs = make_table_df(spark, "fetch_log", [fetched(1)]), make_table_df(
        spark, "reply_log", [make_reply(1, 1, {})]
    )
    job = signups.EnrichedSignups(spark, f"{tmp_path}/inbox", f"{tmp_path}/job", *logs)
    with caplog.at_level(logging.INFO, "firmscope"):
        ingest_batch(job, signups=[make_signup(1, "a.test"), make_signup(2, "a.test")])
    ingest_batch(job)
    ingest_batch(job, signups=[make_signup(0, "N/A", signed_up_at=at(days=-40))])
    expected = [(0, "", False), (1, "5 to 20", True), (2, "", False)]
    assert collect_tuples(job.read(), "row_id", "company_size", "processed") == expected
    assert caplog.messages[:2] == [
        "processing 1 rows",
        "batch 0 is saved; 2 rows arrived",
    ]


def test_signup_enrichment_skips_unrelated_log_entries(spark, tmp_path):
    guarded_reply = F.when(
        F.col("row_id") == 2, F.raise_error("resolved a row of another list")
    ).otherwise(F.col("reply"))
    fetch_log = materialize(
        make_table_df(spark, "fetch_log", [fetched(row_id) for row_id in (1, 2, 3)])
    )
    reply_log = materialize(
        make_table_df(
            spark, "reply_log", [make_reply(row_id, 1, {}) for row_id in (1, 2, 3)]
        )
    )
    logs = fetch_log, reply_log.withColumn("reply", guarded_reply)
    job = signups.EnrichedSignups(spark, f"{tmp_path}/inbox", f"{tmp_path}/job", *logs)
    ingest_batch(job, signups=[make_signup(1, "a.test"), make_signup(3, "a.test")])
    ingest_batch(job, signups=[])
    assert collect_tuples(job.read(), "row_id", "processed") == [(1, True), (3, True)]


def test_domain_is_queued_only_when_first_seen(spark, tmp_path):
    known_domains_df = make_table_df(
        spark, "domain_list", [listed(1, "done.test", "Other"), listed(2, "open.test")]
    )
    job = signups.NewDomains(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/job", known_domains_df
    )
    ingest_batch(
        job,
        signups=[
            make_signup(20, "open.test"),
            make_signup(21, "open.test"),
            make_signup(22, "done.test"),
        ],
    )
    ingest_batch(
        job,
        signups=[
            make_signup(10, "open.test"),
            make_signup(11, "DONE.test"),
            make_signup(12, "null"),
        ],
    )
    assert collect_tuples(job.read()) == [("DONE.test", 11), ("open.test", 20)]


def test_new_domain_queue_matches_reference_sql_on_sample_data(spark, sample_dir):
    sql = f"""
        SELECT domain, list(row_id) AS row_ids FROM signups ANTI JOIN ({FINISHED_ROWS}) USING (domain)
        WHERE {null_if_missing("domain")} IS NOT NULL GROUP BY domain"""
    expected = {
        row["domain"]: row["row_ids"] for row in run_sql(sample_dir, sql).to_pylist()
    }
    queue = collect_tuples(signups.stream_new_domains(spark, sample_dir))
    assert [domain for domain, _ in queue] == sorted(expected)
    assert all(row_id in expected[domain] for domain, row_id in queue)
