"""Tests for persisted outputs and the jobs that maintain them across restarts, replays and incremental loads."""

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from firmscope import enrich
from firmscope.operators.enrichment import build_lookup_records
from firmscope.plans import incremental, ingest, lists, quality
from firmscope.plans.enrichment_sql import ENRICHED_LIST
from firmscope.plans.incremental_sql import DOMAIN_DIRECTORY
from firmscope.plans.ingest_sql import FETCH_LEDGER, REPLY_LEDGER
from firmscope.sources import folders
from firmscope.sources.scratch import (
    materialize,
    scratch_path,
    scratch_scope,
    get_checkpoint_dir,
)
from firmscope.sources.store import BatchStore, KeyedTable
from firmscope.sources.tables import read_list, read_logs, read_table, table_path
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    fetched,
    make_table_df,
    listed,
    records,
    make_reply,
    make_df,
    collect_tuples,
)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = scratch_path(spark, "x")
    second_path = scratch_path(spark, "x")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path
    assert second_path.startswith(checkpoint_dir)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(2))
    with scratch_scope(spark):
        [scoped_file] = materialize(spark.range(1).coalesce(1)).inputFiles()
        assert folders.exists(spark, scoped_file)
    assert not folders.exists(spark, scoped_file)
    assert unscoped_df.count() == 2


def test_partially_written_batch_is_not_committed(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        store.append(
            good=spark.range(3),
            bad=spark.range(1).select(F.raise_error("stop").cast("int")),
        )
    assert store.numbers() == []
    store.append(good=spark.range(1))
    store.append(0, good=spark.range(9))
    assert collect_tuples(store.read("good", "id bigint, batch bigint")) == [(0, 0)]


def test_keyed_table_upserts_across_snapshots_and_ignores_replays(spark, tmp_path):
    schema, expected = "key bigint, value bigint", {}
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=3)
    assert collect_tuples(table.read()) == []
    for batch_id in range(7):
        changes = {batch_id % 3: batch_id, 10 + batch_id: batch_id, 9 + batch_id: None}
        table.upsert(make_df(spark, list(changes.items()), schema), batch_id)
        table.upsert(make_df(spark, [(0, -1)], schema), 0)
        expected |= changes
        assert collect_tuples(table.read()) == sorted(expected.items())
    assert table.snapshots.numbers() == [2, 5]


def test_resumed_run_matches_uninterrupted_run(spark, sample_dir):
    result_df = incremental.enrich_resume_after_stop(spark, sample_dir)
    assert_matches_sql(result_df.drop("saved_in_run"), sample_dir, ENRICHED_LIST)
    assert set(collect_tuples(result_df, "processed", "saved_in_run")) == {
        (False, None),
        (True, 1),
        (True, 2),
    }


def test_saved_rows_are_not_reprocessed(spark, tmp_path):
    list_df = make_table_df(
        spark, "domain_list", [listed(n, "a.test") for n in range(5)]
    )
    fetch_log = make_table_df(spark, "fetch_log", [fetched(n) for n in range(5)])
    failure_log = make_table_df(
        spark, "reply_log", [make_reply(n, error_text="500") for n in range(5)]
    )
    success_log = make_table_df(
        spark, "reply_log", [make_reply(n, 1, {"category": "Other"}) for n in range(5)]
    )

    def start_run(reply_log):
        reports = incremental.SavedRecords(spark, root).save_batches(
            list_df, fetch_log, reply_log, batch_rows=2
        )
        return (report.rows_done for report in reports)

    root = str(tmp_path)
    assert next(start_run(failure_log)) == 2
    # Make the job fail if it reads the reply of an already saved row.
    guarded_reply = F.when(
        F.col("row_id") < 2, F.raise_error(F.col("reply"))
    ).otherwise(F.col("reply"))
    success_log = materialize(success_log).withColumn("reply", guarded_reply)
    assert list(start_run(success_log)) == [4, 5]
    assert list(start_run(success_log)) == []
    saved_records = incremental.SavedRecords(spark, root)
    expected = [("Other", 2)] * 3 + [("Unknown", 1)] * 2
    assert (
        collect_tuples(saved_records.applied_to(list_df), "category", "saved_in_run")
        == expected
    )


def test_stored_list_merge_is_idempotent(spark, tmp_path):
    stored_list = incremental.StoredList(
        spark, str(tmp_path), "domain string, added_at timestamp"
    )
    stored_list.load(
        make_table_df(
            spark,
            "domain_list",
            [listed(1, "a.test", website="no_info"), listed(2, "b.test")],
        )
    )
    lookups_df = build_lookup_records(
        make_table_df(spark, "fetch_log", [fetched(1), fetched(3)]),
        make_table_df(
            spark,
            "reply_log",
            [make_reply(n, 1, {"website": None, "category": None}) for n in (1, 3)],
        ),
    )
    assert [stored_list.merge(lookups_df), stored_list.merge(lookups_df)] == [1, 0]
    assert collect_tuples(
        stored_list.read(), "row_id", "website", "website_reason"
    ) == [(1, None, "200"), (2, None, None)]
    assert collect_tuples(stored_list.read(), "domain", "added_at") == [
        ("a.test", at()),
        ("b.test", at()),
    ]
    changes = {
        name: values
        for name, *values in collect_tuples(
            stored_list.change_log(), "field_name", "old_value", "new_value"
        )
    }
    assert changes["website"] == ["no_info", None]
    assert "category" not in changes


def test_domain_directory_handles_out_of_order_and_overlapping_loads(
    spark, tables, tmp_path
):
    rows = sorted(
        generate_edge_case_tables(seed=2)["domain_list"],
        key=lambda row: row["added_at"],
    )
    directory = incremental.DomainDirectory(spark, str(tmp_path))
    for batch in (rows[150:], rows[:80], rows[150:], rows[50:200]):
        directory.load(make_table_df(spark, "domain_list", batch))
    assert_matches_sql(directory.read(), tables(domain_list=rows), DOMAIN_DIRECTORY)


def test_log_ingestion_deduplicates_entries_and_preserves_all_columns(
    spark, tables, tmp_path
):
    first = fetched(1)
    refetch = fetched(1, code=404)
    next_day = fetched(2, fetched_at=at(days=1))
    log = ingest.IngestedLog(spark, str(tmp_path), ingest.FETCHES)
    for batch in ([first, first], [first, first], [first, refetch, next_day]):
        log.load(table_path(tables(fetch_log=batch), "fetch_log"))

    expected = make_arrow_table("fetch_log", [first, next_day])
    assert (
        records(log.accepted().select(expected.column_names).orderBy("fetch_id"))
        == expected.to_pylist()
    )
    assert collect_tuples(log.quarantine(), "fetch_id", "verdict") == [
        (refetch["fetch_id"], "superseded")
    ]
    partitions = {folder.name for folder in tmp_path.glob("batch=*/table=accepted/*=*")}
    assert partitions == {"fetch_date=2025-03-03", "fetch_date=2025-03-04"}


def test_retry_is_accepted_when_previous_attempt_is_in_earlier_load(
    spark, tables, tmp_path
):
    log = ingest.IngestedLog(spark, str(tmp_path), ingest.REPLIES)
    for batch in ([make_reply(1, 1)], [make_reply(1, 2), make_reply(2, 2)]):
        log.load(table_path(tables(reply_log=batch), "reply_log"))
    assert collect_tuples(log.ledger(), "row_id", "verdict") == [
        (1, "ok"),
        (1, "ok"),
        (2, "after_gap"),
    ]


def test_late_arriving_entries_correct_earlier_verdicts(spark, tables, tmp_path):
    original = make_reply(1, 1)
    first_try = make_reply(2, 1)
    retry = make_reply(2, 2, "kept")
    restarted = make_reply(1, 1)
    log = ingest.IngestedLog(spark, str(tmp_path), ingest.REPLIES)
    for batch in ([restarted, retry], [original, first_try]):
        log.load(table_path(tables(reply_log=batch), "reply_log"))
    assert collect_tuples(log.quarantine(), "reply_id", "verdict") == [
        (restarted["reply_id"], "superseded")
    ]
    assert collect_tuples(log.accepted(), "reply_id", "reply") == [
        (e["reply_id"], e["reply"]) for e in (original, first_try, retry)
    ]


@pytest.mark.parametrize(
    ("kind", "sql"),
    [(ingest.FETCHES, FETCH_LEDGER), (ingest.REPLIES, REPLY_LEDGER)],
    ids=["fetches", "replies"],
)
def test_incremental_load_verdicts_match_full_load(spark, tables, tmp_path, kind, sql):
    entries = generate_edge_case_tables(seed=5)[kind.name]
    random.Random(5).shuffle(entries)
    log = ingest.IngestedLog(spark, str(tmp_path), kind)
    for batch in (entries[::3], entries[1::3], entries[2::3] + entries[:50]):
        log.load(table_path(tables(**{kind.name: batch}), kind.name))
    assert_matches_sql(
        log.ledger().drop("n_copies"),
        tables(**{kind.name: entries}),
        f"SELECT * EXCLUDE n_copies FROM ({sql})",
    )


def test_log_with_missing_column_is_rejected(spark, tmp_path):
    pq.write_table(
        make_arrow_table("fetch_log", [fetched(1)]).drop_columns("status_code"),
        tmp_path / "raw",
    )
    with pytest.raises(ValueError, match="lacks status_code"):
        ingest.IngestedLog(spark, f"{tmp_path}/out", ingest.FETCHES).load(
            f"{tmp_path}/raw"
        )


def test_publish_replaces_both_tables_and_writes_each_row_once(
    spark, sample_dir, tmp_path
):
    enriched_df = enrich(
        read_list(spark, sample_dir, "domain_list"), *read_logs(spark, sample_dir)
    )
    vocabulary_df = read_table(spark, sample_dir, "vocabulary")
    quality.publish(
        enriched_df, vocabulary_df.filter("field_name != 'website'"), str(tmp_path)
    )
    validated_df = quality.publish(enriched_df, vocabulary_df, str(tmp_path))

    batch_dir = BatchStore(spark, str(tmp_path)).current()
    published_df, quarantine_df = (
        spark.read.parquet(f"{batch_dir}/table={t}")
        for t in ("published", "quarantine")
    )
    assert collect_tuples(published_df) == collect_tuples(
        validated_df.filter("published"), *published_df.columns
    )
    assert collect_tuples(quarantine_df, "row_id", "problems") == collect_tuples(
        validated_df.filter("not published"), "row_id", "problems"
    )
    assert Path(batch_dir, "table=published", "category=Healthcare").is_dir()
    assert list(tmp_path.glob("batch=*")) == [Path(batch_dir)]


def test_reading_output_dir_returns_only_latest_export(spark, tmp_path):
    for domain in ("a.test", "b.test", "c.test"):
        lists.export_list(
            make_df(spark, [(1, domain)], "row_id bigint, domain string"), str(tmp_path)
        )
    assert collect_tuples(spark.read.csv(str(tmp_path), header=True), "domain") == [
        ("c.test",)
    ]
    assert len(list(tmp_path.glob("_superseded/batch=*/*.csv"))) == 2


def test_replace_preserves_appended_batches_of_other_tables(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    store.append(log=spark.range(1))
    for n_rows in (2, 3):
        store.replace("report", spark.range(n_rows))
    assert (store.numbers("log"), store.numbers("report")) == ([0], [2])
