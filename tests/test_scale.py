"""Tests for query plan properties that only matter at scale: shuffles, data skew and output ordering."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from firmscope import GAPFILL, enrich
from firmscope.operators import id_sets
from firmscope.operators.groups import salted_lookup, with_group_aggregates
from firmscope.operators.ordered import fill_forward, number_consecutive_runs
from firmscope.plans.enrichment import run_enrichment
from firmscope.plans.enrichment_sql import AUDITED_LIST, ENRICHED_SIGNUPS
from firmscope.plans.ingest import FETCHES, IngestedLog
from firmscope.plans.sites import render_prompts
from firmscope.plans.sites_sql import PROMPTS
from firmscope.sources.settings import read_profile
from firmscope.sources.tables import read_list, read_logs, table_path
from tests.support import assert_matches_sql, read_csv_content, collect_tuples


def get_physical_plan(df, capsys) -> list[str]:
    """Return the numbered sections of the formatted physical plan, one per operator."""
    df.explain("formatted")
    return [
        section.partition(") ")[2]
        for section in capsys.readouterr().out.split("\n\n(")[1:]
    ]


def test_enrichment_shuffles_each_table_once_and_prunes_body_column(
    large_plans, sample_dir, capsys
):
    list_df = read_list(large_plans, sample_dir, "domain_list")
    logs = read_logs(large_plans, sample_dir)
    plan = get_physical_plan(enrich(list_df, *logs), capsys)
    shuffles = [node for node in plan if node.startswith("Exchange")]
    assert len(shuffles) == 3
    assert all("hashpartitioning(row_id" in node for node in shuffles)
    assert not any("body#" in node or "Python" in node for node in plan)


@pytest.mark.parametrize("broadcast_words", [0, id_sets.MAX_BROADCAST_WORDS])
@pytest.mark.parametrize("job", ["prompts", "evidence", "gapfill"])
def test_page_bodies_are_never_shuffled(
    large_plans, sample_dir, capsys, monkeypatch, job, broadcast_words
):
    monkeypatch.setattr(id_sets, "MAX_BROADCAST_WORDS", broadcast_words)
    logs = read_logs(large_plans, sample_dir)
    if job == "prompts":
        result_df = render_prompts(large_plans, sample_dir)
        sql = PROMPTS
    elif job == "evidence":
        profile = read_profile(large_plans, sample_dir, job)
        result_df = enrich(
            read_list(large_plans, sample_dir, "domain_list"), *logs, profile
        )
        sql = AUDITED_LIST
    else:
        result_df = enrich(
            read_list(large_plans, sample_dir, "signups"), *logs, GAPFILL
        )
        sql = ENRICHED_SIGNUPS
    plan = get_physical_plan(result_df, capsys)
    assert any("body#" in node for node in plan if node.startswith("Scan"))
    assert not any("body#" in node for node in plan if "Exchange" in node)
    assert_matches_sql(result_df, sample_dir, sql)


def test_log_ingestion_shuffles_page_bodies_once(
    large_plans, sample_dir, tmp_path, capsys, monkeypatch
):
    written_dfs = []
    get_writer = type(large_plans.range(0)).write.fget
    monkeypatch.setattr(
        type(large_plans.range(0)),
        "write",
        property(lambda df: written_dfs.append(df) or get_writer(df)),
    )
    IngestedLog(large_plans, str(tmp_path), FETCHES).load(
        table_path(sample_dir, "fetch_log")
    )
    nodes = [node for df in written_dfs for node in get_physical_plan(df, capsys)]
    assert sum("body#" in node for node in nodes if node.startswith("Scan")) == 1
    assert (
        sum("body#" in node or "entry#" in node for node in nodes if "Exchange" in node)
        == 1
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_group_aggregates(df, ["key"], "id", result=F.count("*")),
        lambda df: salted_lookup(
            df, df.groupBy("key").agg(F.max("id").alias("result")), "key", "id"
        ),
        lambda df: fill_forward(
            df.withColumnRenamed("value", "result"), "key", ["id"], "result"
        ),
        lambda df: number_consecutive_runs(df, "key", ["id"], "value", "result"),
    ],
    ids=["aggregates", "lookup", "filling", "stretches"],
)
def test_skewed_key_is_distributed_across_partitions(large_plans, operator):
    session = large_plans.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(20_000).selectExpr(
        "greatest(id, 10000) AS key", "id", "hash(id) > 0 AS value"
    )
    partition_stats = collect_tuples(
        operator(skewed_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("result"))
    )
    assert sum(n_rows for _, n_rows, _ in partition_stats) == 20_000
    assert max(n_rows for _, n_rows, _ in partition_stats) < 4_000


def test_csv_output_preserves_list_order_across_part_files(
    large_plans, sample_dir, tmp_path
):
    list_df = (
        large_plans.range(3000)
        .selectExpr("id AS row_id", "string(id) AS domain")
        .repartition(5)
    )
    run = run_enrichment(list_df, *read_logs(large_plans, sample_dir), str(tmp_path))
    assert len(list(tmp_path.glob("batch=*/csv/*.csv"))) > 1
    reader = csv.DictReader(
        io.StringIO(read_csv_content(f"{run.folder}/csv"), newline="")
    )
    assert [int(record["domain"]) for record in reader] == list(range(3000))
