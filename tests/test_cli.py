"""Tests for the command-line interface, using synthetic tables and files."""

from pathlib import Path

import pytest

from firmscope.catalog import JOBS
from firmscope.cli import main
from firmscope.providers.asking import AccessKey
from firmscope.sources.store import BatchStore
from firmscope.sources.tables import table_path
from firmscope.streaming.sites import SiteStatus
from tests.support import (
    read_csv_content,
    fetched,
    make_table_df,
    listed,
    make_reply,
    collect_tuples,
)


@pytest.fixture
def data_dir(spark, tables):
    return tables(
        domain_list=[listed(0, "a.test")],
        fetch_log=[fetched(0), fetched(1)],
        reply_log=[
            make_reply(0, 1, {"category": "Healthcare"}),
            make_reply(1, error_text="429"),
        ],
    )


@pytest.fixture
def log_options(data_dir):
    return [
        f"--{log_type}-log={table_path(data_dir, f'{log_type}_log')}"
        for log_type in ("fetch", "reply")
    ]


@pytest.fixture
def csv_folder(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "list.csv").write_text("domain\na.test\nb.test\n")
    return f"{tmp_path}/in"


@pytest.fixture
def output(spark, tmp_path):
    return BatchStore(spark, f"{tmp_path}/out")


@pytest.mark.parametrize("saving", [[], ["--batch-rows=5"]])
def test_enrich(csv_folder, log_options, output, capsys, saving):
    main(["enrich", csv_folder, output.root, *log_options, "--tries=1", *saving])
    assert read_csv_content(f"{output.current()}/csv").splitlines()[1:] == [
        "a.test,Healthcare,Unknown,Unknown,0,N/A,Unknown,reachable,200",
        "b.test,Unknown,Unknown,Unknown,0,N/A,Unknown,reachable,200",
    ]
    assert "processed 2 of 2 rows" in capsys.readouterr().out


def test_enrich_live(csv_folder, output, monkeypatch):
    # Use a fake key and stub both clients so that no network requests are made.
    monkeypatch.setattr(
        "firmscope.cli.keys_from_environment", lambda: [AccessKey("1", "made-up")]
    )
    monkeypatch.setattr(
        "firmscope.cli.ChatModel",
        lambda url, name: lambda _: f'{{"category":"{name}"}}',
    )
    monkeypatch.setattr(
        "firmscope.plans.hosted.WebFetcher",
        lambda: lambda _: (200, "text/html", "An agency"),
    )
    model_options = ["--model-url=https://m.test", "--model-name=Other"]
    main(
        [
            "enrich-live",
            csv_folder,
            output.root,
            *model_options,
            "--profile=gapfill",
            "--stop-after=0",
        ]
    )
    assert read_csv_content(f"{output.current()}/csv").endswith("\nb.test,,,,0,,,,\n")
    main(["enrich-live", csv_folder, output.root, *model_options, "--profile=gapfill"])
    assert (
        "b.test,Other,1 to 5,Unknown,0,N/A,Unknown,reachable,200"
        in read_csv_content(f"{output.current()}/csv")
    )


def test_enrich_live_requires_access_key(csv_folder, output, monkeypatch):
    monkeypatch.setattr("firmscope.cli.keys_from_environment", list)
    with pytest.raises(ValueError, match="access key"):
        main(
            [
                "enrich-live",
                csv_folder,
                output.root,
                "--model-url=https://m.test",
                "--model-name=m",
            ]
        )


def test_enrich_uploads(csv_folder, log_options, output, tmp_path):
    main(["enrich-uploads", csv_folder, output.root, *log_options])
    [part_file] = tmp_path.glob("out/enriched/batch=*/upload_id=0/part-*")
    assert "a.test,Healthcare" in part_file.read_text()


def test_schema_and_export(csv_folder, output, capsys):
    main(["schema", csv_folder])
    assert "confidence: long" in capsys.readouterr().out
    main(["export", csv_folder, output.root])
    assert read_csv_content(output.current()).endswith("\nb.test,,,,0,,,,\n")


def test_single_log_commands(data_dir, output):
    main(["check-sites", table_path(data_dir, "fetch_log"), output.root])
    assert collect_tuples(output.read("sites", "site_text string")) == [
        ("Hi",),
        ("Hi",),
    ]
    main(["resolve-calls", table_path(data_dir, "reply_log"), output.root])
    assert collect_tuples(output.read("calls", "outcome string")) == [
        ("ok",),
        ("waiting",),
    ]
    main(["ingest", "reply_log", table_path(data_dir, "reply_log"), output.root])
    assert collect_tuples(output.read("accepted", "row_id bigint")) == [(0,), (1,)]


def test_data_dir_commands(data_dir, output, capsys):
    main(["publish", data_dir, output.root])
    assert collect_tuples(output.read("quarantine", "row_id bigint")) == [(0,)]
    main(["train", "category", data_dir, output.root])
    assert "held-out accuracy: None" in capsys.readouterr().out
    main(["report", "route_rows", data_dir, "--output", output.root])
    assert collect_tuples(output.read("route_rows", "route string")) == [("todo",)]


def test_stream(spark, output, tmp_path):
    make_table_df(spark, "fetch_log", [fetched(7)]).write.parquet(
        table_path(tmp_path, "fetch_log")
    )
    main(["stream", "site-status", str(tmp_path), output.root])
    assert collect_tuples(
        SiteStatus(spark, str(tmp_path), output.root).read(), "row_id"
    ) == [(7,)]


def test_enriched_signups_rejects_trigger_interval_to_avoid_stale_logs(
    data_dir, output
):
    with pytest.raises(ValueError, match="without --every"):
        main(["stream", "enriched-signups", data_dir, output.root, "--every=1 minute"])


def test_every_job_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name, job in JOBS.items()
        if not job.__doc__ or f"`{name}`" not in readme
    ] == []
