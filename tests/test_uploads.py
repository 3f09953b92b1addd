"""CSV upload tests that compare results with a pure-Python reference parser. The malformed files are synthetic."""

import csv
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmscope.functions.cells import NA_VALUES
from firmscope.plans import uploads
from firmscope.plans.enrichment_sql import ENRICHED_LIST
from firmscope.record import RESULT_COLUMNS, TEXT_RESULT_COLUMNS
from firmscope.sources.csv_files import ROW_IDS_PER_UPLOAD, read_upload_folder
from firmscope.sources.store import BatchStore
from firmscope.sources.tables import read_logs, read_table, table_path
from tests.support import (
    at,
    fetched,
    records,
    make_reply,
    run_sql,
    collect_tuples,
    write_tables,
)


def parse_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text into records one character at a time. Return None if a quoted field is unterminated."""
    text = text.removeprefix("\ufeff")
    rows = []
    record = []
    field = ""
    state = "start"
    for index, char in enumerate([*text, "\n"]):
        if state == "quoted":
            field, state = (field, "closed") if char == '"' else (field + char, state)
        elif char == '"' and state in ("start", "closed"):
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif char in ",\n":
            if char == "," or record or state != "start":
                record.append(field)
            if char == "\n" and record:
                rows, record = [*rows, record], []
            field, state = "", "start"
        elif text[index : index + 2] != "\r\n":
            field, state = field + char, "plain"
    return None if state == "quoted" else rows


def make_upload(upload_id: int, text: str) -> dict:
    return {
        "upload_id": upload_id,
        "file_name": "list.csv",
        "uploaded_at": at(),
        "first_row_id": 100 * upload_id,
        "csv_text": text,
    }


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def accepted(data_dir: str):
    for upload in read_table_rows(data_dir, "csv_uploads"):
        header, *rows = parse_csv(upload["csv_text"]) or [[]]
        if "domain" in header:
            yield upload, header, rows


def expected_records(data_dir: str):
    for upload, header, rows in accepted(data_dir):
        for record_no, row in enumerate(rows):
            fields = [None if v in NA_VALUES else v for v in row] + [None] * (
                len(header) - len(row)
            )
            has_extra_fields = len(row) > len(header)
            domain = None if has_extra_fields else fields[header.index("domain")]
            yield header, (
                upload["upload_id"],
                record_no,
                upload["first_row_id"] + record_no,
                domain,
                fields,
                has_extra_fields,
            )


@pytest.fixture(scope="module", params=["sample", "random"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    rng = random.Random(6)
    headers = [
        "",
        "\ufeff",
        "domain",
        '\ufeff\r\n"domain",a\n',
        "a;domain\n",
        "Domain\n",
        "domain,\r\n",
    ]
    headers += [
        "category,domain,domain,confidence,confidence\n",
        "\n\ufeffdomain\n",
        "website, category,domain\n",
    ]
    tokens = [
        *',,,""\n\n\r\\ é\ufeff',
        "\r\n",
        '""',
        "a.test",
        "N/A",
        '"nan"',
        "85.7",
        "Other",
    ]
    texts = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(16)))
        for _ in range(300)
    ]
    row_ids = [
        100 * upload_id + record_no
        for upload_id in range(300)
        for record_no in range(2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("uploads"),
        csv_uploads=[
            make_upload(upload_id, text)
            for upload_id, text in enumerate(texts + texts[:20])
        ],
        fetch_log=[fetched(row_id) for row_id in row_ids],
        reply_log=[
            make_reply(row_id, 1, {"category": "Healthcare", "website": None})
            for row_id in row_ids
        ],
    )


def test_parsed_records_match_reference_parser(spark, data_dir):
    expected = sorted(record for _, record in expected_records(data_dir))
    assert collect_tuples(uploads.read_csv_uploads(spark, data_dir)) == expected


def test_validation_results_match_reference_parser(spark, data_dir):
    expected, first_id_by_content = [], {}
    for upload in sorted(
        read_table_rows(data_dir, "csv_uploads"), key=lambda upload: upload["upload_id"]
    ):
        parsed = parse_csv(upload["csv_text"])
        counts = [None] * 4
        if not parsed:
            verdict = "unclosed_quote" if parsed is None else "empty"
        elif "domain" not in parsed[0]:
            verdict = "no_domain_column"
        else:
            header, *rows = parsed
            n_columns, verdict = len(header), "ok" if rows else "no_records"
            domains = [
                (row + [""] * n_columns)[header.index("domain")]
                for row in rows
                if len(row) <= n_columns
            ]
            n_short = sum(len(row) < n_columns for row in rows)
            counts = (
                len(rows),
                n_short,
                len(rows) - len(domains),
                sum(d in NA_VALUES for d in domains),
            )
        expected.append(
            (
                upload["upload_id"],
                verdict,
                *counts,
                first_id_by_content.get(upload["csv_text"]),
            )
        )
        first_id_by_content.setdefault(upload["csv_text"], upload["upload_id"])
    assert collect_tuples(uploads.validate_csv_uploads(spark, data_dir)) == expected


def test_schema_report_lists_header_and_added_result_columns(spark, data_dir):
    expected = []
    for upload, header, _ in accepted(data_dir):
        columns = header + [name for name in RESULT_COLUMNS if name not in header]
        for index, name in enumerate(columns):
            data_type = "bigint" if index == columns.index("confidence") else "string"
            expected.append(
                (upload["upload_id"], index + 1, name, data_type, index >= len(header))
            )
    assert collect_tuples(uploads.upload_schema_report(spark, data_dir)) == sorted(
        expected
    )


def test_upload_enrichment_matches_list_enrichment(spark, data_dir, tables):
    rows, headers, other_fields = [], {}, {}
    for header, (_, _, row_id, _, fields, has_extra_fields) in expected_records(
        data_dir
    ):
        if not has_extra_fields:
            column_indexes = {
                name: header.index(name)
                for name in ("domain", *RESULT_COLUMNS)
                if name in header
            }
            rows.append(
                {"row_id": row_id}
                | {name: fields[index] for name, index in column_indexes.items()}
            )
            headers[row_id] = header
            other_fields[row_id] = [
                value
                for index, value in enumerate(fields)
                if index not in column_indexes.values()
            ]
    logs = {
        name: read_table_rows(data_dir, name) for name in ("fetch_log", "reply_log")
    }
    expected = {}
    for row in run_sql(tables(domain_list=rows, **logs), ENRICHED_LIST).to_pylist():
        missing_columns = (
            set()
            if row["processed"]
            else set(TEXT_RESULT_COLUMNS) - set(headers[row["row_id"]])
        )
        expected[row["row_id"]] = (
            row
            | dict.fromkeys(missing_columns, "")
            | {"other_fields": other_fields[row["row_id"]]}
        )
    actual = records(
        uploads.enrich_csv_files(spark, data_dir).drop("upload_id", "record_no")
    )
    assert len(actual) == len(expected)
    assert {row["row_id"]: row for row in actual} == expected


def test_writes_enriched_files_and_quarantines_malformed_input(spark, tables, tmp_path):
    texts = [
        'notes,confidence,domain,notes\n"a,\n""b""",x,a.test,N/A\n1,2,3,4,5\nshort,85.7\n',
        "domain\n",
        'domain\n"cut',
    ]
    data_dir = tables(
        csv_uploads=[
            make_upload(upload_id, text) for upload_id, text in enumerate(texts)
        ],
        fetch_log=[fetched(0)],
        reply_log=[
            make_reply(0, 1, {"category": "Other", "website": None, "confidence": 9})
        ],
    )
    uploads.enrich_uploads(
        read_table(spark, data_dir, "csv_uploads"),
        *read_logs(spark, data_dir),
        str(tmp_path),
    )

    batch_dir = Path(BatchStore(spark, f"{tmp_path}/enriched").current())
    first_file, second_file = sorted(batch_dir.glob("upload_id=*/part-*"))
    added_columns = [name for name in RESULT_COLUMNS if name != "confidence"]
    assert list(csv.reader(first_file.read_text().splitlines(keepends=True))) == [
        ["notes", "confidence", "domain", "notes", *added_columns],
        [
            'a,\n"b"',
            "9",
            "a.test",
            "",
            "Other",
            "Unknown",
            "Unknown",
            "N/A",
            "nan",
            "reachable",
            "200",
        ],
        ["short", "85", *[""] * 9],
    ]
    assert second_file.read_text() == ",".join(["domain", *RESULT_COLUMNS]) + "\n"

    quarantine = BatchStore(spark, f"{tmp_path}/quarantine")
    assert collect_tuples(
        quarantine.read("rejected_files", "upload_id long, rejection string")
    ) == [(2, "unclosed_quote")]
    assert collect_tuples(
        quarantine.read("overlong_records", "row_id long, fields array<string>")
    ) == [(1, list("12345"))]


def test_folder_reload_preserves_row_ids_and_quarantines_empty_files(spark, tmp_path):
    def write_and_load(files):
        for name, text in files.items():
            (input_dir / name).write_bytes(text.encode())
        uploads_df = read_upload_folder(spark, str(input_dir), f"{tmp_path}/registry")
        return collect_tuples(
            uploads.load_uploads(uploads_df, f"{tmp_path}/quarantine"),
            "row_id",
            "domain",
        )

    input_dir = tmp_path / "in"
    input_dir.mkdir()
    assert write_and_load({"z é%.csv": "domain\na\nb"}) == [(0, "a"), (1, "b")]
    second_batch = {
        "a.csv": "\ufeffx,domain\r\n1,c\r\n",
        "empty.csv": "",
        "z é%.csv": "domain\na\nb",
    }
    assert write_and_load(second_batch) == [
        (0, "a"),
        (1, "b"),
        (ROW_IDS_PER_UPLOAD, "c"),
    ]
    rejected_df = BatchStore(spark, f"{tmp_path}/quarantine").read(
        "rejected_files", "upload_id long, rejection string"
    )
    assert collect_tuples(rejected_df) == [(2, "empty")]


def test_large_upload_is_read_without_truncation(spark, tables):
    n_repeats = 100_000
    text = (
        "domain,notes\n"
        + 'a.test,"x,""y""\nz"\r\n' * n_repeats
        + 'b.test,"'
        + '""' * n_repeats
        + '"'
    )
    data_dir = tables(csv_uploads=[make_upload(1, text)])
    assert collect_tuples(uploads.validate_csv_uploads(spark, data_dir)) == [
        (1, "ok", n_repeats + 1, 0, 0, 0, None)
    ]
    counts_df = uploads.read_csv_uploads(spark, data_dir).groupBy("fields").count()
    assert collect_tuples(counts_df) == [
        (["a.test", 'x,"y"\nz'], n_repeats),
        (["b.test", '"' * n_repeats], 1),
    ]
