"""Helpers for building small test tables and comparing results. All generated rows are synthetic."""

import itertools
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.profiles import PROFILES
from firmscope.record import CHOICES
from firmscope.sources.tables import SCHEMAS, table_path

MONDAY = datetime(2025, 3, 3, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_SETTINGS = {
    "vocabulary": [
        {"field_name": field, "allowed_value": value, "sort_no": sort_no}
        for field, values in CHOICES.items()
        for sort_no, value in enumerate(values, 1)
    ],
    "prompt_profiles": [
        {
            "profile_name": p.name,
            "snippet_len": p.snippet_len,
            "prompt_template": p.prompt_template,
        }
        for p in PROFILES.values()
    ],
}
_ids = itertools.count(1000)


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``MONDAY`` (midnight UTC)."""
    return MONDAY + timedelta(minutes=minutes, **timedelta_kwargs)


def listed(
    row_id: int, domain: str | None, category: str | None = None, **cells
) -> dict:
    """Build a ``domain_list`` row."""
    return {
        "row_id": row_id,
        "domain": domain,
        "category": category,
        "added_at": at(),
    } | cells


def make_signup(row_id: int, domain: str | None, **cells) -> dict:
    """Build a ``signups`` row."""
    return {
        "row_id": row_id,
        "country": "Peru",
        "domain": domain,
        "signed_up_at": at(),
    } | cells


def fetched(row_id: int, attempt: int = 1, code: int | None = 200, **cells) -> dict:
    """Build a ``fetch_log`` row, by default a successful HTML response. IDs increase in call order."""
    response = (
        {"status_code": code, "content_type": "text/html", "body": "<p>Hi</p>"}
        if code
        else {}
    )
    return (
        _make_log_entry(row_id, attempt, "fetch_id", "fetched_at")
        | {"url": "https://a.test"}
        | response
        | cells
    )


def make_reply(
    row_id: int, attempt: int = 1, reply: str | dict | None = None, **cells
) -> dict:
    """Build a ``reply_log`` row. A dict ``reply`` is serialized to JSON."""
    reply_text = json.dumps(reply) if isinstance(reply, dict) else reply
    reply_fields = {"key_name": "first", "reply": reply_text, "ended": at(seconds=1)}
    return (
        _make_log_entry(row_id, attempt, "reply_id", "started") | reply_fields | cells
    )


def make_lookup_logs(answers: dict[int, dict]) -> dict[str, list[dict]]:
    """Build fetch and reply logs with a successful fetch and the given answer for each row ID."""
    return {
        "fetch_log": list(map(fetched, answers)),
        "reply_log": [make_reply(row, 1, answer) for row, answer in answers.items()],
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the declared schema of ``table_name``."""
    return pa.Table.from_pylist(rows, _arrow_schema(SCHEMAS[table_name]))


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from ``rows`` using the declared schema of ``table_name``."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = _arrow_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are empty or hold the default settings."""
    for table_name in SCHEMAS:
        table = make_arrow_table(table_name, (_SETTINGS | rows).get(table_name, []))
        pq.write_table(table, table_path(data_dir, table_name), row_group_size=20_000)
    return str(data_dir)


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    return sorted(
        (tuple(row.values()) for row in records(df.select(*columns or "*"))),
        key=_sort_key,
    )


def evaluate(spark: SparkSession, column_fn, texts: list[str | None]) -> list:
    """Apply a column function to each string and return the results in input order."""
    # Force a shuffle; otherwise Spark evaluates the function during planning instead of in a task.
    input_df = make_df(
        spark, list(enumerate(texts)), "place bigint, text string"
    ).repartition(4)
    return [
        value
        for _, value in collect_tuples(
            input_df.select("place", column_fn(F.col("text")).alias("value"))
        )
    ]


def assert_values(spark: SparkSession, column_fn, expected: dict) -> None:
    """Assert that a column function maps each key in ``expected`` to its value."""
    actual = zip(expected, evaluate(spark, column_fn, list(expected)), strict=True)
    assert [
        (text, value, expected[text])
        for text, value in actual
        if value != expected[text]
    ] == []


def read_csv_content(csv_dir: str) -> str:
    """Concatenate a directory's CSV files in filename order, keeping one copy of their shared header."""
    files = [
        path.read_bytes().decode().partition("\n")
        for path in sorted(Path(csv_dir).glob("*.csv"))
    ]
    [header] = {header for header, _, _ in files}
    return header + "\n" + "".join(body for _, _, body in files)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that ``df`` has the same columns and rows as the query result, and return the row count."""
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    expected_rows = sorted(
        (tuple(row.values()) for row in expected.to_pylist()), key=_sort_key
    )
    actual_rows = collect_tuples(df)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)


def _arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))]
    )


def _make_log_entry(
    row_id: int, attempt: int, id_column: str, time_column: str
) -> dict:
    return {
        id_column: next(_ids),
        "row_id": row_id,
        "domain": "a.test",
        "run_name": "night-1",
        "attempt": attempt,
        time_column: at(),
        "logged_at": at(),
    }


def _sort_key(row: tuple) -> list:
    return [(0,) if value is None else (1, value) for value in row]
