"""Tests that CSV lists are parsed correctly, quarantined or rejected. The malformed files are synthetic."""

import csv
import io
import random

import pytest

from firmscope.sources.csv_files import read_csv_list
from firmscope.sources.store import BatchStore
from tests.support import collect_tuples


@pytest.fixture
def folder_of(tmp_path):
    def write_csv_files(*texts: str) -> str:
        (tmp_path / "in").mkdir()
        for index, text in enumerate(texts):
            (tmp_path / "in" / f"{index}.csv").write_bytes(text.encode())
        return f"{tmp_path}/in"

    return write_csv_files


@pytest.mark.parametrize(
    ("texts", "message"),
    [
        (
            ["domain,country\na.test,DE\n", "country,domain\nFR,b.test\n"],
            "different headers",
        ),
        (
            ["domain\nz.test\n", 'domain\n"a.test\nb.test\nc.test\n', 'domain\n"d"\n'],
            r"1\.csv has a quote that is never",
        ),
        (["domain,country\na.test,DE,extra\n"], "more fields than its header"),
        (["name\na.test\n"], "no column named domain"),
        ([""], "no column named domain"),
    ],
)
def test_rejects_malformed_files(spark, folder_of, texts, message):
    with pytest.raises(ValueError, match=message):
        read_csv_list(spark, folder_of(*texts))


def test_quarantines_records_with_extra_fields_and_preserves_row_ids(
    spark, folder_of, tmp_path
):
    list_df = read_csv_list(
        spark,
        folder_of("domain,country\na.test,DE,extra\nb.test\n"),
        f"{tmp_path}/aside",
    )
    assert collect_tuples(list_df) == [(1, "b.test", None)]
    quarantine_df = BatchStore(spark, f"{tmp_path}/aside").read(
        "overlong_records", "row_id bigint, record string"
    )
    assert collect_tuples(quarantine_df) == [(0, "a.test,DE,extra")]


def test_renames_duplicate_columns_without_dropping_any(spark, folder_of):
    list_df = read_csv_list(
        spark,
        folder_of("Domain,domain,category,category,domain,,x,X\n1,2,3,4,5,6,7,8\n"),
    )
    assert list_df.columns == [
        "row_id",
        "Domain_",
        "domain",
        "category",
        "category_",
        "domain__",
        "_c5",
        "x",
        "X_",
    ]
    assert collect_tuples(list_df) == [(0, *"12345678")]


def test_handles_mixed_line_endings_and_quoted_newlines(spark, folder_of):
    first_csv = '﻿domain,x\na.test\r\n\r\n"b\r\n\nc",5" disk\n'
    second_csv = "\n\ndomain,x\r\ndomain,x"
    assert collect_tuples(
        read_csv_list(spark, folder_of(first_csv, "", second_csv))
    ) == [
        (0, "a.test", None),
        (1, "b\r\n\nc", '5" disk'),
        (2, "domain", "x"),
    ]


@pytest.mark.parametrize("signs", ['ab,"', 'ab,"\n\r'])
def test_large_file_is_split_across_partitions(large_plans, folder_of, signs):
    rng, buffer = random.Random(18), io.StringIO()
    rows = [
        ["".join(rng.choices(signs, k=rng.randint(1, 12))) for _ in range(2)]
        for _ in range(4000)
    ]
    csv.writer(buffer).writerows([["domain", "notes"], *rows])
    session = large_plans.newSession()
    input_dir = folder_of(buffer.getvalue())
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    list_df = read_csv_list(session, input_dir)
    assert list_df.rdd.getNumPartitions() > 1
    assert collect_tuples(list_df) == [
        (row_id, *row) for row_id, row in enumerate(rows)
    ]
