"""Tests for corpus jobs against their SQL equivalents, using the sample tables with injected nulls."""

import duckdb
import pytest
from pyspark.sql import functions as F

from firmscope.llm import jobs, jobs_sql
from firmscope.sources.tables import table_path
from tests.support import collect_tuples

JOBS = {
    jobs.near_copy_groups: ("documents", "text", jobs_sql.NEAR_DUPLICATE_GROUPS),
    jobs.exact_copy_groups: ("documents", "text", jobs_sql.EXACT_DUPLICATE_GROUPS),
    jobs.url_verdicts: ("pages", "url", jobs_sql.URL_VERDICTS),
}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, sample_dir, tmp_path, job):
    table, column, sql = JOBS[job]
    source_df = spark.read.parquet(table_path(sample_dir, table))
    path = table_path(tmp_path, table)
    source_df.withColumn(
        column, F.when(F.crc32(column) % 20 > 0, F.col(column))
    ).write.parquet(path)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{path}/*.parquet").create_view(table)
        expected = connection.sql(sql)
        result_df = job(spark, str(tmp_path))
        assert result_df.columns == expected.columns
        assert collect_tuples(result_df) == sorted(expected.fetchall())
