"""Incremental jobs that maintain a table across runs: resumable batch writes, merges and upserts."""

import logging
from collections.abc import Iterator
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmscope.functions.urls import normalize_domain
from firmscope.operators.calls import DEFAULT_MAX_ATTEMPTS
from firmscope.operators.enrichment import (
    apply_records,
    audit_records,
    finish_records,
    build_lookup_records,
)
from firmscope.operators.lists import get_finished_rows, prepare_list, get_todo_rows
from firmscope.operators.ordered import iter_batches
from firmscope.profiles import STANDARD, Profile
from firmscope.record import RESULT_COLUMNS, RESULT_SCHEMA
from firmscope.sources.arrivals import split_by_arrival
from firmscope.sources.scratch import (
    materialize,
    materialize_with_metrics,
    save_with_metrics,
    scratch_path,
    scratch_scope,
)
from firmscope.sources.store import BatchStore, KeyedTable
from firmscope.sources.tables import read_list, read_logs, read_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Progress:
    """Progress of a run as of batch ``batch_no`` (1-based).

    ``rows_done`` includes failed rows, and ``rows_total`` includes rows that need no lookup.
    """

    batch_no: int = 0
    last_row_id: int | None = None
    rows_done: int = 0
    rows_failed: int = 0
    rows_total: int = 0
    saved_in_run: int = 0

    @property
    def percent_done(self) -> float:
        """Percentage of rows done, rounded half up to one decimal place."""
        return (
            (2000 * self.rows_done + self.rows_total)
            // max(2 * self.rows_total, 1)
            / 10
        )

    def __str__(self) -> str:
        return f"batch {self.batch_no} is saved: {self.rows_done} of {self.rows_total} rows done ({self.percent_done}%)"


class SavedRecords:
    """Enrichment records, checkpointed in batches so the job can be stopped at any point and resumed.

    A batch's records and progress report are committed atomically. Each instance represents one run.
    """

    _REPORT_SCHEMA = """
        batch_no int, last_row_id bigint, rows_done bigint, rows_failed bigint, rows_total bigint,
        saved_in_run int, percent_done double"""

    def __init__(self, spark: SparkSession, root: str, profile: Profile = STANDARD):
        self.store = BatchStore(spark, root)
        self.profile = profile
        latest_report = self.store.read(
            "report", self._REPORT_SCHEMA, self.store.numbers()[-1:]
        ).first()
        self.progress = Progress(*latest_report[:-1]) if latest_report else Progress()
        self.run_no = self.progress.saved_in_run + 1

    def read(self) -> DataFrame:
        """Return the saved records, each with the number of the run that saved it."""
        audit_schema = "prompt string, json_span string," if self.profile.audit else ""
        return self.store.read(
            "records",
            f"row_id bigint, {RESULT_SCHEMA}, {audit_schema} saved_in_run int",
        )

    def reports(self) -> DataFrame:
        """Return the ``Progress`` recorded after each batch."""
        return self.store.read("report", self._REPORT_SCHEMA)

    def applied_to(self, list_df: DataFrame) -> DataFrame:
        """Return the full list, updated with the records saved so far."""
        return apply_records(prepare_list(list_df), self.read())

    def save(
        self,
        pending: DataFrame,
        fetch_log: DataFrame,
        reply_log: DataFrame,
        max_attempts: int,
        rows_total: int,
    ) -> Progress:
        """Resolve the ``pending`` rows from the logs and save them as the next batch."""
        previous = self.progress
        finalize = audit_records if self.profile.audit else finish_records
        lookups = build_lookup_records(fetch_log, reply_log, max_attempts).join(
            pending, "row_id"
        )
        records = finalize(lookups, fetch_log, self.profile, "failed").withColumn(
            "saved_in_run", F.lit(self.run_no)
        )
        with self.store.new_batch(previous.batch_no) as batch_dir:
            _, metrics = save_with_metrics(
                records,
                f"{batch_dir}/table=records",
                last=F.max("row_id"),
                done=F.count("*"),
                failed=F.count_if("failed"),
            )
            progress = Progress(
                previous.batch_no + 1,
                metrics["last"] if metrics["done"] else previous.last_row_id,
                previous.rows_done + metrics["done"],
                previous.rows_failed + metrics["failed"],
                rows_total,
                self.run_no,
            )
            progress_struct = F.struct(
                *map(F.lit, (*astuple(progress), progress.percent_done))
            )
            report = progress_struct.cast(StructType.fromDDL(self._REPORT_SCHEMA))
            self.store.spark.range(0, 1, 1, 1).select(
                F.inline(F.array(report))
            ).write.parquet(f"{batch_dir}/table=report")
        self.progress = progress
        logger.info("%s", progress)
        return progress

    def save_batches(
        self,
        list_df: DataFrame,
        fetch_log: DataFrame,
        reply_log: DataFrame,
        max_attempts: int = DEFAULT_MAX_ATTEMPTS,
        batch_rows: int = 100_000_000,
        stop_after: int | None = None,
    ) -> Iterator[Progress]:
        """Process the pending rows after the last checkpoint, one ``row_id`` range per batch.

        Each range filter is pushed down to both log scans, so a saved range is never reprocessed, even
        if a record in it failed and therefore still looks pending.
        """
        row_id = F.col("row_id")
        rows_total = list_df.count()
        pending = get_todo_rows(list_df)
        if self.progress.last_row_id is not None:
            pending = pending.filter(row_id > self.progress.last_row_id)
        for batch, _ in iter_batches(pending, batch_rows, stop_after):
            in_range = row_id.between(*batch.agg(F.min(row_id), F.max(row_id)).first())
            with scratch_scope(self.store.spark):
                self.save(
                    batch,
                    fetch_log.filter(in_range),
                    reply_log.filter(in_range),
                    max_attempts,
                    rows_total,
                )
            yield self.progress


class StoredList:
    """A cleaned list stored as a table, with a cell-level change log of all merges.

    ``extra_schema`` declares the list's columns other than ``row_id`` and the result columns.
    """

    def __init__(
        self, spark: SparkSession, root: str, extra_schema: str = "domain string"
    ):
        self.table = KeyedTable(
            spark, root, f"row_id bigint, {extra_schema}, {RESULT_SCHEMA}", ["row_id"]
        )

    def load(self, list_df: DataFrame) -> None:
        """Clean the list rows and upsert them by ``row_id``."""
        self.table.upsert(prepare_list(list_df))

    def read(self) -> DataFrame:
        """Return the current state of the list."""
        return self.table.read()

    def merge(self, records: DataFrame) -> int:
        """Update the result columns of rows matching ``records`` and return the number of changed rows.

        Only changed rows are written, together with their change log. No rows are inserted.
        """
        new_values = F.col("new")
        updates = records.select("row_id", F.struct(*RESULT_COLUMNS).alias("new"))
        changed_rows = (
            self.read()
            .join(updates, "row_id")
            .filter(new_values != F.struct(*RESULT_COLUMNS))
        )
        changed_rows, metrics = materialize_with_metrics(
            changed_rows, n_rows=F.count("*")
        )
        if metrics["n_rows"]:
            change_structs = [
                F.struct(
                    F.lit(name).alias("field_name"),
                    F.col(name).cast("string").alias("old_value"),
                    new_values[name].cast("string").alias("new_value"),
                )
                for name in RESULT_COLUMNS
            ]
            changes = changed_rows.select("row_id", F.inline(F.array(*change_structs)))
            changes = changes.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
            merged = changed_rows.withColumns(
                {name: new_values[name] for name in RESULT_COLUMNS}
            ).drop("new")
            self.table.upsert(merged, changes=changes)
        return metrics["n_rows"]

    def change_log(self) -> DataFrame:
        """Return the cell-level changes of all merges; ``batch`` identifies the merge."""
        schema = "row_id bigint, field_name string, old_value string, new_value string, batch bigint"
        return self.table.upserts.read("changes", schema)


class DomainDirectory:
    """A table of the latest finished record per domain, independent of load order."""

    def __init__(self, spark: SparkSession, root: str):
        schema = f"""
            domain string, row_id bigint, {RESULT_SCHEMA},
            first_added timestamp, last_added timestamp, n_rows bigint"""
        self.table = KeyedTable(spark, root, schema, ["domain"])

    def read(self) -> DataFrame:
        """Return the directory, with one row per domain."""
        return self.table.read()

    def load(self, list_df: DataFrame) -> None:
        """Upsert the finished rows of ``list_df``. Previously loaded rows are not counted again."""
        loaded_ids = self.table.upserts.read("loaded", "row_id bigint")
        finished = get_finished_rows(list_df).withColumn(
            "domain", normalize_domain(F.col("domain"))
        )
        new_rows = materialize(
            finished.filter(F.col("domain") != "").join(
                loaded_ids, "row_id", "left_anti"
            )
        )
        new_entries = new_rows.select(
            "domain",
            "row_id",
            *RESULT_COLUMNS,
            F.col("added_at").alias("first_added"),
            F.col("added_at").alias("last_added"),
            F.lit(1).cast("bigint").alias("n_rows"),
        )
        existing_entries = self.read().join(
            new_rows.select("domain").distinct(), "domain", "left_semi"
        )
        latest_record = F.max_by(
            F.struct("row_id", *RESULT_COLUMNS), F.struct("last_added", "row_id")
        )
        merged = (
            new_entries.unionByName(existing_entries)
            .groupBy("domain")
            .agg(
                latest_record.alias("newest"),
                F.min("first_added").alias("first_added"),
                F.max("last_added").alias("last_added"),
                F.sum("n_rows").alias("n_rows"),
            )
        )
        merged = merged.select(
            "domain", "newest.*", "first_added", "last_added", "n_rows"
        )
        self.table.upsert(merged, loaded=new_rows.select("row_id"))


def enrich_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the domain list with a job that stops halfway through the logged rows and then resumes.

    The result matches an uninterrupted run; ``saved_in_run`` identifies the run that saved each row.
    """
    list_df = read_list(spark, data_dir, "domain_list")
    logs = read_logs(spark, data_dir)
    output_path = scratch_path(spark, "resumable")
    pending = get_todo_rows(list_df)
    min_id, max_id = (agg_fn("row_id").cast("decimal(20)") for agg_fn in (F.min, F.max))
    midpoint = (
        build_lookup_records(*logs)
        .join(pending, "row_id")
        .agg((min_id + max_id) / 2)
        .scalar()
    )
    first_half_count = pending.filter(F.col("row_id") <= midpoint).count()
    list(
        SavedRecords(spark, output_path).save_batches(
            list_df, *logs, stop_after=first_half_count
        )
    )
    resumed = SavedRecords(spark, output_path)
    list(resumed.save_batches(list_df, *logs))
    return resumed.applied_to(list_df)


def merge_records_into_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the logged records into the stored domain list and return the changed cells."""
    stored_list = StoredList(spark, scratch_path(spark, "list"))
    stored_list.load(read_list(spark, data_dir, "domain_list"))
    lookups = build_lookup_records(*read_logs(spark, data_dir))
    stored_list.merge(
        lookups.join(get_todo_rows(stored_list.read()), "row_id", "left_semi")
    )
    return stored_list.change_log().drop("batch")


def upsert_domain_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the domain directory by upserting the domain list in several incremental loads."""
    directory = DomainDirectory(spark, scratch_path(spark, "directory"))
    for batch in split_by_arrival(read_table(spark, data_dir, "domain_list"), "row_id"):
        directory.load(batch)
    return directory.read()
