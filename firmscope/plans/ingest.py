"""Ingest raw logs into date-partitioned tables, deduplicating redeliveries and quarantining invalid entries.

Each load writes one batch containing ``table=accepted`` and ``table=quarantine``, both partitioned
by date. A load revalidates all entries of the rows it affects, so verdicts do not depend on how loads
are split or ordered. An entry whose verdict changes is rewritten, and its previous version gets a
tombstone in ``table=withdrawn``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.functions.times import HOUR, micros_between, utc_date
from firmscope.functions.urls import URL_PREFIXES, candidate_addresses
from firmscope.operators.calls import DEFAULT_MAX_ATTEMPTS
from firmscope.operators.id_sets import id_extent, filter_by_ids
from firmscope.sources.scratch import materialize_with_metrics, scratch_path
from firmscope.sources.store import BatchStore
from firmscope.sources.tables import SCHEMAS, read_validated, table_path

# Target number of entries per write task, which determines how many tasks write each date partition.
ENTRIES_PER_FILE = 50_000


@dataclass(frozen=True)
class LogSpec:
    """Ingestion settings for one of the two logs.

    ``fault`` returns the validation error of the entry retained for an attempt, or null if it is valid.
    In a ``gapless`` log, an entry is also invalid if the previous attempt is missing.
    """

    name: str
    entry_id: str
    attempts: int
    event_time: str
    date_column: str
    fault: Callable[[], Column]
    gapless: bool = False


def _fetch_validation_error() -> Column:
    status_code = F.col("status_code")
    error_class = F.col("error_class")
    expected_url = F.get(candidate_addresses(F.col("domain")), F.col("attempt") - 1)
    return (
        F.when(F.col("url") != expected_url, "wrong_url")
        .when(status_code.isNull() & error_class.isNull(), "no_outcome")
        .when(status_code.isNotNull() & error_class.isNotNull(), "two_outcomes")
        .when(~status_code.between(100, 599), "bad_code")
    )


def _reply_validation_error() -> Column:
    return (
        F.when(
            F.col("reply").isNotNull() & F.col("error_text").isNotNull(), "two_outcomes"
        )
        .when(F.col("ended").isNull(), "no_end")
        .when(F.col("ended") < F.col("started"), "ends_before_start")
    )


FETCHES = LogSpec(
    "fetch_log",
    "fetch_id",
    len(URL_PREFIXES),
    "fetched_at",
    "fetch_date",
    _fetch_validation_error,
)
REPLIES = LogSpec(
    "reply_log",
    "reply_id",
    DEFAULT_MAX_ATTEMPTS,
    "started",
    "call_date",
    _reply_validation_error,
    gapless=True,
)


class IngestedLog:
    """The date-partitioned accepted and quarantine tables of one log."""

    def __init__(self, spark: SparkSession, root: str, kind: LogSpec):
        self.store = BatchStore(spark, root)
        self.kind = kind

    def accepted(self) -> DataFrame:
        """Return the deduplicated entries that passed validation."""
        return self._read("accepted")

    def quarantine(self) -> DataFrame:
        """Return the deduplicated entries that failed validation, with their ``verdict``."""
        return self._read("quarantine")

    def ledger(self) -> DataFrame:
        """Return each entry's date, verdict, late-arrival flag (over an hour) and number of copies."""
        columns = (
            self.kind.entry_id,
            "row_id",
            self.kind.date_column,
            "verdict",
            "late",
            "n_copies",
        )
        return self.accepted().union(self.quarantine()).select(*columns)

    def load(self, path: str) -> None:
        """Ingest raw Parquet files, skipping entries that were already loaded."""
        spec = self.kind
        previous_verdict = F.col("former")
        raw = read_validated(self.store.spark, path, spec.name)
        existing = self.accepted().union(self.quarantine())
        verdicts, metrics = materialize_with_metrics(
            self._new_verdicts(raw, existing),
            corrected=id_extent(
                F.when(previous_verdict.isNotNull(), F.col(spec.entry_id))
            ),
        )
        with self.store.new_batch() as batch_dir:
            tombstones = verdicts.filter(previous_verdict.isNotNull()).select(
                spec.entry_id, previous_verdict.alias("verdict")
            )
            if metrics["corrected"].most_words:
                raw = raw.union(
                    filter_by_ids(
                        existing,
                        tombstones,
                        spec.entry_id,
                        metrics["corrected"],
                        raw.columns,
                    )
                )
                tombstones.write.parquet(f"{batch_dir}/table=withdrawn")
            self._laid_out(raw, verdicts).write.mode("append").partitionBy(
                "table", spec.date_column
            ).parquet(batch_dir)

    def _laid_out(self, entries: DataFrame, verdicts: DataFrame) -> DataFrame:
        """Deduplicate the entries that have a verdict and repartition by date. Full entries are shuffled once."""
        entry_id = self.kind.entry_id
        date_column = self.kind.date_column
        # One row per date, so this stays small enough to broadcast.
        file_counts = verdicts.groupBy(date_column).agg(
            F.ceil(F.count("*") / ENTRIES_PER_FILE).alias("n_files")
        )
        event_date = utc_date(self.kind.event_time).alias(date_column)
        dated = entries.select(entry_id, event_date, F.struct("*").alias("entry"))
        combined = dated.unionByName(verdicts, allowMissingColumns=True).join(
            F.broadcast(file_counts), date_column
        )
        partitioned = combined.withColumn(
            "file", F.pmod(F.xxhash64(entry_id), "n_files")
        ).repartition(date_column, "file")
        agg_exprs = [
            F.first(name, ignorenulls=True).alias(name)
            for name in ("entry", "n_copies", "verdict")
        ]
        deduplicated = (
            partitioned.groupBy(date_column, "file", entry_id)
            .agg(*agg_exprs)
            .filter(F.col("verdict").isNotNull())
        )
        return deduplicated.select(
            "entry.*", "n_copies", "verdict", date_column
        ).withColumns(
            {
                "late": micros_between(self.kind.event_time, "logged_at") > HOUR,
                "table": F.when(F.col("verdict") == "ok", "accepted").otherwise(
                    "quarantine"
                ),
            }
        )

    def _new_verdicts(self, raw: DataFrame, existing: DataFrame) -> DataFrame:
        """Return new and changed verdicts, with any previous verdict in ``former``. Page bodies are not read."""
        spec = self.kind
        previous_verdict = F.col("former")
        affected = existing.join(raw, "row_id", "left_semi").select(
            *raw.columns, "n_copies", "verdict"
        )
        combined = raw.unionByName(affected, allowMissingColumns=True)
        entries = combined.groupBy(
            spec.entry_id, "attempt", utc_date(spec.event_time).alias(spec.date_column)
        ).agg(
            F.coalesce(F.max("n_copies"), F.count("*")).alias("n_copies"),
            F.max("verdict").alias("former"),
            F.max(spec.fault()).alias("fault"),
        )
        verdict = (
            F.when(~F.col("attempt").between(1, spec.attempts), "bad_attempt")
            .when(F.col("after_gap").isNull(), "superseded")
            .otherwise(
                F.coalesce(
                    "fault",
                    F.when(F.col("after_gap") & F.lit(spec.gapless), "after_gap"),
                    F.lit("ok"),
                )
            )
        )
        validated = entries.join(
            self._counting(combined), spec.entry_id, "left"
        ).withColumn("verdict", verdict)
        changed = validated.filter(~previous_verdict.eqNullSafe(F.col("verdict")))
        return changed.select(
            spec.entry_id, spec.date_column, "n_copies", "verdict", previous_verdict
        )

    def _counting(self, entries: DataFrame) -> DataFrame:
        """Return the minimum entry ID per row and attempt, flagging whether the previous attempt is missing."""
        min_ids = [
            F.min(F.when(F.col("attempt") == attempt, F.col(self.kind.entry_id)))
            for attempt in range(1, self.kind.attempts + 1)
        ]
        by_row = entries.groupBy("row_id").agg(F.array(*min_ids).alias("lowest"))
        by_attempt = by_row.select(
            "lowest", F.posexplode("lowest").alias("index", self.kind.entry_id)
        )
        after_gap = (F.col("index") > 0) & F.get("lowest", F.col("index") - 1).isNull()
        return by_attempt.select(self.kind.entry_id, after_gap.alias("after_gap"))

    def _read(self, table: str) -> DataFrame:
        metadata_schema = f"n_copies bigint, verdict string, late boolean, {self.kind.date_column} date"
        entries = self.store.read(
            table, f"{SCHEMAS[self.kind.name]}, {metadata_schema}"
        )
        # An entry never reverts to an earlier verdict, so (entry ID, verdict) identifies the stale version.
        tombstones = self.store.read(
            "withdrawn", f"{self.kind.entry_id} bigint, verdict string"
        )
        return entries.join(tombstones, tombstones.columns, "left_anti").select(
            *entries.columns
        )


def ingest_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the fetch log into its date-partitioned table and return each entry's verdict."""
    return _ingest(spark, data_dir, FETCHES)


def ingest_reply_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the reply log into its date-partitioned table and return each entry's verdict."""
    return _ingest(spark, data_dir, REPLIES)


def _ingest(spark: SparkSession, data_dir: str, kind: LogSpec) -> DataFrame:
    log = IngestedLog(spark, scratch_path(spark, kind.name), kind)
    log.load(table_path(data_dir, kind.name))
    return log.ledger()
