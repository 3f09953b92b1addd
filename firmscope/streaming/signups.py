"""Streaming jobs that process new signups."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.functions.cells import is_missing
from firmscope.operators.enrichment import (
    apply_records,
    finish_records,
    build_lookup_records,
)
from firmscope.operators.id_sets import id_extent, filter_by_ids
from firmscope.operators.lists import get_finished_rows, prepare_list, get_todo_rows
from firmscope.profiles import GAPFILL, Profile
from firmscope.record import RESULT_SCHEMA
from firmscope.sources.scratch import materialize, materialize_with_metrics
from firmscope.sources.tables import read_list, read_logs
from firmscope.streaming.job import BatchJob

logger = logging.getLogger(__name__)


class EnrichedSignups(BatchJob):
    """Enrich signups as they arrive and append each one exactly once.

    Each batch resolves only the log entries for its rows and skips files outside their ID range, so
    a run with no new signups does not read the logs.
    """

    sources = ["signups"]
    schema = f"row_id bigint, country string, domain string, {RESULT_SCHEMA}, processed boolean"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        root: str,
        fetch_log: DataFrame,
        reply_log: DataFrame,
        profile: Profile = GAPFILL,
    ):
        super().__init__(spark, inbox, root)
        self.fetch_log = fetch_log
        self.reply_log = reply_log
        self.profile = profile

    def plan(self, signups: DataFrame) -> DataFrame:
        return prepare_list(signups.drop("signed_up_at"))

    def tables_for(self, batch_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        # A stream-static join would shuffle both logs in full for every batch.
        signups, batch_metrics = materialize_with_metrics(
            batch_df, extent=id_extent(F.col("row_id"))
        )
        extent = batch_metrics["extent"]
        pending = get_todo_rows(signups)
        lookups = build_lookup_records(
            *(
                filter_by_ids(log, pending, "row_id", extent)
                for log in (self.fetch_log, self.reply_log)
            )
        )
        pages = self.fetch_log.filter(
            F.col("row_id").between(extent.lowest, extent.highest)
        )
        records, record_metrics = materialize_with_metrics(
            finish_records(lookups, pages, self.profile), n_rows=F.count("*")
        )
        logger.info("processing %d rows", record_metrics["n_rows"])
        return {"signups": apply_records(signups, records)}

    def read(self) -> DataFrame:
        return self.store.read("signups", self.schema)


class NewDomains(BatchJob):
    """Queue each distinct signup domain for lookup, unless it is already enriched in the domain list.

    The queue doubles as the deduplication state. Unlike a streaming ``dropDuplicates``, this
    pre-aggregates signups before the shuffle, which avoids skew from large email providers.
    """

    sources = ["signups"]
    schema = "domain string, row_id bigint"

    def __init__(
        self, spark: SparkSession, inbox: str, root: str, domain_list: DataFrame
    ):
        super().__init__(spark, inbox, root)
        self.enriched_domains = get_finished_rows(domain_list).select("domain")

    def plan(self, signups: DataFrame) -> DataFrame:
        return signups.filter(~is_missing(F.col("domain"))).select("domain", "row_id")

    def tables_for(self, batch_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        batch_domains = materialize(
            batch_df.groupBy("domain").agg(F.min("row_id").alias("row_id"))
        )
        # Semi-join to the batch first so that a small batch does not shuffle all known domains.
        known_domains = self.enriched_domains.union(
            self.read().select("domain")
        ).distinct()
        matched_domains = known_domains.join(batch_domains, "domain", "left_semi")
        return {"queue": batch_domains.join(matched_domains, "domain", "left_anti")}

    def read(self) -> DataFrame:
        return self.store.read("queue", self.schema)


def stream_enrich_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the signups, enrich them from the stored logs, and return the result."""
    fetch_log, reply_log = read_logs(spark, data_dir)
    return EnrichedSignups.replay(
        spark, data_dir, fetch_log=fetch_log, reply_log=reply_log
    )


def stream_new_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the signups and return the lookup queue of domains that are not yet enriched."""
    return NewDomains.replay(
        spark, data_dir, domain_list=read_list(spark, data_dir, "domain_list")
    )
