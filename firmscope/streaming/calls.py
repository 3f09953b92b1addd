"""Streaming jobs that process the reply log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.functions.replies import KEY_REFUSED_ROUTES
from firmscope.functions.times import MINUTE, time_bucket, micros_between
from firmscope.operators.calls import (
    CALL_COLUMNS,
    resolve_calls,
    classify_attempts_by_route,
)
from firmscope.operators.sites import classify_attempts
from firmscope.streaming.history import History
from firmscope.streaming.job import BatchJob, UpsertJob

# Maximum delay between a site response and the start of a model answer for the two to be joined.
PAIRING_WINDOW = 10 * MINUTE


class ModelCalls(UpsertJob):
    """Track each model call's outcome and retry cost, updating them as attempts arrive."""

    sources = ["reply_log"]
    keys = ["row_id"]
    schema = """
        row_id bigint, outcome string, tries_used int, rotations int, backoff_seconds int,
        json_span string"""

    def plan(self, reply_log: DataFrame) -> DataFrame:
        return resolve_calls(reply_log).select("row_id", *CALL_COLUMNS)


class QuotaWindows(BatchJob):
    """Count attempts per API key in sliding windows and flag windows where most are rejected.

    Each batch stores the count increments from its new attempts, regardless of the window's age.
    """

    sources = ["reply_log"]
    counts = ("n_tries", "n_quota", "n_disabled")

    def plan(self, reply_log: DataFrame) -> DataFrame:
        return classify_attempts_by_route(reply_log).select(
            "reply_id", "key_name", "started", "route"
        )

    def tables_for(self, batch_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        attempts = History(self.spark, self.memory, ["reply_id"], "started").sight(
            batch_df, batch_id
        )
        increments = attempts.new.groupBy(
            "key_name", F.window("started", "10 minutes", "5 minutes")
        ).agg(
            F.count("*").alias("n_tries"),
            *[
                F.count_if(F.col("route") == route).alias(f"n_{route}")
                for route in KEY_REFUSED_ROUTES
            ],
        )
        increments = increments.select(
            "key_name", F.col("window.start").alias("window_start"), *self.counts
        )
        return {"additions": increments}

    def read(self) -> DataFrame:
        schema = "key_name string, window_start timestamp, n_tries bigint, n_quota bigint, n_disabled bigint"
        windows = self.store.read("additions", schema).groupBy(
            "key_name", "window_start"
        )
        totals = windows.agg(*[F.sum(name).alias(name) for name in self.counts])
        return totals.withColumn(
            "alert", 2 * (F.col("n_quota") + F.col("n_disabled")) > F.col("n_tries")
        )


class ResponseAnswerPairs(BatchJob):
    """Join site responses to model answers for the same row that started within the next ten minutes.

    Each pair is written by the batch in which the second of its two entries arrives.
    """

    sources = ["fetch_log", "reply_log"]
    schema = """
        fetch_id bigint, reply_id bigint, row_id bigint, website_status string, json_span string,
        wait_micros bigint"""

    def plan(self, fetch_log: DataFrame, reply_log: DataFrame) -> DataFrame:
        responses = classify_attempts(fetch_log).filter("answered")
        responses = responses.select(
            F.lit(True), "fetch_id", "row_id", "fetched_at", "website_status"
        )
        answers = classify_attempts_by_route(reply_log).filter(
            F.col("error_text").isNull()
        )
        answers = answers.select(
            F.lit(False), "reply_id", "row_id", "started", "json_span"
        )
        return responses.union(answers).toDF(
            "is_response", "entry_id", "row_id", "at", "content"
        )

    def tables_for(self, batch_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        history = History(
            self.spark, self.memory, ["is_response", "entry_id"], "at", reach_days=1
        )
        entries = history.sight(batch_df.filter(F.col("content").isNotNull()), batch_id)
        new_df = entries.new
        earlier_df = entries.earlier.join(entries.new, "row_id", "left_semi")
        return {
            "pairs": _join_pairs(new_df, new_df.unionByName(earlier_df)).union(
                _join_pairs(earlier_df, new_df)
            )
        }

    def read(self) -> DataFrame:
        return self.store.read("pairs", self.schema)


def _join_pairs(response_source: DataFrame, answer_source: DataFrame) -> DataFrame:
    # Add a time bucket to the join key to avoid a Cartesian product for a row_id with many entries.
    bucket = time_bucket("at", PAIRING_WINDOW)
    wait_micros = micros_between("fetched_at", "started")
    responses = response_source.filter("is_response").select(
        "row_id", F.explode(F.array(bucket, bucket + 1)), "entry_id", "at", "content"
    )
    answers = answer_source.filter(~F.col("is_response")).select(
        "row_id", bucket, "entry_id", "at", "content"
    )
    return (
        responses.toDF("row_id", "slot", "fetch_id", "fetched_at", "website_status")
        .join(
            answers.toDF("row_id", "slot", "reply_id", "started", "json_span"),
            ["row_id", "slot"],
        )
        .filter(wait_micros.between(0, PAIRING_WINDOW))
        .select(
            "fetch_id",
            "reply_id",
            "row_id",
            "website_status",
            "json_span",
            wait_micros.alias("wait_micros"),
        )
    )


def stream_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reply log and return each call's outcome and retry cost."""
    return ModelCalls.replay(spark, data_dir)


def stream_quota_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reply log and return counts and alerts per API key and ten-minute window."""
    return QuotaWindows.replay(spark, data_dir)


def stream_join_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs and return site responses joined to the model answers that followed them."""
    return ResponseAnswerPairs.replay(spark, data_dir)
