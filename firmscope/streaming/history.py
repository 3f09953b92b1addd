"""History of the log entries a stream has processed, stored as Parquet alongside its output.

Deduplicating or joining entries that arrive days late requires the full history, which is too large
for a state store. Entries are partitioned by day, so each batch reads only the partitions it needs.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.functions.times import DAY, time_bucket
from firmscope.sources import folders
from firmscope.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class BatchEntries:
    """A batch's previously unseen entries, and earlier batches' entries from the same or nearby days."""

    new: DataFrame
    earlier: DataFrame


@dataclass(frozen=True)
class History:
    """Log entries partitioned as ``day=D/batch=N`` under ``root``, so listings and reads are pruned by day.

    Attributes:
        reach_days: Number of days of history to read before and after each day in a batch.
    """

    spark: SparkSession
    root: str
    id_columns: Sequence[str]
    time_column: str
    reach_days: int = 0

    def sight(self, batch_df: DataFrame, batch_id: int) -> BatchEntries:
        """Deduplicate a batch against earlier batches and persist its new entries. Idempotent on replay."""
        dated_df = batch_df.distinct().withColumn(
            "day", time_bucket(self.time_column, DAY)
        )
        # Safe to collect: the number of days is bounded by the date range, not by the batch size.
        new_df, metrics = materialize_with_metrics(dated_df, days=F.collect_set("day"))
        days = {
            day + offset
            for day in metrics["days"]
            for offset in range(-self.reach_days, self.reach_days + 1)
        }
        batch_paths = [
            path
            for day in days
            for path in folders.find(self.spark, f"{self.root}/day={day}", "batch=*")
        ]
        earlier_df = new_df.limit(0)
        if paths := [
            path for path in batch_paths if int(path.rpartition("=")[2]) < batch_id
        ]:
            earlier_df = (
                self.spark.read.schema(new_df.schema)
                .option("basePath", self.root)
                .parquet(*paths)
                .drop("batch")
            )
            duplicates_df = earlier_df.join(new_df, list(self.id_columns), "left_semi")
            new_df = materialize(
                new_df.join(duplicates_df, list(self.id_columns), "left_anti")
            )
        self._remember(new_df, batch_id)
        return BatchEntries(new_df, earlier_df)

    def _remember(self, entries: DataFrame, batch_id: int) -> None:
        with folders.temporary(
            self.spark, f"{self.root}/_staging/{uuid.uuid4().hex}"
        ) as staging_dir:
            entries.hint("rebalance", "day").write.partitionBy("day").parquet(
                f"{staging_dir}/days"
            )
            for partition_dir in folders.find(
                self.spark, f"{staging_dir}/days", "day=*"
            ):
                target_dir = (
                    f"{self.root}/{partition_dir.rpartition('/')[2]}/batch={batch_id}"
                )
                if not folders.exists(self.spark, target_dir):
                    folders.rename(self.spark, partition_dir, target_dir)
