"""Base classes for starting, resuming and replaying streaming jobs."""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firmscope.sources.arrivals import read_arrivals, replay_arrivals
from firmscope.sources.scratch import scratch_path, scratch_scope
from firmscope.sources.store import BatchStore, KeyedTable

logger = logging.getLogger(__name__)

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


class StreamJob(ABC):
    """A job that streams its ``sources`` from ``inbox`` and stores output and checkpoints under ``root``.

    Restarting with the same ``root`` resumes after the last committed batch.
    """

    sources: ClassVar[list[str]]

    def __init__(self, spark: SparkSession, inbox: str, root: str):
        self.spark = spark
        self.inbox = inbox
        self.output = f"{root}/output"
        self.progress = f"{root}/progress"

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame from one input stream per source."""

    @abstractmethod
    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of new or updated rows. Must be idempotent, as a batch may be replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output committed so far."""

    def start(self, **trigger) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="1 minute"``."""
        streams = [read_arrivals(self.spark, self.inbox, name) for name in self.sources]
        writer = (
            self.plan(*streams).writeStream.outputMode("update").foreachBatch(self.save)
        )
        writer = writer.option("checkpointLocation", self.progress)
        with _apply_state_settings(self.spark):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available files, log each batch's progress, and stop."""
        query = self.start(availableNow=True)
        terminated = False
        last_logged_id = -1
        try:
            while not terminated:
                terminated = query.awaitTermination(1)
                for progress in query.recentProgress:
                    if progress.batchId > last_logged_id:
                        last_logged_id = progress.batchId
                        logger.info(
                            "batch %d is saved; %d rows arrived",
                            last_logged_id,
                            progress.numInputRows,
                        )
        finally:
            query.stop()

    @classmethod
    def replay(cls, spark: SparkSession, data_dir: str, **job_kwargs) -> DataFrame:
        """Replay stored tables in chunks, restarting the job between chunks, and return the result."""
        job = cls(
            spark,
            scratch_path(spark, "inbox"),
            scratch_path(spark, "stream"),
            **job_kwargs,
        )
        for _ in replay_arrivals(spark, data_dir, cls.sources, job.inbox):
            job.catch_up()
        return job.read()


class UpsertJob(StreamJob):
    """A streaming aggregation that upserts its updated rows into a keyed table."""

    schema: ClassVar[str]
    keys: ClassVar[list[str]]

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table()
        if table.upserts.has(batch_id):
            # The rows are already written, but Spark only commits state once the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.output, self.schema, self.keys)


class BatchJob(StreamJob):
    """A job that appends a set of tables per micro-batch and uses its own stored output as state."""

    def __init__(self, spark: SparkSession, inbox: str, root: str):
        super().__init__(spark, inbox, root)
        self.store = BatchStore(spark, self.output)
        self.memory = f"{root}/memory"

    @abstractmethod
    def tables_for(self, batch_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        """Return the rows to append for this batch, keyed by table name."""

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.store.has(batch_id):
            with scratch_scope(self.spark):
                self.store.append(batch_id, **self.tables_for(batch_df, batch_id))


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them when it starts."""
    with _settings_lock:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
