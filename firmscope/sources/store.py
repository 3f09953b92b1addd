"""Append-only output storage in numbered batches.

Each batch is written to a hidden staging folder and committed atomically by renaming it to
``batch=N``. Data is never overwritten or deleted. Like Spark's streaming checkpoints, this requires
a file system with atomic renames and a single writer per output.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmscope.sources import folders

# Marks a batch as a full version of the output. Unmarked batches are never superseded.
_VERSION_MARKER = "_VERSION"


@dataclass(frozen=True)
class BatchStore:
    """A store of numbered batches, with Parquet tables laid out as ``batch=N/table=NAME``.

    Incremental outputs are read across all batches. Full-refresh outputs expose only the
    ``current`` batch.
    """

    spark: SparkSession
    root: str

    def numbers(self, table: str | None = None) -> list[int]:
        """Return committed batch numbers in ascending order, optionally only those containing ``table``."""
        return self._numbers(f"batch=*/table={table}" if table else "batch=*")

    def path(self, number: int) -> str:
        """Return the path of a batch."""
        return f"{self.root}/batch={number:06d}"

    def has(self, number: int) -> bool:
        """Return whether the batch has been committed."""
        return folders.exists(self.spark, self.path(number))

    def current(self) -> str:
        """Return the path of the latest committed batch."""
        numbers = self.numbers()
        if not numbers:
            raise FileNotFoundError(f"{self.root} holds no complete batch")
        return self.path(numbers[-1])

    @contextmanager
    def new_batch(self, number: int | None = None) -> Iterator[str]:
        """Yield a staging folder and commit it as a new batch if the block succeeds."""
        if number is None:
            number = max(self.numbers(), default=-1) + 1
        staging_dir = f"{self.root}/_staging/{uuid.uuid4().hex}"
        yield staging_dir
        folders.rename(self.spark, staging_dir, self.path(number))

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Like ``new_batch``, but then move previous versions to ``_superseded``, which readers skip."""
        with self.new_batch() as staging_dir:
            yield staging_dir
            folders.create_empty_file(self.spark, f"{staging_dir}/{_VERSION_MARKER}")
        for number in self._numbers(f"batch=*/{_VERSION_MARKER}")[:-1]:
            folders.rename(
                self.spark,
                self.path(number),
                f"{self.root}/_superseded/batch={number:06d}",
            )

    def append(self, number: int | None = None, **tables: DataFrame) -> None:
        """Append the tables as one batch. An already committed ``number`` is skipped as a replay."""
        if number is not None and self.has(number):
            return
        with self.new_batch(number) as staging_dir:
            for name, df in tables.items():
                df.write.parquet(f"{staging_dir}/table={name}")

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the output's current version and return a DataFrame that reads from it."""
        with self.new_version() as staging_dir:
            df.write.parquet(f"{staging_dir}/table={table}")
        return self.spark.read.schema(df.schema).parquet(
            f"{self.current()}/table={table}"
        )

    def read(
        self, table: str, schema: StructType | str, numbers: Sequence[int] | None = None
    ) -> DataFrame:
        """Read a table from the given batches (default: all). ``schema`` may include the ``batch`` column."""
        batch_numbers = self.numbers(table) if numbers is None else numbers
        if not batch_numbers:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins with it.
            return self.spark.createDataFrame([], schema).limit(0)
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        paths = [f"{self.path(number)}/table={table}" for number in batch_numbers]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.root)
            .parquet(*paths)
            .to(schema)
        )

    def _numbers(self, pattern: str) -> list[int]:
        paths = folders.find(self.spark, self.root, pattern)
        return sorted(
            int(path.rpartition("batch=")[2].partition("/")[0]) for path in paths
        )


class KeyedTable:
    """A merge-on-read table that supports upserts and has one current row per key.

    An upsert writes only the incoming rows. Every ``snapshot_every`` upserts, the table is
    compacted into a snapshot, so a read never merges more than that many batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        self.upserts = BatchStore(spark, f"{root}/upserts")
        self.snapshots = BatchStore(spark, f"{root}/snapshots")
        self.schema = schema
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def upsert(
        self, df: DataFrame, number: int | None = None, **extra_tables: DataFrame
    ) -> None:
        """Upsert ``df``, which must have one row per key. ``extra_tables`` are saved in the same batch."""
        self.upserts.append(number, rows=df, **extra_tables)
        _, upsert_batches = self._live_batches()
        if len(upsert_batches) >= self.snapshot_every:
            self.snapshots.append(upsert_batches[-1], rows=self.read())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_batches, upsert_batches = self._live_batches()
        if snapshot_batches:
            base_df = self.snapshots.read("rows", self.schema, snapshot_batches)
        else:
            base_df = self.upserts.read("rows", self.schema, upsert_batches[:1])
            upsert_batches = upsert_batches[1:]
        updates_df = self.upserts.read(
            "rows", f"{self.schema}, batch bigint", upsert_batches
        )
        unchanged_df = base_df.join(updates_df, self.keys, "left_anti")
        if len(upsert_batches) > 1:
            latest_row = F.max_by(F.struct(*base_df.columns), "batch").alias("newest")
            updates_df = (
                updates_df.groupBy(*self.keys).agg(latest_row).select("newest.*")
            )
        return updates_df.select(*base_df.columns).unionByName(unchanged_df)

    def _live_batches(self) -> tuple[list[int], list[int]]:
        """Return the batch numbers of the latest snapshot, if any, and of the upserts after it."""
        snapshot_batches = self.snapshots.numbers()[-1:]
        return snapshot_batches, [
            n for n in self.upserts.numbers() if n > max(snapshot_batches, default=-1)
        ]
