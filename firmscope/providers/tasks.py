"""Run per-row external calls inside Spark tasks."""

import sys
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pages can be large, so a task emits an Arrow batch after this many input rows.
_ROWS_PER_BATCH = 256

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


@dataclass(frozen=True)
class Pace:
    """Concurrency and rate limits for calls to an external service.

    Attributes:
        tasks: Number of Spark tasks to split the rows across; defaults to one per cluster core.
        threads: Rows processed concurrently per task. Above 1 the function must be thread-safe.
        row_pause_seconds: How long a thread sleeps after each row.
    """

    tasks: int | None = None
    threads: int = 1
    row_pause_seconds: float = 0


def log_calls(
    rows: DataFrame,
    make_row_handler: Callable[[], Callable[[dict], Iterable[dict]]],
    entry_schema: str,
    run_name: str,
    throttle: Pace,
) -> DataFrame:
    """Apply a handler to each row and return its log entries. ``make_row_handler`` runs once per task."""
    schema = StructType.fromDDL(
        f"row_id bigint, domain string, run_name string, {entry_schema}, logged_at timestamp"
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_handler = make_row_handler()

        def process_row(row: dict) -> list[dict]:
            common_fields = {
                "row_id": row["row_id"],
                "domain": row["domain"],
                "run_name": run_name,
            }
            entries = [
                {**common_fields, **entry, "logged_at": datetime.now(UTC)}
                for entry in row_handler(row)
            ]
            if throttle.row_pause_seconds:
                time.sleep(throttle.row_pause_seconds)
            return entries

        with ThreadPoolExecutor(throttle.threads) as pool:
            map_fn = pool.map if throttle.threads > 1 else map
            for batch in batches:
                for offset in range(0, batch.num_rows, _ROWS_PER_BATCH):
                    chunk = batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
                    entries = [
                        entry
                        for row_entries in map_fn(process_row, chunk)
                        for entry in row_entries
                    ]
                    yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    n_partitions = throttle.tasks or rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_partitions, "row_id").mapInArrow(
        process_partition, schema
    )


def to_utf8_safe(value: object) -> str | None:
    """Convert a provider's value to valid UTF-8 text, replacing invalid characters and keeping ``None``."""
    if value is None:
        return None
    raw = value if isinstance(value, bytes) else str(value).encode("utf-8", "replace")
    return raw.decode("utf-8", "replace")
