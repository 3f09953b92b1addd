"""Persistent call logs that make a live run resumable."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.functions.prompts import render_prompt
from firmscope.operators.enrichment import get_prompt_inputs
from firmscope.operators.ordered import iter_batches
from firmscope.profiles import Profile
from firmscope.providers.asking import ModelService, call_model
from firmscope.providers.fetching import Fetch, fetch_sites
from firmscope.providers.tasks import Pace
from firmscope.sources.scratch import materialize, scratch_scope
from firmscope.sources.store import BatchStore
from firmscope.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)


@dataclass
class CallLogs:
    """A fetch log and a reply log under ``root``, saved after every ``batch_rows`` rows.

    Rows that are already logged are skipped, so a job restarted on the same ``root`` repeats only
    the calls it had not saved. The logs are scanned once per run, so the cost of a batch does not
    grow with the number of previous batches.
    """

    spark: SparkSession
    root: str
    batch_rows: int = 1_000_000
    run_name: str = field(
        default_factory=lambda: f"run-{datetime.now(UTC):%Y%m%dT%H%M%S}"
    )

    def __post_init__(self):
        self._store = BatchStore(self.spark, self.root)
        self._numbers = count(max(self._store.numbers(), default=-1) + 1)

    def fetch(
        self, pending_rows: DataFrame, fetch: Fetch, throttle: Pace = Pace()
    ) -> DataFrame:
        """Fetch the sites of rows that are not logged yet, and return the full fetch log."""
        for batch, n_rows in iter_batches(
            self._not_logged("fetch_log", pending_rows), self.batch_rows
        ):
            self._append(
                "fetch_log", fetch_sites(batch, fetch, self.run_name, throttle)
            )
            logger.info("%s: fetched %d more rows", self.run_name, n_rows)
        return self.read("fetch_log")

    def ask(
        self,
        pending_rows: DataFrame,
        fetch_log: DataFrame,
        profile: Profile,
        service: ModelService,
        throttle: Pace = Pace(),
    ) -> DataFrame:
        """Call the model for unlogged rows that have a website check, and return the full reply log."""
        prompt = _prompt_column(profile)
        prompts = get_prompt_inputs(
            self._not_logged("reply_log", pending_rows), fetch_log
        ).select("row_id", "domain", prompt)
        for batch, n_rows in iter_batches(prompts, self.batch_rows):
            self._append(
                "reply_log", call_model(batch, service, self.run_name, throttle)
            )
            logger.info("%s: asked about %d more rows", self.run_name, n_rows)
        return self.read("reply_log")

    def look_up(
        self,
        pending_rows: DataFrame,
        fetch: Fetch,
        profile: Profile,
        service: ModelService,
        fetch_throttle: Pace = Pace(),
        model_throttle: Pace = Pace(),
        stop_after: int | None = None,
    ) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
        """Fetch sites and call the model in batches ordered by ``row_id``.

        Yields each batch with its persisted fetch and reply logs. No calls are made for the next
        batch until the caller advances the iterator.
        """
        prompt = _prompt_column(profile)
        prior_fetches, prior_replies = (
            self._left_over(name, pending_rows) for name in ("fetch_log", "reply_log")
        )
        for batch, _ in iter_batches(pending_rows, self.batch_rows, stop_after):
            with scratch_scope(self.spark):
                fetches = fetch_sites(
                    batch.join(prior_fetches, "row_id", "left_anti"),
                    fetch,
                    self.run_name,
                    fetch_throttle,
                )
                fetch_log = self._append("fetch_log", fetches).unionByName(
                    prior_fetches
                )
                prompt_inputs = get_prompt_inputs(
                    batch.join(prior_replies, "row_id", "left_anti"), fetch_log
                )
                replies = call_model(
                    prompt_inputs.select("row_id", "domain", prompt),
                    service,
                    self.run_name,
                    model_throttle,
                )
                reply_log = self._append("reply_log", replies).unionByName(
                    prior_replies
                )
            yield batch, fetch_log, reply_log

    def read(self, log_name: str) -> DataFrame:
        """Read the saved entries of ``fetch_log`` or ``reply_log``."""
        return self._store.read(log_name, SCHEMAS[log_name])

    def refuse_another_list(self, log_name: str, pending_rows: DataFrame) -> None:
        """Raise ``ValueError`` if a row id has different domains in the log and the input.

        Row ids are positional, so a log from another list would silently enrich the wrong rows.
        """
        logged_domains = self.read(log_name).select(
            "row_id", F.col("domain").alias("logged_domain")
        )
        if (
            not pending_rows.join(logged_domains, "row_id")
            .filter(F.col("logged_domain") != F.col("domain"))
            .isEmpty()
        ):
            raise ValueError(f"the logs in {self.root} were made for another list")

    def _not_logged(self, log_name: str, pending_rows: DataFrame) -> DataFrame:
        self.refuse_another_list(log_name, pending_rows)
        return pending_rows.join(self.read(log_name), "row_id", "left_anti")

    def _left_over(self, log_name: str, pending_rows: DataFrame) -> DataFrame:
        """Return the log entries that previous runs saved for these rows."""
        entries = self.read(log_name).join(pending_rows, "row_id", "left_semi")
        return materialize(entries) if self._store.numbers(log_name) else entries

    def _append(self, log_name: str, entries: DataFrame) -> DataFrame:
        batch_id = next(self._numbers)
        with self._store.new_batch(batch_id) as batch_dir:
            entries.write.parquet(f"{batch_dir}/table={log_name}")
        return self._store.read(log_name, SCHEMAS[log_name], [batch_id])


def _prompt_column(profile: Profile) -> Column:
    if profile.prompt_template is None:
        raise ValueError(f"profile {profile.name} has no prompt template")
    return render_prompt(profile).alias("prompt")
