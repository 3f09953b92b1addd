"""Model calls: aggregate each row's logged attempts into one outcome and parse the answer."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.functions import replies
from firmscope.functions.strict_json import (
    has_key,
    is_string_field,
    is_object,
    parse_fields,
    strict_int,
)
from firmscope.operators.groups import pivot_attempts
from firmscope.record import ANSWER_DEFAULTS

DEFAULT_MAX_ATTEMPTS = 3
CALL_COLUMNS = ("outcome", "tries_used", "rotations", "backoff_seconds", "json_span")


def classify_attempts_by_route(reply_log: DataFrame) -> DataFrame:
    """Add ``json_span`` and ``route`` to every log entry."""
    reply = F.col("reply")
    error_text = F.col("error_text")
    with_span = reply_log.withColumn("json_span", replies.json_span(reply, error_text))
    return with_span.withColumn(
        "route", replies.classify_attempt(reply, error_text, F.col("json_span"))
    )


def resolve_calls(
    reply_log: DataFrame,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
    carry: Sequence[str] = ("json_span",),
    keys: Sequence[str] = ("row_id",),
    entry_id: str = "reply_id",
) -> DataFrame:
    """Return one outcome per call, using attempts in order through the first ``ok`` or ``fatal``.

    That terminal route is the ``outcome``. Without one, the call is ``exhausted`` if all attempts
    are logged and ``waiting`` otherwise. Also returns ``tries_used``, access key ``rotations``,
    ``backoff_seconds``, the ``carry`` columns of the last attempt used, and those of the first
    attempt as the struct ``first_try``. Supports streaming DataFrames.
    """
    if max_attempts < 1:
        raise ValueError("a call needs at least one try")
    entry = F.struct("attempt", "route", *carry)
    calls, attempts = pivot_attempts(
        classify_attempts_by_route(reply_log), keys, entry_id, max_attempts, entry
    )
    terminal_attempts = [
        F.when(attempt["route"].isin(*replies.TERMINAL_ROUTES), attempt)
        for attempt in attempts
    ]
    calls = calls.withColumn(
        "last_try", F.coalesce(*terminal_attempts, *reversed(attempts))
    )
    last = F.col("last_try")

    def sum_over_attempts(metric: Callable[[Column], Column]) -> Column:
        terms = (
            F.when(attempt["attempt"] <= last["attempt"], metric(attempt["route"]))
            for attempt in attempts
        )
        return sum(term.otherwise(0) for term in terms)

    attempts_used = sum_over_attempts(lambda route: F.lit(1))
    outcome = (
        F.when(last["route"].isin(*replies.TERMINAL_ROUTES), last["route"])
        .when(attempts_used == max_attempts, "exhausted")
        .otherwise("waiting")
    )
    return calls.select(
        *keys,
        outcome.alias("outcome"),
        attempts_used.alias("tries_used"),
        sum_over_attempts(
            lambda route: route.isin(*replies.KEY_REFUSED_ROUTES).cast("int")
        ).alias("rotations"),
        sum_over_attempts(_backoff_seconds).alias("backoff_seconds"),
        *[last[name].alias(name) for name in carry],
        F.coalesce(*attempts).alias("first_try"),
    )


def is_finished() -> Column:
    """Check whether a resolved call has finished, successfully or not."""
    return F.col("outcome") != "waiting"


def parse_answers(calls: DataFrame) -> DataFrame:
    """Add the six answer columns, a ``failed`` flag and a ``failure`` reason to resolved calls.

    A missing key takes its default and a JSON null stays null. The whole call fails if it has no
    answer, the answer is ``invalid_json`` or it has a ``bad_confidence``; all six columns then
    take their defaults. Values are not validated against the vocabulary.
    """
    answer = F.col("answer")
    span = F.col("json_span")
    score = F.col("score")
    failure_reason = (
        F.when(F.col("outcome") != "ok", F.col("outcome"))
        .when(~is_object(span, answer), "invalid_json")
        .when(score.isNull() & has_key(span, "confidence"), "bad_confidence")
    )
    parsed = (
        calls.withColumn("answer", parse_fields(span, ANSWER_DEFAULTS))
        .withColumn(
            "score",
            strict_int(
                answer["confidence"], is_string_field(span, answer, "confidence")
            ),
        )
        .withColumn("failure", failure_reason)
    )
    failed = F.col("failure").isNotNull()

    def get_field_or_default(name: str) -> Column:
        value = score if name == "confidence" else answer[name]
        default = ANSWER_DEFAULTS[name]
        return (
            F.when(failed, default)
            .when(value.isNotNull() | has_key(span, name), value)
            .otherwise(default)
        )

    fields = [get_field_or_default(name).alias(name) for name in ANSWER_DEFAULTS]
    return parsed.select(*calls.columns, "failure", failed.alias("failed"), *fields)


def finished_answers(
    reply_log: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS
) -> DataFrame:
    """Return the parsed answer of every call that is not waiting for another attempt."""
    return parse_answers(resolve_calls(reply_log, max_attempts).filter(is_finished()))


def _backoff_seconds(route: Column) -> Column:
    delays = [
        F.when(route == name, seconds)
        for name, seconds in replies.BACKOFF_SECONDS.items()
    ]
    return F.coalesce(*delays, F.lit(0))
