"""Asking a user-supplied model function about each row, with retries and key rotation."""

import re
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope.functions.replies import (
    BACKOFF_SECONDS,
    TERMINAL_ROUTES,
    EMPTY_MESSAGE,
    FENCE,
    KEY_REFUSED_ROUTES,
    RETRY_PATTERNS,
    SPAN_PATTERN,
)
from firmscope.operators.calls import DEFAULT_MAX_ATTEMPTS
from firmscope.providers.tasks import Pace, log_calls, to_utf8_safe

# Each row owns this many reply ids.
MAX_ATTEMPTS = 16

_ATTEMPT_SCHEMA = """
    attempt int, key_name string, reply string, error_text string, started timestamp,
    ended timestamp"""


@dataclass(frozen=True)
class AccessKey:
    """A key to the model service. Only its ``name`` is ever logged or printed."""

    name: str
    secret: str = field(repr=False)


@dataclass(frozen=True)
class ModelRequest:
    """What a model function is given: the prompt, the key to use and the try's number from 1."""

    prompt: str
    key: AccessKey
    attempt: int


@dataclass(frozen=True)
class ModelService:
    """A model function, its access keys and how patiently to ask it.

    Attributes:
        ask: Takes a ``Question`` and returns the reply, or raises with a message.
        backoff_seconds: The pause after a try, by its route.
    """

    ask: Callable[[ModelRequest], str | None]
    keys: Sequence[AccessKey]
    tries: int = DEFAULT_MAX_ATTEMPTS
    backoff_seconds: Mapping[str, float] = field(default_factory=BACKOFF_SECONDS.copy)

    def __post_init__(self):
        if not self.keys or not all(key.secret for key in self.keys):
            raise ValueError(
                "the model service needs at least one access key, and no empty one"
            )
        if not 1 <= self.tries <= MAX_ATTEMPTS:
            raise ValueError(f"tries must be from 1 to {MAX_ATTEMPTS}")


def call_model(
    prompts: DataFrame, service: ModelService, run_name: str, pace: Pace = Pace()
) -> DataFrame:
    """The reply log of asking each row's ``prompt`` until a try is ``ok`` or ``fatal``.

    Tasks start on different keys, and each keeps its key from row to row until it is refused. An
    exception is logged as that try's error, with any secret in it masked. Every action on the
    result makes the calls again, so store it first.
    """

    def start_task() -> Callable[[dict], Iterator[dict]]:
        key_no = TaskContext.get().partitionId()

        def tries(row: dict) -> Iterator[dict]:
            nonlocal key_no
            for attempt in range(1, service.tries + 1):
                used_no = key_no
                key = service.keys[used_no % len(service.keys)]
                entry = _call_once(service, ModelRequest(row["prompt"], key, attempt))
                yield {"attempt": attempt, **entry}
                route = classify_reply(entry["reply"], entry["error_text"])
                if route in TERMINAL_ROUTES:
                    return
                if route in KEY_REFUSED_ROUTES:
                    key_no = max(key_no, used_no + 1)
                time.sleep(service.backoff_seconds.get(route, 0))

        return tries

    rows = prompts.select("row_id", "domain", "prompt")
    log = log_calls(rows, start_task, _ATTEMPT_SCHEMA, run_name, pace)
    reply_id = F.col("row_id") * MAX_ATTEMPTS + F.col("attempt") - 1
    return log.select(reply_id.alias("reply_id"), "*")


def classify_reply(reply: str | None, error_text: str | None) -> str:
    """The route that this try will get once it is logged, for deciding whether to ask again."""
    message = error_text
    if message is None:
        message = (reply or "").strip() or EMPTY_MESSAGE
        if message.startswith(FENCE):
            message = message.removeprefix(FENCE).partition(FENCE)[0]
        if re.match(SPAN_PATTERN, message):
            return "ok"
    matching = (
        route
        for route, pattern in RETRY_PATTERNS.items()
        if re.search(pattern, message)
    )
    return next(matching, "fatal")


def _call_once(service: ModelService, question: ModelRequest) -> dict:
    entry = {
        "key_name": question.key.name,
        "reply": None,
        "error_text": None,
        "started": datetime.now(UTC),
    }
    try:
        entry["reply"] = _redact_keys(to_utf8_safe(service.ask(question)), service.keys)
    except Exception as error:
        entry["error_text"] = _redact_keys(to_utf8_safe(error), service.keys)
    return {**entry, "ended": datetime.now(UTC)}


def _redact_keys(text: str | None, keys: Sequence[AccessKey]) -> str | None:
    longest_first = sorted((key.secret for key in keys), key=len, reverse=True)
    return text and re.sub("|".join(map(re.escape, longest_first)), "***", text)
