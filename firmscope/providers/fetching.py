"""Fetching each row's site with a user-supplied function."""

from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope.functions.responses import ERROR_LABELS
from firmscope.functions.urls import URL_PREFIXES
from firmscope.providers.tasks import Pace, log_calls, to_utf8_safe

_ATTEMPT_SCHEMA = """
    attempt int, url string, status_code int, content_type string, error_class string,
    error_text string, body string, fetched_at timestamp"""
_LABELLED_ERRORS = {name for names in ERROR_LABELS.values() for name in names}


class Response(NamedTuple):
    """An HTTP response after redirects."""

    status_code: int
    content_type: str | None
    body: str | None


# Takes a URL and returns its response, or raises if there was none.
Fetch = Callable[[str], Response]


def fetch_sites(
    todo: DataFrame, fetch: Fetch, run_name: str, pace: Pace = Pace()
) -> DataFrame:
    """The fetch log of trying each row's addresses in order until one gives any response.

    An exception from ``fetch`` is logged as that attempt's error. Every action on the result makes
    the calls again, so store it first.
    """

    def attempts(row: dict) -> Iterator[dict]:
        for attempt, prefix in enumerate(URL_PREFIXES, 1):
            url = prefix + row["domain"]
            fetched_at = datetime.now(UTC)
            outcome = _fetch_once(fetch, url)
            yield {"attempt": attempt, "url": url, "fetched_at": fetched_at, **outcome}
            if "status_code" in outcome:
                return

    log = log_calls(
        todo.select("row_id", "domain"),
        lambda: attempts,
        _ATTEMPT_SCHEMA,
        run_name,
        pace,
    )
    fetch_id = F.col("row_id") * len(URL_PREFIXES) + F.col("attempt") - 1
    return log.select(fetch_id.alias("fetch_id"), "*")


def _fetch_once(fetch: Fetch, url: str) -> dict:
    try:
        status_code, content_type, body = fetch(url)
        return {
            "status_code": int(status_code),
            "content_type": to_utf8_safe(content_type),
            "body": to_utf8_safe(body),
        }
    except Exception as error:
        ancestry = [kind.__name__ for kind in type(error).__mro__]
        error_class = next(
            (name for name in ancestry if name in _LABELLED_ERRORS), ancestry[0]
        )
        return {"error_class": error_class, "error_text": to_utf8_safe(error)}
