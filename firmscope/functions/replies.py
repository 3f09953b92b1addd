"""Parsing of model replies and classification of call attempts.

Each attempt is assigned one route: ``ok`` (the reply contains a JSON span), ``quota``, ``disabled``
or ``empty`` (all three retryable), or ``fatal``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmscope.functions.text import SPACE, is_blank

FENCE = "```"
EMPTY_MESSAGE = "Empty response"

# Retryable routes and their error message patterns, in order of precedence.
RETRY_PATTERNS = {
    "quota": "429|(?i:quota)",
    "disabled": "403|SERVICE_DISABLED",
    "empty": EMPTY_MESSAGE,
}
ROUTES = ("ok", *RETRY_PATTERNS, "fatal")
TERMINAL_ROUTES = ("ok", "fatal")
KEY_REFUSED_ROUTES = ("quota", "disabled")
BACKOFF_SECONDS = {"quota": 60, "empty": 20}

# Captures from the first "{" through the last "}". Anchored so that unclosed braces are scanned only once.
SPAN_PATTERN = r"(?s)^[^{]*+(\{.*\})"


def strip_code_fence(reply: Column) -> Column:
    """Return the fenced content if the reply starts with a code fence, otherwise the whole reply."""
    content = F.split_part(reply, F.lit(FENCE), F.lit(2))
    return F.when(reply.rlike(f"^{SPACE}*+{FENCE}"), content).otherwise(reply)


def json_span(reply: Column, error_text: Column) -> Column:
    """Extract the candidate JSON object from a reply. Return null if there is none or the attempt errored."""
    span = F.regexp_extract(strip_code_fence(reply), SPAN_PATTERN, 1)
    return F.nullif(F.when(error_text.isNull(), span), F.lit(""))


def classify_attempt(reply: Column, error_text: Column, span: Column) -> Column:
    """Return an attempt's route given its ``json_span``. A reply with no span is treated as an error message."""
    message = F.coalesce(
        error_text,
        F.when(~is_blank(reply), strip_code_fence(reply)),
        F.lit(EMPTY_MESSAGE),
    )
    route = F.when(span.isNotNull(), "ok")
    for name, pattern in RETRY_PATTERNS.items():
        route = route.when(message.rlike(pattern), name)
    return route.otherwise("fatal")
