"""Built-in HTTP clients for websites and hosted models, using only the standard library."""

import json
import os
import re
import ssl
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from urllib.error import HTTPError, URLError
from urllib.parse import urlsplit
from urllib.request import (
    BaseHandler,
    HTTPCookieProcessor,
    HTTPRedirectHandler,
    HTTPSHandler,
    Request,
    build_opener,
)
from urllib.response import addinfourl

from firmscope.functions.urls import MAX_REDIRECTS
from firmscope.providers.asking import AccessKey, ModelRequest
from firmscope.providers.fetching import Response

KEY_VARIABLE = re.compile(r"FIRMSCOPE_MODEL_KEY_(\w+)")


class Timeout(Exception):
    """The request timed out while connecting or reading."""


class TooManyRedirects(Exception):
    """The request exceeded the redirect limit."""


class _RedirectHandler(HTTPRedirectHandler):
    max_redirections = max_repeats = MAX_REDIRECTS


@dataclass(frozen=True)
class _Client:
    """Base HTTP client. Override the ``transport`` handler factory for custom certificates or tests."""

    transport: Callable[[], BaseHandler] = field(default=HTTPSHandler, kw_only=True)

    @cached_property
    def _handler(self) -> BaseHandler:
        return self.transport()

    def __getstate__(self) -> dict:
        # The handler holds a TLS context, which cannot be pickled and sent to the executors.
        return {name: value for name, value in vars(self).items() if name != "_handler"}

    @contextmanager
    def _response(
        self, request: Request, timeout_seconds: float
    ) -> Iterator[addinfourl]:
        """Yield the response for any status code, mapping network errors to the fetch log's error classes."""
        opener = build_opener(self._handler, _RedirectHandler, HTTPCookieProcessor)
        try:
            try:
                response = opener.open(request, timeout=timeout_seconds)
            except HTTPError as http_error:
                if http_error.reason.startswith(_RedirectHandler.inf_msg):
                    raise TooManyRedirects(
                        f"Exceeded {MAX_REDIRECTS} redirects."
                    ) from http_error
                response = http_error
            with response:
                yield response
        except OSError as error:
            cause = error.reason if isinstance(error, URLError) else error
            if isinstance(cause, ssl.SSLError):
                raise cause from None
            raise (Timeout if isinstance(cause, TimeoutError) else ConnectionError)(
                cause
            ) from error


@dataclass(frozen=True)
class WebFetcher(_Client):
    """A fetch function that makes one GET request and follows its redirects."""

    timeout_seconds: float = 10
    user_agent: str = "Mozilla/5.0 (compatible; firmscope)"

    def __call__(self, url: str) -> Response:
        parts = urlsplit(url)
        encoded_url = parts._replace(
            netloc=parts.netloc.encode("idna").decode()
        ).geturl()
        request = Request(encoded_url, headers={"User-Agent": self.user_agent})
        with self._response(request, self.timeout_seconds) as response:
            content_type = response.headers.get("Content-Type")
            # Only HTML is used downstream, so skip downloading other files and media.
            is_html = "html" in (content_type or "").lower()
            return Response(
                response.status,
                content_type,
                _decode_body(response) if is_html else None,
            )


@dataclass(frozen=True)
class ChatModel(_Client):
    """A model function for any service with a chat-completions endpoint at ``url``."""

    url: str
    model: str
    timeout_seconds: float = 120

    def __call__(self, model_request: ModelRequest) -> str | None:
        payload = {
            "model": self.model,
            "messages": [{"role": "user", "content": model_request.prompt}],
        }
        request = Request(
            self.url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
        )
        request.add_unredirected_header(
            "Authorization", f"Bearer {model_request.key.secret}"
        )
        with self._response(request, self.timeout_seconds) as response:
            status = response.status
            body = _decode_body(response)
        if status >= 300:
            # The status code in the message is used to classify the attempt as quota, disabled or fatal.
            raise RuntimeError(f"{status} {body}")
        choices = json.loads(body).get("choices")
        return choices[0]["message"].get("content") if choices else None


def keys_from_environment(
    environment: Mapping[str, str] | None = None,
) -> list[AccessKey]:
    """Read API keys from the non-empty ``FIRMSCOPE_MODEL_KEY_<name>`` environment variables."""
    env_vars = os.environ if environment is None else environment
    return [
        AccessKey(match[1], secret.strip())
        for name, secret in sorted(env_vars.items())
        if secret.strip() and (match := KEY_VARIABLE.fullmatch(name))
    ]


def _decode_body(response: addinfourl) -> str:
    content = response.read()
    try:
        return content.decode(response.headers.get_content_charset("utf-8"), "replace")
    except LookupError:
        return content.decode("utf-8", "replace")
