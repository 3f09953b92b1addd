"""Offline tests for the live providers. All keys, URLs and responses are fake."""

import email
import io
import json
import ssl
import sys
import uuid
from pathlib import Path
from urllib.error import URLError
from urllib.request import HTTPSHandler
from urllib.response import addinfourl

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from firmscope.plans.enrichment import get_live_records, run_live_enrichment
from firmscope.plans.incremental import SavedRecords
from firmscope.providers.asking import (
    AccessKey,
    ModelService,
    ModelRequest,
    call_model,
    classify_reply,
)
from firmscope.providers.clients import (
    ChatModel,
    Timeout,
    TooManyRedirects,
    WebFetcher,
    keys_from_environment,
)
from firmscope.providers.fetching import Response, fetch_sites
from firmscope.providers.logs import CallLogs
from firmscope.providers.tasks import Pace
from firmscope.sources.tables import read_validated
from tests.support import (
    read_csv_content,
    make_table_df,
    listed,
    records,
    make_df,
    collect_tuples,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dummy credentials for testing; they grant no access.
ACCESS_KEYS = [
    AccessKey("one", "made-up-secret-1"),
    AccessKey("two", "made-up-secret-2"),
]


class StubTransport(HTTPSHandler):
    """HTTPS handler that records requests and returns a fixed response or raises a fixed error."""

    def __init__(self, outcome: int | Exception, headers: str = "", body: bytes = b""):
        super().__init__()
        self.outcome = outcome
        self.headers = headers
        self.body = body
        self.requests = []

    def __call__(self):
        return self

    def https_open(self, request):
        self.requests.append(request)
        if isinstance(self.outcome, Exception):
            raise self.outcome
        headers = email.message_from_string(self.headers)
        response = addinfourl(
            io.BytesIO(self.body), headers, request.full_url, self.outcome
        )
        response.msg = ""
        return response


def prompts(spark, *texts: str):
    rows = [(row_id, "a.test", text) for row_id, text in enumerate(texts)]
    return make_df(spark, rows, "row_id bigint, domain string, prompt string")


def record_call(calls_dir: Path, call: str) -> None:
    (calls_dir / uuid.uuid4().hex).write_text(call)


@pytest.mark.parametrize("threads", [1, 4])
def test_fetch_sites_stops_at_first_response_and_logs_errors(spark, threads):
    def fake_fetch(url):
        if url == "https://late.test":
            raise ssl.SSLCertVerificationError("too old")
        if url == "http://late.test":
            return Response(404, None, b"\xff")
        return None if "junk" in url else Response(200, "text/html", "\ud800")

    pending_df = make_df(
        spark,
        [(0, "late.test"), (1, "junk.test"), (2, "a.test")],
        "row_id bigint, domain string",
    )
    log_df = fetch_sites(
        pending_df, fake_fetch, "night", Pace(tasks=1, threads=threads)
    )
    assert collect_tuples(
        log_df, "fetch_id", "attempt", "status_code", "error_class", "body"
    ) == [
        (0, 1, None, "SSLError", None),
        (1, 2, 404, None, "\ufffd"),
        *[(3 + attempt, attempt, None, "TypeError", None) for attempt in range(1, 5)],
        (8, 1, 200, None, "?"),
    ]


def test_quota_error_rotates_key_without_logging_secret(spark):
    def fake_model(request):
        if request.key.name == "one":
            raise RuntimeError(f"429 for {request.key.secret}")
        return "{}"

    service = ModelService(fake_model, ACCESS_KEYS, backoff_seconds={"quota": 0.3})
    log_rows = records(
        call_model(prompts(spark, "a", "b"), service, "night", Pace(tasks=1))
    )
    assert [
        (row["attempt"], row["key_name"], row["error_text"]) for row in log_rows
    ] == [
        (1, "one", "429 for ***"),
        (2, "two", None),
        (1, "two", None),
    ]
    assert (log_rows[1]["started"] - log_rows[0]["ended"]).total_seconds() >= 0.3
    assert "made-up-secret" not in repr(log_rows) + repr(service)


def test_call_model_masks_all_key_secrets(spark):
    secrets = " ".join(key.secret for key in ACCESS_KEYS)

    def fake_model(request):
        if request.attempt == 1:
            raise RuntimeError(f"429 for {secrets}")
        return secrets

    log_df = call_model(
        prompts(spark, "Who?"),
        ModelService(fake_model, ACCESS_KEYS, backoff_seconds={}),
        "night",
        Pace(tasks=1),
    )
    masked = " ".join(["***"] * len(ACCESS_KEYS))
    assert collect_tuples(log_df, "attempt", "error_text", "reply") == [
        (1, f"429 for {masked}", None),
        (2, None, masked),
    ]


def test_call_model_retries_only_retryable_failures(spark):
    service = ModelService(
        lambda request: request.prompt, ACCESS_KEYS, tries=4, backoff_seconds={}
    )
    log_df = call_model(
        prompts(spark, "", "no object", "{invalid}"), service, "night", Pace(tasks=1)
    )
    assert collect_tuples(log_df.groupBy("row_id").agg(F.max("attempt"))) == [
        (0, 4),
        (1, 1),
        (2, 1),
    ]


@pytest.mark.parametrize("keys", [[], [AccessKey("blank", "")]])
def test_model_service_rejects_missing_or_blank_keys(keys):
    with pytest.raises(ValueError, match="access key"):
        ModelService(str, keys)


@pytest.mark.parametrize(("once_per_domain", "lookups"), [(False, 3), (True, 2)])
def test_enriches_only_pending_rows_without_repeating_calls(
    spark, tmp_path, once_per_domain, lookups
):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def fake_fetch(url):
        record_call(calls_dir, url)
        return Response(200, "text/html", "<h1>We mend bones</h1>")

    def fake_model(request):
        record_call(calls_dir, "asked")
        return json.dumps(
            {"category": "Healthcare" if "We mend bones" in request.prompt else "Other"}
        )

    rows = [listed(1, "done.test", "Other"), listed(2, None), listed(3, "a.test")]
    for new_rows in ([], [listed(4, "a.test"), listed(5, "b.test")]):
        run = run_live_enrichment(
            make_table_df(spark, "domain_list", rows + new_rows),
            fake_fetch,
            ModelService(fake_model, ACCESS_KEYS),
            CallLogs(spark, f"{tmp_path}/logs"),
            f"{tmp_path}/out",
            once_per_domain=once_per_domain,
        )

    recorded_calls = sorted(path.read_text() for path in calls_dir.iterdir())
    assert recorded_calls == ["asked"] * lookups + ["https://a.test"] * (
        lookups - 1
    ) + ["https://b.test"]
    expected = [(1, "Other"), (2, None), *[(n, "Healthcare") for n in (3, 4, 5)]]
    assert collect_tuples(run.rows, "row_id", "category") == expected


def test_interrupted_run_keeps_valid_output_and_resumes_without_repeating_calls(
    spark, tmp_path, monkeypatch
):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def fake_fetch(url):
        record_call(calls_dir, url)
        return Response(200, "text/html", url)

    def fake_model(request):
        record_call(calls_dir, "asked")
        return (
            "no answer"
            if "https://1.test" in request.prompt
            else '{"category":"Healthcare"}'
        )

    def start(**kwargs):
        domains_df = make_table_df(
            spark,
            "domain_list",
            [listed(n, f"{n}.test", "Other" if n > 6 else None) for n in range(16)],
        )
        logs = CallLogs(spark, f"{tmp_path}/logs", batch_rows=2)
        return run_live_enrichment(
            domains_df,
            fake_fetch,
            ModelService(fake_model, ACCESS_KEYS),
            logs,
            f"{tmp_path}/out",
            **kwargs,
        )

    def read_recorded_calls():
        return sorted(path.read_text() for path in calls_dir.iterdir())

    def interrupt(*_):
        raise KeyboardInterrupt

    partial_run = start(stop_after=1)
    assert collect_tuples(
        partial_run.rows.filter("row_id < 2"), "category", "processed"
    ) == [(None, False), ("Healthcare", True)]
    assert (partial_run.n_rows, read_recorded_calls()) == (
        16,
        ["asked", "https://0.test"],
    )

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SavedRecords, "save", interrupt)
        start()
    assert "0.test,Healthcare" in read_csv_content(f"{tmp_path}/out/batch=000001/csv")

    assert start(stop_after=4).n_processed == 5
    assert read_recorded_calls() == ["asked"] * 5 + [
        f"https://{n}.test" for n in range(5)
    ]
    assert collect_tuples(
        get_live_records(CallLogs(spark, f"{tmp_path}/logs")).reports()
    ) == [
        (1, 0, 1, 0, 16, 1, 6.3),
        (2, 2, 3, 1, 16, 2, 18.8),
        (3, 4, 5, 1, 16, 2, 31.3),
    ]


def test_rejects_call_logs_from_different_domain_list(spark, tmp_path):
    logs = CallLogs(spark, str(tmp_path), batch_rows=1)
    schema = "row_id bigint, domain string"
    log_df = logs.fetch(
        make_df(spark, [(0, "a.test"), (1, "b.test")], schema),
        lambda url: (404, None, None),
    )
    assert collect_tuples(log_df, "url") == [("https://a.test",), ("https://b.test",)]
    assert collect_tuples(
        read_validated(spark, f"{tmp_path}/batch=*/table=fetch_log", "fetch_log")
    ) == collect_tuples(log_df)
    with pytest.raises(ValueError, match="another list"):
        logs.fetch(
            make_df(spark, [(0, "b.test")], schema), lambda url: (404, None, None)
        )


@pytest.mark.parametrize(
    ("code", "content_type", "content", "body"),
    [
        (200, "text/html", "é".encode(), "é"),
        (404, "text/html; charset=latin-1", b"\xe9", "é"),
        (200, "text/html; charset=no-such", b"\xe9", "\ufffd"),
        (200, "video/mp4", b"...", None),
    ],
)
def test_web_fetcher_decodes_only_text_content(code, content_type, content, body):
    transport = StubTransport(code, f"Content-Type: {content_type}", content)
    assert WebFetcher(transport=transport)("https://дом.test") == (
        code,
        content_type,
        body,
    )
    assert [(request.full_url, request.timeout) for request in transport.requests] == [
        ("https://xn--d1aqf.test", 10)
    ]


@pytest.mark.parametrize(
    ("error", "raised"),
    [
        (URLError(TimeoutError()), Timeout),
        (TimeoutError(), Timeout),
        (URLError(ssl.SSLCertVerificationError()), ssl.SSLError),
        (URLError(OSError("no such name")), ConnectionError),
    ],
)
def test_network_errors_map_to_fetch_log_error_classes(error, raised):
    with pytest.raises(raised):
        WebFetcher(transport=StubTransport(error))("https://a.test")


def test_web_fetcher_raises_after_thirty_redirects():
    transport = StubTransport(302, "Location: https://a.test/again")
    with pytest.raises(TooManyRedirects, match="Exceeded 30 redirects."):
        WebFetcher(transport=transport)("https://a.test")
    assert len(transport.requests) == 31


def test_chat_model_sends_prompt_and_key():
    transport = StubTransport(200, body=b'{"choices":[{"message":{"content":"{}"}}]}')
    model = ChatModel("https://model.test/chat", "small", transport=transport)
    assert model(ModelRequest("Who?", ACCESS_KEYS[0], 1)) == "{}"
    [request] = transport.requests
    assert request.get_header("Authorization") == "Bearer made-up-secret-1"
    assert json.loads(request.data)["messages"] == [{"role": "user", "content": "Who?"}]


@pytest.mark.parametrize(
    ("status_code", "route"), [(429, "quota"), (403, "disabled"), (500, "fatal")]
)
def test_chat_model_http_errors_are_classified_by_status_code(status_code, route):
    model = ChatModel(
        "https://model.test/429", "small", transport=StubTransport(status_code)
    )
    with pytest.raises(RuntimeError) as exc_info:
        model(ModelRequest("", ACCESS_KEYS[0], 1))
    assert classify_reply(None, str(exc_info.value)) == route


def test_loads_keys_from_environment():
    environment = {
        "FIRMSCOPE_MODEL_KEY_2": "b",
        "FIRMSCOPE_MODEL_KEY_1": "a",
        "FIRMSCOPE_MODEL_KEY_3": "",
    }
    assert keys_from_environment(environment | {"HOME": "/"}) == [
        AccessKey("1", "a"),
        AccessKey("2", "b"),
    ]
