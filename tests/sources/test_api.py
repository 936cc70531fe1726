import io
import json
from email.message import Message
from urllib.error import HTTPError

from tallyhouse.sources import api
from tallyhouse.sources.api import Credentials, HttpConnection, RecordedConnection
from tests.support import to_multiset, make_df

# All credentials in this file are dummy test values.
CREDENTIALS = Credentials(
    {"Authorization": "made-up-token"}, {"a": {"app_key": 'made-"up"'}}
)


def test_credentials_are_injected_only_at_send_time(spark):
    def echo_transport(url, headers, body, timeout):
        return 200, json.dumps([headers, body and json.loads(body), timeout])

    requests_df = make_df(
        spark,
        "url string, payload string, account string",
        [("post", '{"call": "X"}', "a"), ("get", None, None)],
    )
    responses_df = HttpConnection(2, timeout_seconds=7, transport=echo_transport).send(
        requests_df, CREDENTIALS
    )
    sent_requests = {row.url: json.loads(row.corpo) for row in responses_df.collect()}

    assert responses_df.columns == ["url", "tentativas", "status", "corpo"]
    assert sent_requests["get"] == [CREDENTIALS.headers, None, 7]
    assert sent_requests["post"][0] == CREDENTIALS.headers | {
        "Content-Type": "application/json"
    }
    assert sent_requests["post"][1] == {"app_key": 'made-"up"', "call": "X"}
    assert "made-" not in responses_df._jdf.queryExecution().toString() + repr(
        CREDENTIALS
    )


def test_retries_transient_errors_and_returns_failures_as_rows(spark):
    transient_statuses = [429, 503]

    def flaky_transport(url, headers, body, timeout):
        if url == "silent":
            raise TimeoutError
        if url == "recovers":
            return (
                (transient_statuses.pop(), "wait")
                if transient_statuses
                else (200, "fine")
            )
        return 404, "unknown"

    requests_df = make_df(spark, "url string", zip(["silent", "recovers", "wrong"]))
    connection = HttpConnection(
        1, attempts=3, backoff_seconds=0, transport=flaky_transport
    )
    assert to_multiset(connection.send(requests_df, CREDENTIALS)) == to_multiset(
        [
            ("silent", 3, None, None),
            ("recovers", 3, 200, "fine"),
            ("wrong", 1, 404, "unknown"),
        ]
    )


def test_responses_match_requests_in_large_batch(spark):
    requests_df = spark.range(1234).selectExpr("id", "CAST(id AS string) AS url")
    connection = HttpConnection(3, transport=lambda url, *_: (200, url))
    responses_df = connection.send(requests_df, CREDENTIALS).select("id", "corpo")
    assert to_multiset(responses_df) == to_multiset(
        (request_id, str(request_id)) for request_id in range(1234)
    )


def test_http_error_returns_status_and_body(monkeypatch):
    def raise_http_error(request, timeout):
        assert (request.get_method(), request.data, timeout) == (
            "POST",
            "é".encode(),
            5,
        )
        raise HTTPError(
            request.full_url, 500, "error", Message(), io.BytesIO("não".encode())
        )

    monkeypatch.setattr(api, "urlopen", raise_http_error)
    assert api.http_transport("https://api.invalid/", {}, "é", 5) == (500, "não")


def test_recorded_connection_returns_latest_response_even_if_failed(spark):
    log_df = make_df(
        spark,
        "id_resposta int, url string, status int, corpo string",
        [
            (2, "asked", None, None),
            (1, "asked", 200, "fine"),
            (3, "other", 200, "fine"),
        ],
    )
    requests_df = make_df(spark, "url string", zip(["asked", "never"]))
    responses_df = RecordedConnection(log_df, ["url"]).send(requests_df, CREDENTIALS)
    assert to_multiset(responses_df) == to_multiset(
        [("asked", 2, None, None), ("never", 0, None, None)]
    )
