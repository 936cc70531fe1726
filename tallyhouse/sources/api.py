"""Connections that turn a DataFrame of requests into a DataFrame of answers.

Answers are computed lazily like any DataFrame, so each action on them would call the API again.
Callers write them to a table in one action and read from there.
"""

import json
import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct
from pyspark.sql.types import StructType

# Tasks carry this module's code with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OK = 200
_RETRYABLE_STATUSES = {None, 429, 500, 502, 503, 504}
_BODY_COLUMNS = ("payload", "account")
_RESPONSE_SCHEMA = "tentativas bigint, status int, corpo string"
_RESPONSES_PER_BATCH = 100

Transport = Callable[[str, Mapping[str, str], str | None, float], tuple[int, str]]


@dataclass(frozen=True, repr=False)
class Credentials:
    """Secrets that join a request only as it leaves: they are never in a column, plan or table.

    ``headers`` go with every request. ``body_fields`` holds, for each account, the fields to add
    to its JSON payloads.
    """

    headers: Mapping[str, str] = field(default_factory=dict)
    body_fields: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def sign(self, payload: str, account: str | None) -> str:
        """Add an account's fields to a non-empty JSON object, leaving its text as it is."""
        if account is None:
            return payload
        fields = json.dumps(dict(self.body_fields[account]))
        return f"{fields.removesuffix('}')},{payload.removeprefix('{')}"


class Connection(Protocol):
    """A way to reach an API."""

    def send(self, requests: DataFrame, credentials: Credentials) -> DataFrame:
        """Answer each request with exactly one row. A failure is a row, not an exception.

        A request has a ``url``. One with a JSON ``payload`` is a POST, signed for its
        ``account``. All columns but these two come back, with ``tentativas`` (the number of
        attempts), ``status`` (null without an answer) and ``corpo`` (the body).
        """


def is_successful() -> Column:
    """Whether an answer has status 200; false, not null, for a request that got no answer."""
    return col("status").eqNullSafe(OK)


def http_transport(
    url: str, headers: Mapping[str, str], body: str | None, timeout: float
) -> tuple[int, str]:
    """Make one HTTP call and return its status and text, also for an error status."""
    request = Request(url, data=None if body is None else body.encode())
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        response = urlopen(request, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        charset = response.headers.get_content_charset("utf-8")
        return response.status, response.read().decode(charset, errors="replace")


@dataclass(frozen=True)
class HttpConnection:
    """Calls a live API from the executors, ``concurrency`` requests at a time.

    A call that times out, is throttled or meets a server error is tried up to ``attempts`` times.
    A task that is lost repeats its calls, so delivery is at least once.
    """

    concurrency: int = 8
    timeout_seconds: float = 30.0
    attempts: int = 3
    backoff_seconds: float = 1.0
    transport: Transport = http_transport

    def send(self, requests: DataFrame, credentials: Credentials) -> DataFrame:
        """Answer each request by calling the API."""
        identity = requests.drop(*_BODY_COLUMNS).schema
        kept = identity.names
        schema = StructType([*identity, *StructType.fromDDL(_RESPONSE_SCHEMA)])

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                    part = batch.slice(start, _RESPONSES_PER_BATCH)
                    calls = [
                        self._call(request, credentials) for request in part.to_pylist()
                    ]
                    attempts, statuses, bodies = zip(*calls)
                    yield (
                        part.select(kept)
                        .append_column("tentativas", pa.array(attempts, pa.int64()))
                        .append_column("status", pa.array(statuses, pa.int32()))
                        .append_column("corpo", pa.array(bodies, pa.string()))
                    )

        return requests.repartition(self.concurrency).mapInArrow(answer, schema)

    def _call(
        self, request: dict, credentials: Credentials
    ) -> tuple[int, int | None, str | None]:
        headers = dict(credentials.headers)
        body = request.get("payload")
        if body is not None:
            headers["Content-Type"] = "application/json"
            body = credentials.sign(body, request.get("account"))
        attempt = 1
        while True:
            try:
                status, text = self.transport(
                    request["url"], headers, body, self.timeout_seconds
                )
            except (OSError, HTTPException):
                status, text = None, None
            if status not in _RETRYABLE_STATUSES or attempt >= self.attempts:
                return attempt, status, text
            time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            attempt += 1


@dataclass(frozen=True)
class RecordedConnection:
    """Answers from a log of earlier calls, to replay or rehearse a run without a network.

    A request gets the entry of ``log`` with its ``keys`` and the highest ``id_resposta``.
    """

    log: DataFrame
    keys: Sequence[str]

    def send(self, requests: DataFrame, credentials: Credentials) -> DataFrame:
        """Answer each request by joining it to the log."""
        answers = self.log.groupBy(*self.keys).agg(
            count("*").alias("entries"),
            max_by(struct("status", "corpo"), "id_resposta").alias("latest"),
        )
        identified = requests.drop(*_BODY_COLUMNS)
        return identified.join(answers, list(self.keys), "left").select(
            *identified.columns,
            coalesce("entries", lit(0)).alias("tentativas"),
            "latest.*",
        )


@dataclass(frozen=True)
class DryRunConnection:
    """Builds and signs every request as a live connection does, but answers from a recording."""

    recording: RecordedConnection

    def send(self, requests: DataFrame, credentials: Credentials) -> DataFrame:
        """Take each request as far as the wire, then look its answer up."""
        tasks = requests.sparkSession.sparkContext.defaultParallelism
        sent = HttpConnection(tasks, transport=_dry_run_transport).send(
            requests, credentials
        )
        return self.recording.send(
            sent.drop("tentativas", "status", "corpo"), credentials
        )


def _dry_run_transport(
    url: str, headers: Mapping[str, str], body: str | None, timeout: float
) -> tuple[int, str]:
    if body is not None:
        json.loads(body)
    return OK, ""
