"""Fetching pages and API responses from a table of requests.

Requests are rows, spread over a stated number of partitions.  Each partition
sends its requests in turn, so that number bounds the concurrent connections
(and, with ``pause``, the request rate).  The transport is injectable: a
callable taking the request as a dict (``url`` plus any other columns) and a
timeout, returning ``(status, body)`` or raising on transport failure.  One
with a ``connect`` method, such as :class:`HttpTransport`, opens its
connection once for each partition.  Credentials are added by the transport,
never stored in rows, and any error text is redacted before it is returned.

A fetch is a side effect inside a lazy plan: a second action or a task retry
repeats the calls.  Callers store the result once (``persist`` and write, or
write then read back) before using it twice.
"""

from __future__ import annotations

import http.client
import re
import select
import sys
import time
import urllib.parse
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Transport = Callable[[dict, float], tuple]

FETCH_SCHEMA = T.StructType([
    T.StructField("http_status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()),
])

#: Partitions over which requests are spread, and the name sent with each request.
CONNECTIONS, USER_AGENT = 8, "moatline/1.0"
#: Addresses tried for one request before its last reply is kept.
MAX_REDIRECTS = 10

_KEY = re.compile(r"apikey=[^&\s\"')]*")

# Functions of this module run inside Python workers; shipping them by value
# means executors need only pandas, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class HttpError(RuntimeError):
    """A 4xx or 5xx reply in strict mode."""


class KeptConnections:
    """One open connection for each host, used for all requests of a partition.

    A connection that the server has closed since the last reply is opened
    again before the next request is sent; no request is sent twice.
    """

    def __init__(self, headers: dict, api_key: str | None):
        self.headers, self.api_key = headers, api_key
        self.open: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def __call__(self, request: dict, timeout: float):
        url = request["url"]
        if self.api_key:
            url += ("&" if "?" in url else "?") + "apikey=" + urllib.parse.quote(self.api_key)
        for _ in range(MAX_REDIRECTS):
            status, location, body = self.get(urllib.parse.urlsplit(url), timeout)
            if location is None:
                break
            url = urllib.parse.urljoin(url, location)
        return status, body

    def get(self, url: urllib.parse.SplitResult, timeout: float) -> tuple[int, str | None, str]:
        """Status, redirect target (if any) and text of one reply."""
        host = (url.scheme, url.netloc)
        connection = self.open.get(host)
        if connection is None:
            kind = http.client.HTTPSConnection if url.scheme == "https" else http.client.HTTPConnection
            connection = self.open[host] = kind(url.netloc, timeout=timeout)
        elif connection.sock and select.select([connection.sock], [], [], 0)[0]:
            connection.close()  # readable while idle: closed by the server; the next request opens it
        try:
            connection.request("GET", (url.path or "/") + (f"?{url.query}" if url.query else ""), headers=self.headers)
            reply = connection.getresponse()
            body = reply.read().decode("utf-8", errors="replace")
        except Exception:
            connection.close()
            raise
        redirected = reply.status in (301, 302, 303, 307, 308)
        return reply.status, reply.getheader("Location") if redirected else None, body

    def close(self) -> None:
        for connection in self.open.values():
            connection.close()


class HttpTransport:
    """Sends requests over connections that stay open within a partition.

    ``api_key`` is added to each URL in flight, so no stored row holds it.
    """

    def __init__(self, headers: dict | None = None, api_key: str | None = None):
        self.headers, self.api_key = {"User-Agent": USER_AGENT, **(headers or {})}, api_key

    def connect(self) -> KeptConnections:
        return KeptConnections(self.headers, self.api_key)


@contextmanager
def connected(transport: Transport | HttpTransport) -> Iterator[Transport]:
    """The function that sends a partition's requests; a transport that can ``connect`` does so once."""
    if not hasattr(transport, "connect"):
        yield transport
        return
    session = transport.connect()
    try:
        yield session
    finally:
        session.close()


def _redact(text: str | None, secret: str | None) -> str | None:
    if text is None:
        return None
    text = _KEY.sub("apikey=***", text)
    if secret:
        text = text.replace(secret, "***")
    return text


def fetch(requests: DataFrame, transport: Transport, timeout: float = 30.0, strict: bool = False,
          pause: float = 0.0, partitions: int = CONNECTIONS, secret: str | None = None,
          clock: Callable[[], pd.Timestamp] | None = None) -> DataFrame:
    """Send each request row once, in order within a partition, without retry.

    Adds ``http_status_code`` (null when the transport failed), ``body``,
    ``error_message`` and ``run_ts`` (request time, UTC without zone; from
    ``clock`` when given) to the request columns.  An exception loses only that response.  With
    ``strict=True`` a 4xx or 5xx reply fails the task instead, as a page
    scraper that must not load an error page would.
    """
    # An explicit count: adaptive execution would merge such small rows into one task.
    requests = requests.repartition(partitions, "url")
    out_schema = T.StructType(list(requests.schema.fields) + list(FETCH_SCHEMA.fields))

    def answered(pdf: pd.DataFrame, send: Transport) -> pd.DataFrame:
        statuses, bodies, errors, times = [], [], [], []
        for request in pdf.to_dict("records"):
            now = clock() if clock else pd.Timestamp.now(tz="UTC")
            times.append(now.tz_localize(None) if now.tzinfo else now)
            try:
                status, body = send(request, timeout)
                error = None
                if status is not None and status >= 400:
                    error = f"{status} error for url: {request['url']}"
                    if strict:
                        raise HttpError(_redact(error, secret))
            except HttpError:
                raise
            except Exception as exc:  # transport failure: keep going
                status, body, error = None, None, _redact(str(exc), secret)
            statuses.append(status)
            bodies.append(body)
            errors.append(_redact(error, secret))
            if pause:
                time.sleep(pause)
        pdf = pdf.copy()
        pdf["http_status_code"] = pd.array(statuses, dtype="Int32")
        pdf["body"] = bodies
        pdf["error_message"] = errors
        pdf["run_ts"] = pd.to_datetime(times)
        return pdf

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with connected(transport) as send:
            for pdf in batches:
                yield answered(pdf, send)

    return requests.mapInPandas(run, out_schema)


def fetch_pages(urls: DataFrame, transport: Transport, timeout: float = 30.0, **options) -> DataFrame:
    """Fetch pages; a 4xx or 5xx reply fails the job (strict mode)."""
    return fetch(urls, transport, timeout=timeout, strict=True, **options)


def fetch_endpoints(requests: DataFrame, transport: Transport, timeout: float = 30.0, **options) -> DataFrame:
    """Fetch API requests once each, keeping status, body and error of every reply."""
    return fetch(requests, transport, timeout=timeout, strict=False, **options)
