"""The transport protocol for sending a single document, and its HTTP implementation."""

import time
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from http import client
from typing import NamedTuple, Protocol
from urllib.parse import urlsplit, urlunsplit

from loanbook.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_IDLE_SECONDS = 1.0


class Request(NamedTuple):
    """A request carrying the document for one loan. Retries reuse the same ``idempotency_key``."""

    object_key: int
    idempotency_key: str
    document: str


class Response(NamedTuple):
    status_code: int
    reason: str
    response_text: str = ""


class Transport(Protocol):
    """Sends requests from Spark tasks, so it must be picklable."""

    end_point: str

    def send(self, request: Request, timeout: float) -> Response:
        """Send the request once and return the response, even if it has an error status.

        Raise ``TimeoutError`` only if the request was sent and no response arrived within
        ``timeout`` seconds. Any other exception is recorded as a generic failure.
        """


@dataclass(frozen=True)
class HttpTransport:
    """Posts documents as JSON, over one connection per task. Redirects are not followed."""

    end_point: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    _kept: list[tuple[client.HTTPConnection, float]] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        url = urlsplit(self.end_point)
        if url.scheme not in ("http", "https") or not url.hostname:
            raise ValueError(f"not an HTTP address: {self.end_point}")

    def send(self, request: Request, timeout: float) -> Response:
        url = urlsplit(self.end_point)
        target = urlunsplit(("", "", url.path or "/", url.query, ""))
        headers = {
            "Content-Type": "application/json; charset=utf-8",
            "Idempotency-Key": request.idempotency_key,
            **self.headers,
        }
        connection = self._kept_connection() or self._connect(timeout)
        with ExitStack() as cleanup:
            cleanup.callback(connection.close)
            connection.request("POST", target, request.document.encode(), headers)
            response = connection.getresponse()
            body = response.read().decode(errors="replace")
            if not response.will_close:
                cleanup.pop_all()
                self._kept.append((connection, time.monotonic()))
        return Response(response.status, response.reason, body)

    def _kept_connection(self) -> client.HTTPConnection | None:
        """Return the cached keep-alive connection, unless the server may have closed it as idle."""
        if self._kept:
            connection, last_used = self._kept.pop()
            if time.monotonic() - last_used < MAX_IDLE_SECONDS:
                return connection
            connection.close()
        return None

    def _connect(self, timeout: float) -> client.HTTPConnection:
        url = urlsplit(self.end_point)
        connection_cls = (
            client.HTTPSConnection if url.scheme == "https" else client.HTTPConnection
        )
        connection = connection_cls(url.netloc, timeout=timeout)
        try:
            connection.connect()
        except TimeoutError as error:
            connection.close()
            raise ConnectionError(f"no connection within {timeout} seconds") from error
        return connection
