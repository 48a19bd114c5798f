"""HTTP transport for the live CRM API. Runs on the executors."""

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable
from typing import Protocol

HttpResponse = tuple[int | None, str | None]

# Sentinel body, returned with no status, for a request that may have reached the CRM.
IN_DOUBT = "The call may have been carried out, but its answer is lost."


class Transport(Protocol):
    """Sends one request and returns its HTTP status and body, both None if it could not be sent.

    If the request was sent but no response arrived, the result is ``(None, IN_DOUBT)``.

    A request with a payload is a POST, otherwise a GET. The idempotency key is the same whenever
    the same payload is resent. A transport is serialized to the executors, so it must be picklable.
    """

    def __call__(
        self, path: str, payload: str | None, idempotency_key: str
    ) -> HttpResponse: ...


def http_transport(
    base_url: str, get_auth_header: Callable[[], str], timeout: float = 60
) -> Transport:
    """Create an HTTP transport. ``get_auth_header`` runs per request, so it can refresh tokens."""

    def send_request(
        path: str, payload: str | None, idempotency_key: str
    ) -> HttpResponse:
        request = urllib.request.Request(
            f"{base_url.rstrip('/')}/{path}",
            data=None if payload is None else payload.encode(),
            headers={
                "Content-Type": "application/json",
                "Idempotency-Key": idempotency_key,
            },
        )
        request.add_unredirected_header("Authorization", get_auth_header())
        try:
            try:
                response = urllib.request.urlopen(request, timeout=timeout)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.URLError:
            return None, None
        except (OSError, http.client.HTTPException):
            return None, IN_DOUBT

    return send_request
