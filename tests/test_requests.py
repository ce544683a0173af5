"""Tests for HTTP retries and backoff. Responses are mocked, so no connection is opened."""

from email.message import Message
from http.client import IncompleteRead
from io import BytesIO
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from sensorlake.sources import api

URL = "https://source.example/stations/1"


def make_http_error(status: int, retry_after: str = "") -> HTTPError:
    return HTTPError(URL, status, "refused", {"Retry-After": retry_after}, None)


@pytest.fixture
def failing(monkeypatch):
    """Provide a function that makes requests raise the given errors before succeeding.

    The function returns the list in which retry delays are recorded.
    """

    def mock_failures(*errors: Exception) -> list[float]:
        pending_errors, delays = list(errors), []

        def fake_urlopen(request, timeout):
            if pending_errors:
                raise pending_errors.pop(0)
            return addinfourl(BytesIO(b"body"), Message(), request.full_url)

        monkeypatch.setattr(api, "urlopen", fake_urlopen)
        monkeypatch.setattr(api, "sleep", delays.append)
        return delays

    return mock_failures


def test_retries_transient_errors_with_exponential_backoff(failing):
    delays = failing(
        make_http_error(503, "tomorrow"),
        TimeoutError(),
        URLError(ConnectionResetError()),
        IncompleteRead(b"bo"),
    )
    assert api.get_text(URL, None, 1) == "body"
    assert all(
        max_delay / 2 <= delay <= max_delay
        for delay, max_delay in zip(delays, (1, 2, 4, 8), strict=True)
    )


def test_respects_retry_after_header(failing):
    delays = failing(make_http_error(429, "60"))
    assert api.get_text(URL, None, 1) == "body" and 60 < sum(delays) <= 61


def test_raises_after_max_retries(failing):
    delays = failing(*(make_http_error(500) for _ in range(5)))
    with pytest.raises(HTTPError):
        api.get_text(URL, None, 1)
    assert len(delays) == 4


@pytest.mark.parametrize(
    "error",
    [
        make_http_error(401),
        make_http_error(404),
        make_http_error(429, "86400"),
        URLError(FileNotFoundError()),
    ],
)
def test_non_retryable_errors_fail_immediately(failing, error):
    delays = failing(error)
    with pytest.raises(URLError):
        api.get_text(URL, None, 1)
    assert not delays
