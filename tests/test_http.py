"""Tests for the HTTP fetcher using mock sockets and canned responses, with no real server."""

from io import BytesIO
from unittest.mock import Mock, patch

import pytest

from rosterloom.sources.http import HttpFetcher


def build_http_response(status, body="", **headers):
    lines = [f"HTTP/1.1 {status} Whatever", f"Content-Length: {len(body.encode())}"]
    lines += [f"{name.replace('_', '-')}: {value}" for name, value in headers.items()]
    return "\r\n".join([*lines, "", body]).encode()


def make_mock_socket(*responses):
    """Create a mock socket that returns the given responses, then simulates a server disconnect."""
    return Mock(makefile=Mock(side_effect=map(BytesIO, [*responses, b""])))


def get_requested_paths(socket):
    return [call.args[0].split()[1].decode() for call in socket.sendall.call_args_list]


@pytest.fixture
def connect():
    with (
        patch.dict("os.environ", clear=True),
        patch("socket.create_connection") as create_connection,
    ):
        yield create_connection


def test_reuses_connection_across_pages_redirects_and_errors(connect):
    socket = make_mock_socket(
        build_http_response(301, location="/new"),
        build_http_response(200, "moved"),
        build_http_response(404, "gone"),
    )
    connect.side_effect, fetch = [socket], HttpFetcher()
    assert fetch("http://site.example/josé lima", 1) == (
        301,
        "",
        "http://site.example/new",
    )
    assert fetch("http://site.example/new", 1) == (200, "moved", None)
    assert fetch("http://site.example/a?page=1", 1) == (404, "gone", None)
    assert get_requested_paths(socket) == ["/jos%C3%A9%20lima", "/new", "/a?page=1"]


def test_replaces_stale_connection_and_raises_if_new_one_fails(connect):
    connect.side_effect = [
        *(make_mock_socket(build_http_response(200, body)) for body in "ab"),
        make_mock_socket(),
    ]
    fetch = HttpFetcher()
    assert [fetch("http://site.example/", 1)[1] for _ in range(2)] == ["a", "b"]
    with pytest.raises(ConnectionError):
        fetch("http://site.example/", 1)


@pytest.mark.parametrize("charset, text", [("latin-1", "Ã©"), ("no-such-charset", "é")])
def test_uses_declared_charset_when_recognized(connect, charset, text):
    connect.return_value = make_mock_socket(
        build_http_response(200, "é", content_type=f"text/html;charset={charset}")
    )
    assert HttpFetcher()("http://site.example/", 1) == (200, text, None)


def test_certificates_are_verified(connect):
    tls_socket = make_mock_socket(build_http_response(200, "a"))
    with patch(
        "ssl.SSLContext.wrap_socket", autospec=True, return_value=tls_socket
    ) as wrap_socket:
        assert HttpFetcher()("https://site.example/", 1) == (200, "a", None)
    assert wrap_socket.call_args.args[0].check_hostname
    assert wrap_socket.call_args.kwargs["server_hostname"] == "site.example"
