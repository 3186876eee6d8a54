"""HTTP client for fetching pages from a live site."""

import sys
from dataclasses import astuple, dataclass
from functools import cached_property
from threading import local
from urllib.parse import quote, urljoin
from urllib.request import (
    HTTPErrorProcessor,
    HTTPHandler,
    HTTPSHandler,
    Request,
    build_opener,
    getproxies,
)

from pyspark import cloudpickle

# Serialize this module with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# URL characters that are exempt from percent-encoding.
_URL_SAFE = "%/:?#[]@!$&'()*+,;=~"
_REDIRECT_STATUSES = (301, 302, 303, 307, 308)


class _KeepAliveHandler(HTTPHandler, HTTPSHandler):
    """Reuses one connection per thread and origin to avoid urllib's per-request handshake."""

    def __init__(self):
        HTTPSHandler.__init__(self)
        self._of_thread = local()

    def do_open(self, connection_class, request: Request, **options):
        connections = vars(self._of_thread)
        origin = f"{request.type}://{request.host}"
        if origin not in connections:
            connections[origin] = connection_class(
                request.host, timeout=request.timeout, **options
            )
        connection = connections[origin]
        is_reused = connection.sock is not None
        try:
            connection.request(
                "GET", request.selector, headers=dict(request.header_items())
            )
            response = connection.getresponse()
        except Exception as error:
            connection.close()
            # Servers close idle connections. That is not a page failure, so reconnect and retry.
            if is_reused and not isinstance(error, TimeoutError):
                return self.do_open(connection_class, request, **options)
            raise
        response.url, response.msg = request.full_url, response.reason
        return response


class _PassthroughErrorProcessor(HTTPErrorProcessor):
    """Returns every response as is, so urllib neither follows redirects nor raises on errors."""

    def http_response(self, _request: Request, response):
        return response

    https_response = http_response


def _decode(body: bytes, charset: str) -> str:
    try:
        return body.decode(charset, "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


@dataclass(frozen=True)
class HttpFetcher:
    """Makes one request, verifying certificates. A redirect is reported, not followed."""

    timeout_seconds: float = 30.0
    user_agent: str = "rosterloom"

    def __call__(self, url: str, _attempt: int) -> tuple[int, str, str | None]:
        request = Request(
            quote(url, _URL_SAFE), headers={"User-Agent": self.user_agent}
        )
        with self._opener.open(request, timeout=self.timeout_seconds) as response:
            body = _decode(
                response.read(), response.headers.get_content_charset("utf-8")
            )
            target = (
                response.headers["Location"]
                if response.status in _REDIRECT_STATUSES
                else None
            )
            return (
                response.status or 200,
                body,
                urljoin(url, target) if target else None,
            )

    @cached_property
    def _opener(self):
        return (
            build_opener(_PassthroughErrorProcessor)
            if getproxies()
            else build_opener(_PassthroughErrorProcessor, _KeepAliveHandler)
        )

    def __reduce__(self):
        # Exclude open connections from pickling; each task opens its own.
        return HttpFetcher, astuple(self)
