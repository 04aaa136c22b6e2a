"""HTTP source for the feed's web API."""

from collections.abc import Callable, Mapping
from urllib.error import HTTPError, URLError
from urllib.request import Request, urlopen

from fundstrata.feed.fetch import Reply, Source

REQUEST_TIMEOUT_SECONDS = 300


def web_source(
    base_url: str, get_token: Callable[[], str], send: Callable = urlopen
) -> Source:
    """Create a source that fetches each call's ``endpoint_url``, relative to ``base_url``, as CSV.

    ``get_token`` runs on the executors before every request, so it can refresh an expired access token.
    """

    def fetch_csv(call: Mapping, _attempt: int) -> Reply:
        url = base_url + call["endpoint_url"]
        if call["date_param"]:
            url += f"{'&' if '?' in url else '?'}date={call['date_param']}"
        request = Request(
            url,
            headers={
                "Accept": "text/csv",
                "Api-Version": str(call["api_version_used"]),
            },
        )
        # Avoid forwarding the token if the service redirects the download to another host.
        request.add_unredirected_header("Authorization", f"Bearer {get_token()}")
        try:
            with send(request, timeout=REQUEST_TIMEOUT_SECONDS) as response:
                return Reply(response.status, response.read().decode())
        except HTTPError as http_error:
            return Reply(http_error.code)
        except URLError as error:
            raise error.reason if isinstance(error.reason, TimeoutError) else error

    return Source(fetch_csv)
