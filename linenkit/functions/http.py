"""Request-log expressions: URL parts, query parameters, client addresses, origins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linenkit.functions.text import col_, js_trim


# A URL as browsers read it: outer control characters and spaces don't count, nor does the number of slashes.
_URL = r"^[\x00-\x20]*([A-Za-z][A-Za-z0-9+.-]*):[/\\]*([^/\\?#]*)([^?#]*)"


def url_path(url) -> Column:
    """The path of a URL; empty if it has no scheme. Characters that a strict parser refuses do no harm."""
    return F.regexp_extract(col_(url), _URL, 3)


def route_of(url) -> Column:
    """Last segment of the URL path: ``orders``, ``feedback`` or ``admin-store``."""
    return F.regexp_extract(url_path(url), "([^/]*)$", 1)


def query_param(url, name: str) -> Column:
    """First value of a query parameter, percent-decoded with '+' read as a space.

    NULL when the parameter is absent, empty when it has no value. An escape that is not valid stays as
    written, as URLSearchParams leaves it.
    """
    query = F.concat(F.lit("&"), F.regexp_extract(col_(url), r"^[^?#]*\?([^#]*)", 1))
    found = f"&{name}(?:=([^&]*))?(?=&|$)"
    raw = F.regexp_replace(F.regexp_extract(query, found, 1), "%(?![0-9A-Fa-f]{2})", "%25")
    return F.when(query.rlike(found), F.try_url_decode(raw))


def client_address(client_ip, forwarded_for) -> Column:
    """The client a request is attributed to.

    The first non-empty of: the platform's client-address header trimmed, the
    first forwarded-for entry trimmed, else ``unknown``.
    """
    ip = js_trim(F.coalesce(col_(client_ip), F.lit("")))
    fwd = js_trim(F.substring_index(F.coalesce(col_(forwarded_for), F.lit("")), ",", 1))
    return F.when(ip != "", ip).when(fwd != "", fwd).otherwise(F.lit("unknown"))


def _host_key(url) -> Column:
    """Lower-cased host plus any port that is not the scheme's default; NULL if unparseable."""
    u = F.regexp_replace(col_(url), r"[\x00-\x20]+$", "")
    scheme = F.lower(F.regexp_extract(u, _URL, 1))
    hostport = F.regexp_replace(F.lower(F.regexp_extract(u, _URL, 2)), "^.*@", "")
    parts = r"^(\[[0-9a-f:.]+\]|[^\x00-\x20:<>\[\]^|%]+)(?::0*([0-9]{0,5}))?$"
    host, port = F.regexp_extract(hostport, parts, 1), F.regexp_extract(hostport, parts, 2)
    default = ((scheme == "https") & (port == "443")) | ((scheme == "http") & (port == "80")) | (port == "")
    valid = (host != "") & (scheme != "") & (F.coalesce(port.try_cast("int"), F.lit(0)) <= 65_535)
    return F.when(valid, F.when(default, host).otherwise(F.concat_ws(":", host, port)))


def origin_ok(origin, url) -> Column:
    """Same-origin test: no origin passes; otherwise host and non-default port must match.

    The scheme is not compared, so ``http://HOST`` matches an https URL while
    ``http://HOST:443`` keeps its port and fails. An origin that does not
    parse, such as ``null``, fails.
    """
    o = col_(origin)
    return (F.when(o.isNull() | (o == ""), F.lit(True))
            .otherwise(F.coalesce(_host_key(o) == _host_key(url), F.lit(False))))
