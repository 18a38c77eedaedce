"""URL parts used by the link reports. Targets are otherwise opaque strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An absolute URL starts with a scheme: an ASCII letter, then letters, digits,
# '+', '-' or '.', then ':'.
SCHEME_PREFIX = r"^[A-Za-z][A-Za-z0-9+.\-]*:"

# Characters of the white-space class used to spot padded values.
_UNICODE_SPACE = r"[\p{IsWhite_Space}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(url: Column | str) -> Column:
    """Lower-cased text after the first '://' up to the next '/', '?', '#' or
    the end; null when the URL has no '://'."""
    u = _col(url)
    host = F.regexp_extract(u, r"(?s)^.*?://([^/?#]*)", 1)
    return F.when(F.instr(u, "://") > 0, F.lower(host))


def site_of(url: Column | str) -> Column:
    """Host of an absolute URL, without user and port."""
    authority = F.regexp_extract(_col(url), r"(?s)^[^:/?#]+://([^/?#]*)", 1)
    return F.regexp_replace(F.regexp_replace(authority, r"(?s)^.*@", ""), r":[0-9]*\z", "")


def has_scheme(url: Column | str) -> Column:
    """True when the URL starts with a scheme followed by ':'."""
    return _col(url).rlike(SCHEME_PREFIX)


def is_padded(text: Column | str) -> Column:
    """True when the first or last character is Unicode white space."""
    t = _col(text)
    return t.rlike(f"^{_UNICODE_SPACE}") | t.rlike(f"{_UNICODE_SPACE}$")


# Parts of a URL reference: scheme, authority, path, query and fragment. Groups
# 1, 3 and 6 hold a part with its mark, and so tell an empty part from none.
_PARTS = r"(?s)^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _without_dots(path: Column) -> Column:
    """An absolute path with its ``.`` and ``..`` segments carried out."""
    segments = F.split(F.substr(path, F.lit(2)), "/", -1)
    kept = F.aggregate(segments, F.array().cast("array<string>"), lambda done, s: F.when(s == ".", done)
                       .when(s == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))).otherwise(F.concat(done, F.array(s))))
    # A path that ends in a dot segment names a folder.
    end = F.when(F.element_at(segments, -1).isin(".", ".."), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    dotted = path.rlike(r"/\.\.?(/|\z)")
    return F.when(dotted, F.concat(F.lit("/"), F.array_join(F.concat(kept, end), "/"))).otherwise(path)


def resolve_url(base: Column | str, reference: Column | str) -> Column:
    """The absolute web address that ``reference`` means on page ``base``, by
    the strict rules of RFC 3986, section 5.2.

    The fragment is dropped, ASCII letters of scheme and host are lower-cased,
    and an empty path becomes ``/``. Null unless the result has scheme http or
    https and a host."""
    part = lambda url, n: F.regexp_extract(_col(url), _PARTS, n)
    own_scheme, own_host, own_path = part(reference, 1) != "", part(reference, 3) != "", part(reference, 5)
    scheme = F.translate(F.when(own_scheme, part(reference, 2)).otherwise(part(base, 2)), _UPPER, _LOWER)
    authority = F.when(own_scheme | own_host, part(reference, 4)).otherwise(part(base, 4))
    folder = F.when(part(base, 5) == "", F.lit("/")).otherwise(F.regexp_extract(part(base, 5), r"(?s)^(.*/)", 1))
    path = (F.when(own_scheme | own_host | own_path.startswith("/"), _without_dots(own_path))
            .when(own_path == "", part(base, 5)).otherwise(_without_dots(F.concat(folder, own_path))))
    same_page = ~own_scheme & ~own_host & (own_path == "") & (part(reference, 6) == "")
    query = F.when(same_page, part(base, 6)).otherwise(part(reference, 6))
    user = F.regexp_extract(authority, r"(?s)^(.*@)", 1)
    host = F.translate(F.substr(authority, F.length(user) + 1), _UPPER, _LOWER)
    url = F.concat(scheme, F.lit("://"), user, host, F.when(path == "", F.lit("/")).otherwise(path), query)
    return F.when(scheme.isin("http", "https") & ~host.rlike(r"^(:[0-9]*)?\z"), url)
