"""URL parsing and canonicalization for grouping and sorting pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
)

from tallyhouse.functions.columns import ColumnOrName, as_column

# Skips the optional scheme and userinfo, then captures host, port, path and query as groups 1 to 4.
_URL_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:]*)(?::([^/?#]*))?([^?#]*)(?:\?([^#]*))?"


def extract_host(url: ColumnOrName) -> Column:
    """Return the lowercased host, or an empty string for a null URL."""
    return _extract_url_part(url, 1)


def url_key(url: ColumnOrName) -> Column:
    """Return the SURT sort key used by web archives: ``http://www.Example.org/a/?z&b`` becomes ``org,example)/a?b&z``.

    Ignores case, scheme, userinfo, ``www.``, ports 80 and 443, a trailing slash, query parameter order
    and the fragment. A null URL is treated as empty.
    """
    labels = reverse(split(regexp_replace(extract_host(url), r"^www\d*\.", ""), r"\."))
    port = regexp_replace(
        concat(lit(":"), _extract_url_part(url, 2)), "^:(80|443)?$", ""
    )
    path = regexp_replace(_extract_url_part(url, 3), "^/|/$", "")
    query = array_join(
        sort_array(array_remove(split(_extract_url_part(url, 4), "&"), "")), "&"
    )
    return concat_ws(
        "?",
        concat(array_join(labels, ","), port, lit(")/"), path),
        nullif(query, lit("")),
    )


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return regexp_extract(lower(coalesce(as_column(url), lit(""))), _URL_PATTERN, group)
