"""Host extraction and URL canonicalization, for matching URLs by site or by page."""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    substr,
    substring,
    transform,
    trim,
    unhex,
    upper,
    when,
)

# Captures the scheme, host, port, path and query of an absolute URL (RFC 3986), skipping userinfo and fragment.
_URL_PATTERN = r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]+)(?::(\d*))?([^?#]*)(?:\?([^#]*))?"
_DEFAULT_PORTS = ["http:80", "https:443"]
# Query parameters that only track the traffic source.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w*|gclid|fbclid|msclkid)(=|$)"
# Percent-encoded forms of the unreserved characters, which are safe to decode.
_UNRESERVED_ESCAPES = [
    f"%{ord(character):02X}" for character in f"{ascii_letters}{digits}-._~"
]


def extract_host(url: Column) -> Column:
    """Return the lowercased host without a trailing dot, or null if ``url`` is not absolute."""
    return nullif(btrim(lower(regexp_extract(url, _URL_PATTERN, 2)), lit(".")), lit(""))


def canonical_url(url: Column) -> Column:
    """Return the canonical form of ``url``, or null if it is not absolute.

    The scheme and host are lowercased. Userinfo, default port, fragment and tracking parameters are removed, the
    remaining parameters are sorted, and an empty path becomes ``/``. Percent-encoding and dot segments are
    normalized as in RFC 3986, section 6.2.2.
    """
    scheme, port, path, query = (
        trim(regexp_extract(url, _URL_PATTERN, group)) for group in (1, 3, 4, 5)
    )
    scheme = lower(scheme)
    has_custom_port = (port != "") & ~concat_ws(":", scheme, port).isin(_DEFAULT_PORTS)
    parameters = split(_normalize_percent_encoding(query), "&")
    parameters = F.filter(
        parameters,
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    return concat(
        scheme,
        lit("://"),
        extract_host(url),
        when(has_custom_port, concat(lit(":"), port)).otherwise(""),
        concat_ws(
            "?",
            # Bind each intermediate path to a lambda argument so that it is evaluated only once.
            transform(
                transform(array(path), _normalize_percent_encoding),
                _remove_dot_segments,
            )[0],
            nullif(array_join(sort_array(parameters), "&"), lit("")),
        ),
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the other escapes. A bare ``%`` is preserved."""

    def normalize_escape(part: Column) -> Column:
        escape = upper(substring(part, 1, 3))
        decoded = unhex(substring(part, 2, 2)).cast("string")
        normalized = when(escape.isin(_UNRESERVED_ESCAPES), decoded).otherwise(escape)
        return when(
            part.rlike(r"^%\p{XDigit}{2}"), concat(normalized, substr(part, lit(4)))
        ).otherwise(part)

    return when(
        text.contains("%"),
        array_join(transform(split(text, "(?=%)"), normalize_escape), ""),
    ).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments in ``path``, never going above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat(acc, array(segment)))
        )

    # A path ending in a dot segment refers to a directory, so it keeps a trailing slash.
    segments = split(regexp_replace(path, r"/\.\.?$", "$0/"), "/")
    resolved = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(path == "", "/").when(path.contains("/."), resolved).otherwise(path)
