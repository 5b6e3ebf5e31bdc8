"""Resolve "304 Not Modified" revisits in a web archive to their original content.

A crawler that refetches a page stores no body if the server reports it unchanged. Each such revisit is matched to
the latest earlier full response with an as-of join on the canonical URL. If their validators match, the revisit
gets that response's payload and its headers, updated as a cache would update them (RFC 9111, sections 3.2 and
4.3.4). Payloads are excluded from the as-of join, and URLs with very many captures are sliced to avoid skew.

Edge cases: duplicate records count once. Timestamp ties between responses are broken by the greatest record id,
and a response must be strictly earlier than the revisit. Responses that are damaged, truncated, or missing a URL,
date or payload are never used as originals. Null headers are treated as empty. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    md5,
    split,
    struct,
    to_json,
    transform,
    unhex,
    unix_micros,
    when,
)

from ratinglake.llm.urls import canonical_url
from ratinglake.llm.warc_files import HEADERS_TYPE
from ratinglake.operators.dedup import latest_per_key
from ratinglake.operators.sequences import OrderedGroups
from ratinglake.operators.skew import JoinSalter
from ratinglake.scratch import materialize, scratch_scope

# Headers that a 304 response must not change: hop-by-hop headers and those that describe the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_CAPTURE_ORDER = ("warc_date", "is_response", "id_or_empty", "capture")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per revisit record or 304 response in ``records``, which follows the ``read_warc`` schema.

    The columns are ``record_id``, ``url``, ``warc_date``, ``outcome``, ``original_id``, ``original_date``,
    ``http_headers`` and ``payload``. The last two are null unless the outcome is ``resolved``. Unresolved rows get
    the first outcome that applies:

    - ``unreadable``: the revisit is damaged, or has no absolute URL or no date;
    - ``other_profile``: its profile isn't server-not-modified;
    - ``no_original``: there is no earlier full response;
    - ``mismatch``: it refers to a different record, or its ETag (falling back to Last-Modified) differs;
    - ``unconfirmed``: it has a validator, but the response has none to compare it with.
    """
    with scratch_scope() as scope:
        captures = materialize(_select_captures(records).drop("payload"))
        matches = scope.export(_classify_revisits(_with_originals(captures)))

    # The required payloads are only known after matching, so rescan the records and shuffle each payload once.
    payloads = (
        _select_captures(records).where("is_response").select("capture", "payload")
    )
    payloads = latest_per_key(payloads, ["capture"], ["payload"])
    is_resolved = col("outcome") == "resolved"
    salter = JoinSalter.of(matches.where(is_resolved), ["capture"])
    resolved = salter.scatter(matches.where(is_resolved), ["record_id", "warc_date"])
    resolved = resolved.join(salter.repeat(payloads), salter.keys).select(
        *matches.columns, "payload"
    )
    return resolved.unionByName(
        matches.where(~is_resolved), allowMissingColumns=True
    ).drop("capture")


def header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name``, which must be lowercase."""
    return get(F.filter(headers, lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def merge_headers(stored: Column, updates: Column) -> Column:
    """Return the ``stored`` headers that aren't overridden, followed by the unprotected headers in ``updates``."""

    def filter_by_name(headers: Column, names: Column, include: bool) -> Column:
        return F.filter(
            headers,
            lambda header: array_contains(names, lower(header["name"])) == include,
        )

    connection_options = array_join(
        filter_by_name(updates, array(lit("connection")), True)["value"], ","
    )
    protected_names = concat(
        lit(list(PROTECTED_HEADERS)), split(lower(connection_options), r"\s*,\s*")
    )

    def apply_updates(allowed_updates: Column) -> Column:
        replaced_names = transform(allowed_updates["name"], lambda name: lower(name))
        return concat(filter_by_name(stored, replaced_names, False), allowed_updates)

    return transform(
        array(filter_by_name(updates, protected_names, False)), apply_updates
    )[0]


def _select_captures(records: DataFrame) -> DataFrame:
    """Select revisits and full responses. ``capture`` is a hash of the identifying fields, excluding the payload."""
    warc_type = lower("warc_type")
    status = col("http_status")
    is_intact = ~col("damaged").eqNullSafe(True)
    is_revisit = (warc_type == "revisit") | (
        (warc_type == "response") & (status == 304)
    )
    is_complete = (
        (status == 200)
        & is_intact
        & col("truncated").isNull()
        & col("payload").isNotNull()
    )
    is_response = ((warc_type == "response") & is_complete).eqNullSafe(True)
    is_not_modified = coalesce(
        col("profile").endswith("/server-not-modified"), status.eqNullSafe(304)
    )
    key_fields = struct(
        "warc_type",
        "record_id",
        "target_uri",
        unix_micros("warc_date"),
        "refers_to",
        "http_headers",
    )
    return records.where(is_revisit | is_response).select(
        unhex(md5(to_json(key_fields))).alias("capture"),
        "record_id",
        coalesce("record_id", lit("")).alias("id_or_empty"),
        canonical_url(col("target_uri")).alias("url"),
        "warc_date",
        "refers_to",
        is_response.alias("is_response"),
        is_intact.alias("is_sound"),
        is_not_modified.alias("is_not_modified"),
        coalesce("http_headers", array().cast(HEADERS_TYPE)).alias("http_headers"),
        "payload",
    )


def _with_originals(captures: DataFrame) -> DataFrame:
    """Return each revisit with the latest earlier response for its URL in the ``original`` struct column."""
    has_join_keys = col("url").isNotNull() & col("warc_date").isNotNull()
    joinable = captures.where(has_join_keys)
    url_groups = OrderedGroups.of(
        joinable.distinct(), ["url"], _CAPTURE_ORDER, count_in=joinable
    )
    matched = url_groups.with_last_match(
        "original", col("is_response"), "record_id", "http_headers"
    ).to_frame()
    null_key_rows = captures.where(~has_join_keys).distinct()
    return matched.unionByName(null_key_rows, allowMissingColumns=True).where(
        ~col("is_response")
    )


def _classify_revisits(revisits: DataFrame) -> DataFrame:
    headers = {"own": col("http_headers"), "stored": col("original.http_headers")}
    validators = {"tag": "etag", "time": "last-modified"}
    revisits = revisits.withColumns(
        {
            f"{side}_{kind}": header_value(headers[side], name)
            for side in headers
            for kind, name in validators.items()
        }
    )
    revisit_etag = col("own_tag")
    stored_etag = col("stored_tag")
    revisit_mtime = col("own_time")
    # A weak ETag matches the same stored tag, weak or strong. A strong ETag requires an exact match.
    etag_matches = (revisit_etag == stored_etag) | (
        revisit_etag == concat(lit("W/"), stored_etag)
    )
    refers_to_original = col("refers_to") == col("original.record_id")
    has_no_validator = when(revisit_etag.isNull() & revisit_mtime.isNull(), True)
    is_match = coalesce(
        etag_matches,
        revisit_mtime == col("stored_time"),
        refers_to_original,
        has_no_validator,
    )
    outcome = (
        when(
            ~col("is_sound") | col("url").isNull() | col("warc_date").isNull(),
            "unreadable",
        )
        .when(~col("is_not_modified"), "other_profile")
        .when(col("original").isNull(), "no_original")
        .when(~refers_to_original | ~is_match, "mismatch")
        .when(is_match.isNull(), "unconfirmed")
        .otherwise("resolved")
    )
    return revisits.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "warc_date",
        "outcome",
        col("original.record_id").alias("original_id"),
        col("original.warc_date").alias("original_date"),
        when(
            col("outcome") == "resolved",
            merge_headers(headers["stored"], headers["own"]),
        ).alias("http_headers"),
        "original.capture",
    )
