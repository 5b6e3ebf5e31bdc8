"""Extract articles from web pages by inferring a template for each host.

Based on Arasu and Garcia-Molina, "Extracting structured data from web pages" (2003). A token's *occurrence vector*
holds its count on each page of its host. Tokens generated by the same part of a template have the same vector and
form an *equivalence class*, whereas content tokens rarely share one. The classes that are frequent, consistently
ordered and properly nested make up the template, and the rest of a page fills its slots.

Vectors are never materialized: a hash of each is aggregated page by page. All pages are used, but regardless of a
host's size, only its frequent tokens are collected into one task. Their number is at most ten times the token
count of an average page.

Edge cases: null or empty HTML produces empty text. A page with no host, or whose host has too few pages, is
extracted from its own markup alone. Pages with identical text are deduplicated for inference. Every row gets a
result, regardless of its id. Other columns are passed through, except that an existing ``text`` is overwritten.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from ratinglake.llm.documents import text_or_empty
from ratinglake.llm.html_pages import Page
from ratinglake.llm.html_slots import (
    CONTAINER_TAGS,
    Template,
    extract_article_text,
    find_boilerplate,
    prose_chars,
)
from ratinglake.llm.urls import extract_host
from ratinglake.llm.workers import iter_byte_slices, prepare_workers
from ratinglake.operators.dedup import latest_per_key
from ratinglake.operators.skew import skew_join
from ratinglake.scratch import materialize, scratch_scope

# A class is frequent if it occurs on at least this many pages and at least this fraction of its host's pages.
MIN_PAGES = 3
MIN_SHARE = 0.1
# A class is ordered if its tokens appear in the same order on at least this fraction of its pages.
MIN_ORDERED_SHARE = 0.9
# A slot holds rotating boilerplate if its ratio of distinct to total texts is at most this value.
MAX_BOILERPLATE_SHARE = 0.25

_TOKEN_TYPE = pa.struct(
    {
        "token": pa.int64(),
        "parent": pa.int64(),
        "tag": pa.string(),
        "is_named": pa.bool_(),
        "count": pa.int32(),
        "prose": pa.int32(),
    }
)
_LAYOUT_SCHEMA = pa.schema(
    {"host": pa.string(), "page": pa.int64(), "tokens": pa.list_(_TOKEN_TYPE)}
)
_TEMPLATE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "template": pa.struct(
            {
                "fixed": pa.list_(pa.int64()),
                "slots": pa.map_(pa.int64(), pa.float64()),
                "repeated": pa.list_(pa.int64()),
            }
        ),
    }
)
_HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


class _Token(NamedTuple):
    """Statistics for a frequent element token, or a text token if ``tag`` is None.

    ``pages`` is the number of pages containing the token, and ``most`` is its maximum count on one page. The last
    three fields describe the text directly inside an element. ``new_prose`` counts each distinct text once.
    """

    token: int
    parent: int | None
    tag: str | None
    is_named: bool | None
    vector: int
    is_ordered: bool
    pages: int
    most: int
    texts: int
    different_texts: int
    new_prose: int


def extract_articles(
    pages_df: DataFrame, templates_df: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column with the article extracted from ``html``. Infer templates if none are provided."""
    prepare_workers(pages_df.sparkSession)
    templates_df = infer_templates(pages_df) if templates_df is None else templates_df

    @arrow_udf("string")
    def extract(hosts: pa.Array, templates: pa.Array, htmls: pa.Array) -> pa.Array:
        template_by_host = {}
        for host, template in zip(hosts.to_pylist(), templates):
            if host not in template_by_host:
                template_by_host[host] = (
                    _as_template(**template.as_py())
                    if template.is_valid
                    else Template()
                )
        texts = (
            extract_article_text(Page(html.as_py()), template_by_host[host])
            for host, html in zip(hosts.to_pylist(), htmls)
        )
        return pa.array(texts, pa.string())

    keyed_df = pages_df.select(
        extract_host(col("url")).alias("host"), struct("*").alias("page")
    )
    joined_df = skew_join(keyed_df, templates_df, ["host"], ["page.url", "page.html"])
    extracted_df = joined_df.select(
        "page", extract("host", "template", text_or_empty("page.html")).alias("text")
    )
    return extracted_df.select(
        col("page").withField("text", col("text")).alias("page")
    ).select("page.*")


def infer_templates(pages_df: DataFrame) -> DataFrame:
    """Infer ``(host, template)`` from ``(url, html)`` rows for each host with enough distinct pages."""
    prepare_workers(pages_df.sparkSession)
    host_pages_df = pages_df.select(
        extract_host(col("url")).alias("host"), col("html").cast("string")
    ).dropna()
    with scratch_scope() as scope:
        layouts_df = host_pages_df.mapInArrow(
            _extract_layouts, from_arrow_schema(_LAYOUT_SCHEMA)
        )
        layouts_df = latest_per_key(
            layouts_df.withColumn("variant", xxhash64("tokens")),
            ["host", "page"],
            ["variant"],
        )
        layouts_df = materialize(layouts_df)
        occurrences_df = layouts_df.select(
            "host", "page", posexplode("tokens").alias("place", "entry")
        )
        occurrences_df = occurrences_df.select("host", "page", "place", "entry.*")
        tokens_df = materialize(_find_frequent_tokens(occurrences_df, layouts_df))
        classified_df = tokens_df.join(
            _check_sibling_order(occurrences_df, tokens_df), ["host", "siblings"]
        )
        return scope.export(
            classified_df.groupBy("host").applyInArrow(
                _build_host_template, from_arrow_schema(_TEMPLATE_SCHEMA)
            )
        )


def _as_template(
    fixed: list[int], slots: list[tuple[int, float]], repeated: list[int]
) -> Template:
    return Template(frozenset(fixed), dict(slots), frozenset(repeated))


def _extract_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_byte_slices(batch["html"]):
            layouts = [
                {"host": row["host"], **_extract_page_layout(Page(row["html"]))}
                for row in batch[row_slice].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(layouts, _LAYOUT_SCHEMA)


def _extract_page_layout(page: Page) -> dict:
    """Return the page's text hash and distinct tokens: element tokens in document order, then block tokens."""
    boilerplate = find_boilerplate(page)
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    tokens = {}
    for element in page.elements:
        if element not in boilerplate:
            kind = element.kind
            parent = element.parent and element.parent.token
            entry = {
                "token": element.token,
                "parent": parent,
                "tag": kind.tag,
                "is_named": bool(kind.name),
                "count": 0,
            }
            tokens.setdefault(element.token, entry)["count"] += 1
    for block in blocks:
        entry = {
            "token": block.token,
            "parent": block.element.token,
            "count": 0,
            "prose": prose_chars(block),
        }
        tokens.setdefault(block.token, entry)["count"] += 1
    return {
        "page": xxh3_64_intdigest("\n".join(block.text for block in blocks)) >> 1,
        "tokens": list(tokens.values()),
    }


def _find_frequent_tokens(
    occurrences_df: DataFrame, layouts_df: DataFrame
) -> DataFrame:
    """Return the frequent tokens with their ``vector`` hash and, for elements, statistics on their direct text."""
    token_cols = "token", "parent", "tag", "is_named"
    tokens_df = occurrences_df.groupBy("host", *token_cols).agg(
        bit_xor(xxhash64("page", "count")).alias("vector"),
        count("*").alias("pages"),
        F.max("count").alias("most"),
        F.max("prose").alias("prose"),
    )
    # Emit each text token under both its own key and its parent's, so the tokens are scanned only once.
    group_keys = array(
        struct(col("token").alias("key"), lit(True).alias("is_own")),
        struct(
            when(col("tag").isNull(), col("parent")).alias("key"),
            lit(False).alias("is_own"),
        ),
    )
    is_own = col("is_own")
    exploded_df = tokens_df.select("*", inline(group_keys)).where(
        when(is_own, col("pages") >= MIN_PAGES).otherwise(True)
    )
    token_stats_df = (
        exploded_df.where(col("key").isNotNull())
        .groupBy("host", "key")
        .agg(
            F.max(when(is_own, struct(*token_cols, "vector", "pages", "most"))).alias(
                "own"
            ),
            count_if(~is_own).alias("different_texts"),
            F.sum(when(is_own, 0).otherwise(col("pages"))).alias("texts"),
            F.sum(when(is_own, 0).otherwise(col("prose"))).alias("new_prose"),
        )
        .select("host", "own.*", "different_texts", "texts", "new_prose")
    )
    page_counts_df = materialize(
        layouts_df.groupBy("host").agg(count("*").alias("host_pages"))
    )
    joined_df = skew_join(
        token_stats_df,
        page_counts_df,
        ["host"],
        ["token"],
        "inner",
        count_in=page_counts_df,
        count=F.sum("host_pages"),
    )
    frequent_df = joined_df.where(col("pages") >= MIN_SHARE * col("host_pages"))
    return frequent_df.withColumn("siblings", xxhash64("vector", "parent"))


def _check_sibling_order(occurrences_df: DataFrame, tokens_df: DataFrame) -> DataFrame:
    """Return ``(host, siblings, is_ordered)`` for each group of tokens with the same class and parent element.

    A class is ordered if all its sibling groups are. Checking each group separately removes only the unordered
    groups rather than the whole class.
    """
    join_keys = ["host", "token"]
    group_keys = ["host", "siblings"]
    members_df = skew_join(
        occurrences_df,
        tokens_df.select(*join_keys, "siblings"),
        join_keys,
        ["page"],
        "inner",
        count_in=tokens_df,
        count=F.sum("pages"),
    )
    order_hash = xxhash64(sort_array(collect_list(struct("place", "token")))["token"])
    order_counts_df = (
        members_df.groupBy(*group_keys, "page")
        .agg(order_hash.alias("order"))
        .groupBy(*group_keys, "order")
        .count()
    )
    return order_counts_df.groupBy(*group_keys).agg(
        (F.max("count") >= MIN_ORDERED_SHARE * F.sum("count")).alias("is_ordered")
    )


def _build_host_template(frequent: pa.Table) -> pa.Table:
    """Build one host's template by traversing its frequent tokens top-down."""
    tokens = {
        row["token"]: _Token(**row)
        for row in frequent.select(_Token._fields).to_pylist()
    }
    classes = defaultdict(list)
    children = defaultdict(list)
    for token in tokens.values():
        children[token.parent].append(token)
        if token.is_ordered:
            classes[token.vector].append(token)
    valid_classes = [
        members
        for members in classes.values()
        if _is_valid_equivalence_class(members, tokens)
    ]
    valid_tokens = {token for members in valid_classes for token in members}
    record_tokens = {
        token
        for members in valid_classes
        if _is_record_list(members)
        for token in members
    }

    fixed, slots, repeated = [], {}, []
    stack = [(root, None) for root in children[None]]
    while stack:
        token, slot = stack.pop()
        if token.tag is None:
            # Text whose occurrence vector matches no element is content, however frequent it is.
            if token in valid_tokens:
                fixed.append(token.token)
        elif token in record_tokens or _is_boilerplate_slot(
            token, children[token.token]
        ):
            fixed.append(token.token)
        else:
            if token.most > 1:
                repeated.append(token.token)
            elif token.tag in CONTAINER_TAGS:
                slot = token if token in valid_tokens else None
            if slot is not None:
                slots[slot.token] = (
                    slots.get(slot.token, 0) + token.new_prose / slot.pages
                )
            stack += [(child, slot) for child in children[token.token]]
    template = {
        "fixed": sorted(fixed),
        "slots": sorted(slots.items()),
        "repeated": sorted(repeated),
    }
    return pa.Table.from_pylist(
        [{"host": frequent["host"][0].as_py(), "template": template}], _TEMPLATE_SCHEMA
    )


def _is_valid_equivalence_class(
    members: list[_Token], tokens: dict[int, _Token]
) -> bool:
    """Return whether a class contains an element and its outermost tokens are all nested in the same class."""

    def iter_ancestor_classes(token: _Token) -> Iterator[int]:
        while token.parent is not None:
            token = tokens[token.parent]
            yield token.vector

    outermost = (
        token for token in members if token.vector not in iter_ancestor_classes(token)
    )
    parent_classes = {next(iter_ancestor_classes(token), None) for token in outermost}
    return any(token.tag is not None for token in members) and len(parent_classes) <= 1


def _is_record_list(members: list[_Token]) -> bool:
    """Return whether a class represents repeated multi-field records, such as comments or teasers.

    Article sections also repeat, but are excluded by their non-link headings. Tables are excluded by their tags.
    """
    tags = [token.tag for token in members]
    fields = [token for token in members if token.tag is not None and token.texts]
    has_heading = any(
        token.tag in _HEADING_TAGS and token.new_prose for token in fields
    )
    has_record_container = (
        not {"article", "div", "li"}.isdisjoint(tags) and "tr" not in tags
    )
    return (
        members[0].most > 1
        and has_record_container
        and len(fields) > 1
        and not has_heading
    )


def _is_boilerplate_slot(element: _Token, children: list[_Token]) -> bool:
    """Return whether an element only displays one of a few recurring texts, such as ads or notices."""
    is_leaf = all(child.tag is None for child in children)
    is_dedicated_slot = (
        element.is_named or element.tag == "div"
    ) and element.tag not in _HEADING_TAGS
    return (
        is_leaf
        and is_dedicated_slot
        and 0 < element.different_texts <= MAX_BOILERPLATE_SHARE * element.texts
    )
