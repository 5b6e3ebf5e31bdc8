"""Parse an HTML page into elements and text blocks, each with a fingerprint (``token``).

Tokens are stable across pages with the same layout. An element's token hashes its path of tags and first class
names, and a block's token hashes its element's token and its text. The parser tolerates malformed HTML as
browsers do, and runs in linear time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Tags grouped by their role in text extraction. All other tags are treated as inline and ignored.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_EMBEDDED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_INLINE_TAGS = frozenset("a b em font i ins label small span strong sub sup u".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")
# Keywords in class names, ids and roles that indicate boilerplate around the main content.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies footer masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sharing sidebar "
    "social subscribe widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"""|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in _RAW_TAGS | _EMBEDDED_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+"""
)
_HINT_ATTRIBUTE_PATTERN = re.compile(r"\s(?:class|hidden|id|style)\b", re.IGNORECASE)
# Matches the suffix in names like "post-1234", but not in short ones like "c12", where it identifies a layout section.
_NUMERIC_SUFFIX_PATTERN = re.compile(r"(?<=[A-Za-z]{3})[-_]?\d+")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{64,};?")

# (preceding text, tag name, attributes, is end tag)
_Tag = tuple[str, str, str, bool]


class TagInfo(NamedTuple):
    """Element metadata derived from its start tag."""

    tag: str
    name: str
    is_furniture: bool
    is_article: bool
    is_hidden_or_advert: bool = False


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the blocks from ``start`` (inclusive) to ``stop`` (exclusive)."""

    kind: TagInfo
    token: int
    parent: Element | None
    start: int
    stop: int = 0


class Block(NamedTuple):
    element: Element
    token: int
    text: str
    link_chars: int


class Page:
    """A parsed page, with ``elements`` (root first) and ``blocks`` in document order."""

    def __init__(self, html: str) -> None:
        self.elements = [Element(TagInfo("", "", False, False), 0, None, 0)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False

        tags, has_end_tag = _iter_tags(html), {}
        for text, tag, attributes, is_end in tags:
            self._add_text(text)
            has_content = not is_end and not attributes.endswith("/")
            if has_content and tag in _EMBEDDED_TAGS:
                if tag not in has_end_tag:
                    has_end_tag[tag] = bool(_END_TAG_PATTERNS[tag].search(html))
                _, tag, attributes, is_end = self._skip(
                    tag, tags, may_hold_blocks=has_end_tag[tag]
                )
            elif (
                has_content
                and tag in _INLINE_TAGS
                and _is_hidden_or_advert_inline(tag, attributes)
            ):
                _, tag, attributes, is_end = self._skip(
                    tag, tags, may_hold_blocks=self._current.kind.tag != "p"
                )
            self._add_tag(tag, attributes, is_end)
        self._end_block()
        while self._current is not None:
            self._close()

    def _skip(
        self, skipped_tag: str, tags: Iterator[_Tag], may_hold_blocks: bool
    ) -> _Tag:
        """Skip an element's content and return its end tag, or the block-level tag that implicitly closes it."""
        open_counts = Counter([skipped_tag])
        for parsed_tag in tags:
            _, tag, attributes, is_end = parsed_tag
            if is_end and open_counts[tag]:
                open_counts[tag] -= 1
                if not open_counts[skipped_tag]:
                    return parsed_tag
            elif tag in _BLOCK_TAGS and (
                self._open[tag] if is_end else not may_hold_blocks
            ):
                return parsed_tag
            elif not is_end and not attributes.endswith("/"):
                open_counts[tag] += 1
        return "", "", "", False

    def _add_text(self, text: str) -> None:
        if not text:
            return
        self._pieces.append(
            unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text)) if "&" in text else text
        )
        self._after_break = self._after_break and text.isspace()
        if self._in_link:
            self._link_chars += len(self._pieces[-1].strip())

    def _add_tag(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if not is_end:
                self._start(_classify_tag(tag, attributes))
            elif self._open[tag]:
                while self._close() != tag:
                    pass
                self._in_link = False
        elif tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True

    def _start(self, tag_info: TagInfo) -> None:
        while (
            self._current.kind.tag == "p"
            or self._current.kind.tag in _IMPLIED_END_TAGS.get(tag_info.tag, ())
        ):
            self._close()
        token = _hash_token(f"<{tag_info.tag} {tag_info.name}", self._current)
        self._current = Element(tag_info, token, self._current, len(self.blocks))
        self.elements.append(self._current)
        self._open[tag_info.tag] += 1

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        closed.stop = len(self.blocks)
        self._open[closed.kind.tag] -= 1
        return closed.kind.tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(
                    self._current,
                    _hash_token(f">{text}", self._current),
                    text,
                    self._link_chars,
                )
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _iter_tags(html: str) -> Iterator[_Tag]:
    """Yield all tags in order, then an unnamed sentinel. Skip the content of raw text elements such as scripts."""
    position = 0
    while markup := _MARKUP_PATTERN.search(html, position):
        is_end, tag, attributes = markup.groups("")
        tag = tag.lower()
        yield html[position : markup.start()], tag, attributes, bool(is_end)
        position = markup.end()
        if tag in _RAW_TAGS and not is_end and not attributes.endswith("/"):
            end_match = _END_TAG_PATTERNS[tag].search(html, position)
            position = end_match.end() if end_match else len(html)
    yield html[position:], "", "", False


def _is_hidden_or_advert_inline(tag: str, attributes: str) -> bool:
    return (
        bool(_HINT_ATTRIBUTE_PATTERN.search(attributes))
        and _classify_tag(tag, attributes).is_hidden_or_advert
    )


def _hash_token(content: str, parent: Element) -> int:
    return xxh3_64_intdigest(content, parent.token) >> 1


@lru_cache(maxsize=1024)
def _classify_tag(tag: str, attributes: str) -> TagInfo:
    values = {
        name.lower(): "".join(groups)
        for name, *groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}".split()
    # Ignore names such as "has-sidebar" or "tag-social", which describe the content rather than the layout section.
    layout_names = (
        name for name in names if not re.match(r"(category|has|no|tag|with)[-_]", name)
    )
    words = {
        word.lower()
        for name in layout_names
        for word in re.findall(r"(?<!\d)(?:[A-Z]?[a-z]+|[A-Z]+)", name)
    }
    is_hidden = (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    )
    return TagInfo(
        tag,
        _NUMERIC_SUFFIX_PATTERN.sub("", names[0]) if names else "",
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or not words.isdisjoint(_BOILERPLATE_WORDS),
        tag == "article" or values.get("role") == "article",
        is_hidden or not words.isdisjoint(_ADVERT_WORDS),
    )
