"""Match a page against its host's template and extract the article text from the content slots."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import accumulate, islice, pairwise, takewhile

from ratinglake.llm.html_pages import Block, Element, Page

# Tags that can contain a whole article. Text in any other element is assigned to its nearest container ancestor.
CONTAINER_TAGS = frozenset(
    ("", "article", "center", "div", "form", "main", "section", "td")
)

# Number of ancestor levels above the article body to search for the headline.
_HEADLINE_LEVELS = 2
# Score multiplier, applied once if a slot has article markup and again if it follows the main heading.
_HINT_FACTOR = 3
# Text next to a headline that exceeds this length is treated as the article body rather than its lead.
_MAX_LEAD_CHARS = 500


@dataclass(frozen=True)
class Template:
    """The structure shared by a host's pages. With an empty template, extraction relies on each page alone.

    ``fixed`` holds the tokens of static template text and of slots that never contain the article, such as comment
    lists and rotating notices. ``slots`` maps the tokens of containers that occur at most once per page to the mean
    length of their distinct text. ``repeated`` holds the tokens of elements that can occur more than once.
    """

    fixed: frozenset[int] = frozenset()
    slots: Mapping[int, float] = field(default_factory=dict)
    repeated: frozenset[int] = frozenset()


def extract_article_text(page: Page, template: Template) -> str:
    """Return the non-boilerplate blocks in and around the slot with the most text, joined by blank lines.

    Template slots are scored by their content across all pages, so a short or empty article still outranks long
    comments. Containers missing from the template are scored by their content on this page.
    """
    boilerplate = find_boilerplate(page, template.fixed)
    token_counts = Counter(element.token for element in page.elements)
    slot_by_element: dict[Element, Element] = {}
    scores: dict[Element, float] = {}
    for element in page.elements:
        if element in boilerplate:
            continue
        is_unique = (
            token_counts[element.token] == 1 and element.token not in template.repeated
        )
        if element.kind.tag in CONTAINER_TAGS and is_unique:
            slot_by_element[element], scores[element] = element, template.slots.get(
                element.token, 0
            )
        else:
            slot_by_element[element] = slot_by_element[element.parent]

    def is_content(block: Block) -> bool:
        return block.element not in boilerplate and block.token not in template.fixed

    content_blocks = list(filter(is_content, page.blocks))
    for block in content_blocks:
        if slot_by_element[block.element].token not in template.slots:
            scores[slot_by_element[block.element]] += prose_chars(block)

    article_elements = _find_elements_in_articles(page)
    slots_after_h1 = {
        slot_by_element[block.element]
        for prev, block in pairwise(content_blocks)
        if prev.element.kind.tag == "h1"
    }
    body = max(
        scores,
        key=lambda slot: scores[slot]
        * _HINT_FACTOR ** ((slot in article_elements) + (slot in slots_after_h1)),
    )
    container = next(
        (
            element
            for element in _iter_self_and_ancestors(body)
            if element.kind.is_article
        ),
        body,
    )
    headline_index = _find_headline_index(page, container, boilerplate, template)
    if (
        headline_index is not None
        and headline_index >= container.start
        and container not in article_elements
    ):
        container = _find_content_column(
            page.blocks[headline_index],
            container,
            [is_content(block) * prose_chars(block) for block in page.blocks],
        )
    start = (
        container.start
        if headline_index is None
        else min(headline_index, container.start)
    )

    def is_article_text(block: Block) -> bool:
        return is_content(block) and (
            prose_chars(block) > 0
            or block.element in article_elements
            and block.element.kind.tag == "p"
        )

    # When the article uses paragraphs, nearby text directly inside a container is a label, such as a date.
    label_tags = CONTAINER_TAGS - {
        block.element.kind.tag
        for block in content_blocks
        if slot_by_element[block.element] is body
    }

    def is_new_prose(block: Block) -> bool:
        is_prose = is_article_text(block) and block.element.kind.tag not in label_tags
        return (
            is_prose and template.slots.get(slot_by_element[block.element].token, 0) > 0
        )

    block_indices = set(range(start, container.stop))
    if container not in article_elements:
        for continuation in _find_article_continuations(
            page, container, headline_index, is_new_prose
        ):
            block_indices.update(range(continuation.start, continuation.stop))
    return "\n\n".join(
        page.blocks[i].text
        for i in sorted(block_indices)
        if i == headline_index or is_article_text(page.blocks[i])
    )


def prose_chars(block: Block) -> int:
    """Return the block's text length, or 0 if its link density is at least 80%."""
    return 0 if 5 * block.link_chars >= 4 * len(block.text) else len(block.text)


def find_boilerplate(
    page: Page, fixed_tokens: frozenset[int] = frozenset()
) -> set[Element]:
    """Return the elements in ``fixed_tokens`` or marked as boilerplate (menus, ads, etc.), plus their descendants.

    A marked element that contains the main heading and most of the page's text, such as a page-wide form, is
    treated as a wrapper rather than boilerplate.
    """
    cumulative_chars = [0, *accumulate(len(block.text) for block in page.blocks)]
    cumulative_headings = [
        0,
        *accumulate(block.element.kind.tag == "h1" for block in page.blocks),
    ]
    main = next(
        (
            element
            for element in page.elements
            if element.kind.tag in ("article", "main")
        ),
        None,
    )
    main_and_ancestors = set(_iter_self_and_ancestors(main))
    boilerplate = set()
    for element in page.elements:
        start, stop = element.start, element.stop
        wraps_page = (
            (element.kind.tag in CONTAINER_TAGS or element in main_and_ancestors)
            and 0
            < cumulative_headings[stop] - cumulative_headings[start]
            < stop - start
            and 2 * (cumulative_chars[stop] - cumulative_chars[start])
            > cumulative_chars[-1]
        )
        if (
            element.parent in boilerplate
            or element.token in fixed_tokens
            or (element.kind.is_furniture and not wraps_page)
        ):
            boilerplate.add(element)
    return boilerplate


def _find_content_column(
    headline: Block, container: Element, prose_lengths: list[int]
) -> Element:
    """Return the innermost unnamed div or cell around ``headline`` with enough body text, or else ``container``.

    Unnamed layout columns look like a single repeated element, so they share a slot.
    """
    cumulative_chars = [0, *accumulate(prose_lengths)]

    def count_body_chars(element: Element) -> int:
        return (
            cumulative_chars[element.stop]
            - cumulative_chars[element.start]
            - prose_chars(headline)
        )

    ancestors = takewhile(
        lambda element: element is not container,
        _iter_self_and_ancestors(headline.element),
    )
    columns = (
        element
        for element in ancestors
        if element.kind.tag in ("div", "td") and not element.kind.name
    )
    return next(
        (
            column
            for column in columns
            if count_body_chars(column)
            >= min(count_body_chars(container) / 3, _MAX_LEAD_CHARS)
            > 0
        ),
        container,
    )


def _find_article_continuations(
    page: Page,
    container: Element,
    headline_index: int | None,
    is_new_prose: Callable[[Block], bool],
) -> Iterator[Element]:
    """Yield the siblings of ``container`` or its parent that continue an article without article markup.

    Sibling sections are treated as parts of the same article. Other siblings qualify if they follow it under the
    same headline or in the same ``main`` element, and the template shows that they contain page-specific prose.
    """
    for element in islice(_iter_self_and_ancestors(container), _HEADLINE_LEVELS):
        if element.parent is None or element.kind.tag == "main":
            return
        can_continue = (
            element.parent.kind.tag == "main"
            or headline_index is not None
            and headline_index < element.start
        )
        for candidate in page.elements:
            if candidate.parent is not element.parent or candidate is element:
                continue
            if candidate.kind.tag == element.kind.tag == "section":
                if headline_index is None or candidate.stop > headline_index:
                    yield candidate
            elif can_continue and candidate.start >= element.stop:
                if any(
                    map(is_new_prose, page.blocks[candidate.start : candidate.stop])
                ):
                    yield candidate


def _find_elements_in_articles(page: Page) -> set[Element]:
    article_elements = set()
    for element in page.elements:
        if element.kind.is_article or element.parent in article_elements:
            article_elements.add(element)
    return article_elements


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _find_headline_index(
    page: Page, container: Element, boilerplate: set[Element], template: Template
) -> int | None:
    """Return the block index of the first h1 in ``container``, or the last one just before it, including headers."""

    def is_headline(index: int) -> bool:
        block = page.blocks[index]
        if block.element.kind.tag != "h1" or block.token in template.fixed:
            return False
        header = block.element.parent
        is_article_header = (
            header.kind.tag == "header"
            and header.parent not in boilerplate
            and header.parent.parent
        )
        return block.element not in boilerplate or bool(is_article_header)

    *_, search_root = islice(_iter_self_and_ancestors(container), _HEADLINE_LEVELS + 1)
    block_indices = [
        *range(container.start, container.stop),
        *reversed(range(search_root.start, container.start)),
    ]
    return next(filter(is_headline, block_indices), None)
