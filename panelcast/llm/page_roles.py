"""Classify a page's elements as article content, boilerplate or neither, based on their markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable
from functools import lru_cache

from panelcast.llm.markup import HEADING_TAGS, TextBlock, Element, Page

# Tags that never contain the article.
BOILERPLATE_TAGS = frozenset({"nav", "aside", "footer", "menu", "dialog", "search"})
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar
    masthead banner footer contentinfo copyright sidebar aside complementary widget related
    recommended share sharing social cookie cookies consent notice alert popup modal dialog
    newsletter subscribe signup login ad ads advert adverts advertisement advertising promo sponsor
    sponsored comment comments replies""".split()
)
# Boilerplate markers that layouts also use on whole-page wrappers.
LAYOUT_MARKERS = frozenset({"form", "sidebar", "widget"})
# Modifier and topic classes describe an element's features or an article's subject, not its role.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<![\w-])(?:has|no|with|without)-[\w-]*")
TOPIC_CLASS_PATTERN = re.compile(r"(?<![\w-])(?:category|tag)-[\w-]*")
MAIN_ROLE_PATTERN = re.compile(r"""(?<![\w-])role\s*=\s*["']?main\b""", re.IGNORECASE)
NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
QUOTED_VALUE_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class PageRoles:
    """A page's boilerplate (``furniture``) and ``article`` elements. Both sets may be empty.

    The article is the content of ``article`` elements, falling back to ``main``. Forms and classes
    such as ``sidebar-layout`` can also wrap whole pages, so these markers are ignored on elements
    containing ``main``, an article's headline, or all headlines and articles and most of the text.
    """

    def __init__(self, page: Page) -> None:
        self._page = page
        in_article = _with_descendants(
            page, {e for e in page.elements if e.tag == "article"}
        )
        main_roots = {
            e
            for e in page.elements
            if e.tag == "main" or MAIN_ROLE_PATTERN.search(e.attributes)
        }
        in_main = _with_descendants(page, main_roots)
        markers = {
            e: _get_boilerplate_markers(e.tag, e.attributes, e in in_article)
            for e in page.elements
        }
        flagged = {element for element in page.elements if markers[element]}
        wrappers = _with_ancestors(
            main_roots | {e for e in in_article if e.tag == "h1"}
        )
        wrappers |= _find_page_wrappers(
            page, {e for e in flagged if markers[e] <= LAYOUT_MARKERS}
        )
        boilerplate = flagged - wrappers | {
            e for e in page.elements if e.tag in BOILERPLATE_TAGS
        }
        self._in_article = in_article
        self.furniture = _with_descendants(page, boilerplate)
        text_elements = {block.element for block in page.blocks} - self.furniture
        scopes = (scope for scope in (in_article, in_main) if scope & text_elements)
        self.article = next(scopes, set()) - self.furniture

    def main_blocks(self, excluded: Container[Element] = ()) -> list[TextBlock]:
        """Return the blocks of the explicit or inferred article, skipping ``excluded`` elements.

        Link lists are treated as menus unless they are inside an ``article`` element.
        """
        blocks = [
            block
            for block in self._page.blocks
            if block.element not in self.furniture
            and block.element not in excluded
            and (block.element in self._in_article or not _is_menu_entry(block))
        ]
        scope = self.article or self._around_headline(blocks)
        return [block for block in blocks if block.element in scope]

    def _around_headline(self, blocks: list[TextBlock]) -> set[Element]:
        """Return the smallest subtree with a headline and most of the text, or else the whole page.

        A subtree is skipped if a sibling with text has the same tag and attributes, since it may
        be only the first part of the article.
        """
        elements, text_lengths = self._page.elements, Counter()
        for block in blocks:
            text_lengths[block.element] += len(block.text) * (block.element.tag != "h1")
        with_headline = _with_ancestors(
            {element for element in text_lengths if element.tag == "h1"}
        )
        text_lengths = _sum_by_subtree(self._page, text_lengths.items())
        sibling_counts = Counter(
            (e.parent, e.tag, e.attributes) for e in elements if text_lengths[e]
        )
        containers = (
            element
            for element in reversed(elements)
            if element in with_headline
            and 2 * text_lengths[element] > text_lengths[elements[0]]
            and sibling_counts[element.parent, element.tag, element.attributes] == 1
        )
        return _with_descendants(self._page, {next(containers, elements[0])})


def _is_menu_entry(block: TextBlock) -> bool:
    return (
        block.is_link
        and block.element.tag != "p"
        and block.element.tag not in HEADING_TAGS
    )


@lru_cache(maxsize=4096)
def _get_boilerplate_markers(
    tag: str, attributes: str, in_article: bool
) -> frozenset[str]:
    """Return all markers indicating that an element is boilerplate."""
    names = MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(NAMING_ATTRIBUTE_PATTERN.findall(attributes))
    )
    if tag == "article":
        names = TOPIC_CLASS_PATTERN.sub("", names)
    tokens = {token.lower() for token in NAME_TOKEN_PATTERN.findall(names)}
    markers = dict.fromkeys(
        tokens & BOILERPLATE_KEYWORDS, not (in_article and tag in HEADING_TAGS)
    ) | {
        "form": tag == "form",
        "header": not in_article and (tag == "header" or "header" in tokens),
        "hidden": _is_hidden(attributes),
    }
    return frozenset(marker for marker, applies in markers.items() if applies)


def _find_page_wrappers(page: Page, candidates: set[Element]) -> set[Element]:
    """Return candidates containing all headlines and articles (at least one) and most text."""
    if not candidates:
        return set()
    tag_counts = _sum_by_subtree(
        page, ((e, e.tag in ("h1", "article")) for e in page.elements)
    )
    text_lengths = _sum_by_subtree(
        page, ((block.element, len(block.text)) for block in page.blocks)
    )
    body = page.elements[0]
    return {
        e
        for e in candidates
        if tag_counts[e] == tag_counts[body] > 0
        and 2 * text_lengths[e] > text_lengths[body]
    }


def _sum_by_subtree(
    page: Page, values: Iterable[tuple[Element, int]]
) -> Counter[Element]:
    totals = Counter()
    for element, value in values:
        totals[element] += value
    for element in reversed(page.elements):
        totals[element.parent] += totals[element]
    return totals


def _is_hidden(attributes: str) -> bool:
    names = QUOTED_VALUE_PATTERN.sub("", attributes).lower().replace("=", " ").split()
    return "hidden" in names or HIDDEN_STYLE_PATTERN.search(attributes) is not None


def _with_descendants(page: Page, elements: set[Element]) -> set[Element]:
    result = set(elements)
    for element in page.elements:
        if element.parent in result:
            result.add(element)
    return result


def _with_ancestors(elements: set[Element]) -> set[Element]:
    result = set()
    for element in elements:
        while element and element not in result:
            result.add(element)
            element = element.parent
    return result
