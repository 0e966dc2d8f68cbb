"""Feature extraction for DOM leaf blocks, based on their ancestors, text and position on the page."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

from tillhouse.llm.html_blocks import Block, Element, Page

# Block regions inferred from markup: in an article, in the main element of a page with no article, in boilerplate,
# outside the marked content, or on a page with no content markup.
ARTICLE = "article"
MAIN = "main"
FURNITURE = "furniture"
OUTSIDE = "outside"
UNMARKED = "unmarked"

# Tags, and words in class, id and role attributes, that commonly indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_SEMANTIC_TAGS = _BOILERPLATE_TAGS | {"article", "main", "section"}
_ANCESTOR_TAGS = _SEMANTIC_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "ol",
    "pre",
    "table",
    "ul",
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "tag-social" or "has-sidebar" describe an element's topic or contents, not its role.
_QUALIFIED_NAME = re.compile(r"(?<![A-Za-z])(?:tag|category|has|no|with)[-_]\S*")


class _Context(NamedTuple):
    """The region and ancestor features propagated from an element to its children."""

    region: str
    ancestors: frozenset[str]


def extract_block_features(
    page: Page, ignore_semantics: bool = False
) -> tuple[list[str], list[list[str]]]:
    """Return the region and features of each block.

    With ``ignore_semantics``, semantic tags are treated as ``div`` and attributes such as class and id are ignored.
    Every feature is also crossed with the region, so that the model can weight text features differently
    depending on whether semantic markup is present.
    """
    text_offsets = [
        0,
        *accumulate(len(block.text) - block.link_chars for block in page.blocks),
    ]
    contexts = _build_contexts(page, text_offsets, ignore_semantics)
    regions = [contexts[block.element].region for block in page.blocks]
    if content_region := next(
        (region for region in (ARTICLE, MAIN) if region in regions), None
    ):
        regions = [
            region if region in (content_region, FURNITURE) else OUTSIDE
            for region in regions
        ]

    densest = _find_densest_element(page, regions)
    section = _find_enclosing_section(densest, page)
    features = []
    for index, (block, region) in enumerate(zip(page.blocks, regions)):
        element = block.element
        parent = element.parent or element
        side = (
            "before"
            if index < densest.first
            else "after" if index >= densest.end else "in"
        )
        tag = _get_effective_tag(element, ignore_semantics)
        position = side if section.first <= index < section.end else f"far_{side}"
        base_features = [
            f"tag={tag}",
            f"parent={_get_effective_tag(parent, ignore_semantics)}",
            f"place={position}",
            f"place={position},tag={tag}",
            f"share={4 * (text_offsets[parent.end] - text_offsets[parent.first]) // (text_offsets[-1] + 1)}",
            *contexts[element].ancestors,
            *_extract_text_features(block),
        ]
        features.append(
            [
                region,
                *base_features,
                *(f"{region}:{feature}" for feature in base_features),
            ]
        )
    return regions, features


def _extract_text_features(block: Block) -> tuple[str, ...]:
    text = block.text
    return (
        f"length={min(len(text).bit_length(), 10)}",
        f"links={-(-3 * block.link_chars // len(text))}",
        "sentence" if text[-1] in '.!?…。"”»:' else "fragment",
        "copyright" if "©" in text else "no_copyright",
    )


def _build_contexts(
    page: Page, text_offsets: list[int], ignore_semantics: bool
) -> dict[Element | None, _Context]:
    cumulative_h1_counts = [
        0,
        *accumulate(block.element.tag == "h1" for block in page.blocks),
    ]

    def is_main_content(element: Element, tag: str, region: str) -> bool:
        """Return whether the element has an ``h1`` and is in an article or main region or holds most non-link text.

        Such an element is content even if its tag or attributes suggest boilerplate.
        """
        wraps_page = (
            2 * (text_offsets[element.end] - text_offsets[element.first])
            > text_offsets[-1]
        )
        has_headline = (
            cumulative_h1_counts[element.end] > cumulative_h1_counts[element.first]
        )
        return has_headline and (
            wraps_page or not {tag, region}.isdisjoint((ARTICLE, MAIN))
        )

    contexts: dict[Element | None, _Context] = {None: _Context(UNMARKED, frozenset())}
    for element in page.elements:
        region, ancestors = contexts[element.parent]
        tag, words = _get_effective_tag(element, ignore_semantics), (
            frozenset() if ignore_semantics else _get_attribute_words(element)
        )
        if tag in _ANCESTOR_TAGS:
            ancestors |= {f"in={tag}"}
        if words & _CONTENT_WORDS:
            ancestors |= {"in=content"}
        if (
            tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS
        ) and not is_main_content(element, tag, region):
            region = FURNITURE
        elif region != FURNITURE and (tag == "article" or {"article", "body"} <= words):
            region = ARTICLE
        elif region == UNMARKED and (
            tag == "main" or (words and element.attributes.get("role") == "main")
        ):
            region = MAIN
        contexts[element] = _Context(region, ancestors)
    return contexts


def _find_densest_element(page: Page, regions: list[str]) -> Element:
    """Return the element whose direct children contain the most text, excluding links and boilerplate."""
    char_counts = Counter({page.elements[0]: 0})
    for block, region in zip(page.blocks, regions):
        if region != FURNITURE:
            char_counts[block.element.parent or block.element] += (
                len(block.text) - block.link_chars
            )
    return max(char_counts, key=char_counts.__getitem__)


def _find_enclosing_section(element: Element, page: Page) -> Element:
    """Return the outermost ancestor that does not span the whole page, or ``element`` if there is none."""
    while element.parent and element.parent.end - element.parent.first < len(
        page.blocks
    ):
        element = element.parent
    return element


def _get_effective_tag(element: Element, ignore_semantics: bool) -> str:
    return "div" if ignore_semantics and element.tag in _SEMANTIC_TAGS else element.tag


def _get_attribute_words(element: Element) -> frozenset[str]:
    if not element.attributes:
        return frozenset()
    return _tokenize_names(
        " ".join(
            element.attributes.get(attribute) or "" for attribute in _NAMING_ATTRIBUTES
        )
    )


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(
        word.lower() for word in _NAME_WORD.findall(_QUALIFIED_NAME.sub("", names))
    )
