"""Extract the text blocks of an HTML page, dropping whatever its markup identifies as boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from typing import NamedTuple

# HTML tags that end a text block, void tags, and tags implicitly closed by a sibling with the same tag.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
ITEM_TAGS = frozenset("dd dt li td th tr".split())
# Tags and ARIA roles that mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select style svg template "
    "textarea title video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# A class or id suggests boilerplate if it consists entirely of these words, ignoring any layout words.
COMMENT_WORDS = frozenset(["comment", "comments"])
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related share sidebar signup social sponsor "
    "sponsored subscribe".split()
)
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container form inline item left links list main panel posts primary "
    "reader right section site slot top unit user widget wrap wrapper".split()
)
# Fractions of a page's text above which an element counts as holding most of it, or nearly all of it.
MOST, NEARLY_ALL = 0.5, 0.9
# Raw text elements, whose content is not parsed as markup, and the pattern that ends each.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Matches a comment, a declaration, or a tag (capturing slash, name and attributes), even if truncated by end of input.
MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|[!?/][^>]*>?)""",
    re.DOTALL,
)
RELEVANT_ATTRIBUTES = ("class", "hidden", "id", "role", "style")
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A block's text, its enclosing tag and class (``place``), its container's element index, and its link density."""

    text: str
    place: str
    container: int
    link_share: float


class Page(NamedTuple):
    """A page's blocks in document order, each element's parent index, and whether the blocks are in an ``article``."""

    blocks: list[Block]
    parents: list[int]
    is_marked: bool


@dataclass(slots=True)
class _Element:
    tag: str
    place: str
    parent: int
    holder: int
    is_furniture: bool = False
    is_suspect: bool = False
    article: int = 0
    in_main: bool = False
    in_link: bool = False
    chars: int = 0


class _BlockParser:
    """Collects a page's elements and its text runs, each with its block number and enclosing element."""

    def __init__(self) -> None:
        self.elements = [_Element("", "", 0, 0)]
        self.runs = []
        self._open = [0]
        self._open_tags = Counter()
        self._block = 0
        self._has_headline = False

    def read(self, html: str) -> None:
        position = 0
        while markup := MARKUP_PATTERN.search(html, position):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            (slash, name, raw_attrs), position = markup.groups(), markup.end()
            tag = name and name.lower()
            if tag and not slash:
                self._start(tag, raw_attrs)
            if (
                slash
                or tag
                and raw_attrs.endswith(("'/", '"/', " /"))
                or raw_attrs == "/"
            ):
                self._block += tag in BLOCK_TAGS
                self._close(tag)
            elif tag in RAW_TEXT_END_PATTERNS:
                position = RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        self._text(html[position:])

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self._block += 1
            if tag != "br":
                self._close("p")
            if (
                tag in ITEM_TAGS
                and self.elements[self.elements[self._open[-1]].holder].tag == tag
            ):
                self._close(tag)
        if tag in VOID_TAGS:
            return
        attrs = {
            name: "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
            if name in RELEVANT_ATTRIBUTES
        }
        index = len(self.elements)
        parent = self.elements[self._open[-1]]
        is_main = tag == "main" or attrs.get("role") == "main"
        if is_main or tag == "h1" and parent.article and not self._has_headline:
            self._has_headline = tag == "h1"
            self._spare_wrappers()
        in_content = bool(parent.article) or parent.in_main
        boilerplate_words = (
            _find_boilerplate_words(tag, attrs, in_content)
            if attrs and not is_main
            else frozenset()
        )
        self.elements.append(
            _Element(
                tag,
                ".".join([tag, *attrs.get("class", "").split()]),
                self._open[-1],
                index if tag in BLOCK_TAGS else parent.holder,
                not is_main
                and _is_boilerplate(tag, attrs, in_content)
                or not COMMENT_WORDS.isdisjoint(boilerplate_words),
                tag == "form" or bool(boilerplate_words),
                parent.article or index * (tag == "article"),
                parent.in_main or is_main,
                parent.in_link or tag == "a",
            )
        )
        self._open.append(index)
        self._open_tags[tag] += 1

    def _text(self, text: str) -> None:
        self.runs.append((self._block, self.elements[self._open[-1]], unescape(text)))

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self.elements[self._open.pop()].tag
            self._open_tags[closed_tag] -= 1

    def _spare_wrappers(self) -> None:
        """Unflag the main content's ancestors (except ``aside``), even forms or elements with a misleading class."""
        for element in map(self.elements.__getitem__, self._open):
            element.is_furniture, element.is_suspect = element.tag == "aside", False
            if element.article or element.in_main:
                break


def read_page(html: str) -> Page:
    """Parse a page, tolerating malformed HTML. If ``main`` or ``article`` holds the main content, keep only that."""
    parser = _BlockParser()
    # Truncate numeric character references: Python rejects thousands of digits, and no code point needs even eight.
    parser.read(
        re.sub(
            r"&#0*([0-9]{1,8})[0-9]*",
            r"&#\1",
            html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"),
        )
    )
    elements = parser.elements
    _resolve_boilerplate(elements, parser.runs)

    candidates = []
    for _, runs in groupby(
        (run for run in parser.runs if not run[1].is_furniture), lambda run: run[0]
    ):
        _, run_elements, parts = zip(*runs)
        if text := " ".join("".join(parts).split()):
            link_chars = sum(
                len(part.strip())
                for element, part in zip(run_elements, parts)
                if element.in_link
            )
            block_element = elements[run_elements[0].holder]
            candidates.append(
                (
                    block_element,
                    Block(
                        text,
                        block_element.place,
                        block_element.parent,
                        link_chars / len(text),
                    ),
                )
            )
    main_candidates = [
        (element, block) for element, block in candidates if element.in_main
    ]
    article_blocks = _select_article_blocks(main_candidates or candidates)
    blocks = (
        article_blocks
        or [block for element, block in main_candidates if not element.article]
        or [block for _, block in candidates]
    )
    return Page(blocks, [element.parent for element in elements], bool(article_blocks))


def _resolve_boilerplate(
    elements: list[_Element], runs: list[tuple[int, _Element, str]]
) -> None:
    """Flag each suspect element as boilerplate, unless it holds most of the text and no content is marked elsewhere."""
    in_suspect_subtree = []
    for element in elements:
        element.is_furniture |= elements[element.parent].is_furniture
        in_suspect_subtree.append(
            element.is_suspect
            or element.parent > 0
            and in_suspect_subtree[element.parent]
        )
    if not any(in_suspect_subtree):
        return
    for _, element, text in runs:
        element.chars += (
            0 if element.is_furniture or element.in_link else len(text.strip())
        )
    has_marked_content = any(
        element.chars and (element.article or element.in_main)
        for element, is_suspect in zip(elements, in_suspect_subtree)
        if not is_suspect
    )
    for element in elements[:0:-1]:
        elements[element.parent].chars += element.chars
    for element in elements:
        is_exempt = not has_marked_content and element.chars > MOST * elements[0].chars
        element.is_furniture |= (
            elements[element.parent].is_furniture
            or element.is_suspect
            and not is_exempt
        )


def _select_article_blocks(candidates: list[tuple[_Element, Block]]) -> list[Block]:
    """Return the article blocks, excluding teasers, if the articles hold the headline or at least half of the text."""
    article_sizes = Counter()
    for element, block in candidates:
        article_sizes[element.article] += len(block.text) * (1 - block.link_share)
    headline_article = next(
        (element.article for element, _ in candidates if element.tag == "h1"), 0
    )
    if article_sizes.pop(0, 0) > article_sizes.total() and not headline_article:
        return []
    dominant = [
        article
        for article, size in article_sizes.items()
        if size > NEARLY_ALL * article_sizes.total()
    ]
    selected = (
        {headline_article, *dominant}
        if dominant or article_sizes[headline_article] > MOST * article_sizes.total()
        else article_sizes
    )
    return [
        block
        for element, block in candidates
        if element.article and element.article in selected
    ]


def _is_boilerplate(tag: str, attrs: dict[str, str], in_content: bool) -> bool:
    if tag in BOILERPLATE_TAGS or tag == "header" and not in_content:
        return True
    if not attrs or tag in ("html", "body"):
        return False
    is_hidden = "hidden" in attrs or bool(
        HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return is_hidden or attrs.get("role") in BOILERPLATE_ROLES


def _find_boilerplate_words(
    tag: str, attrs: dict[str, str], in_content: bool
) -> set[str]:
    """Return the boilerplate words from each class or id made up entirely of boilerplate and layout words."""
    if tag in ("html", "body"):
        return set()
    # Ignore a heading's id, since it is generated from the heading text.
    names = [
        *attrs.get("class", "").split(),
        "" if re.fullmatch("h[1-6]", tag) else attrs.get("id", ""),
    ]
    keywords = BOILERPLATE_WORDS if in_content else BOILERPLATE_WORDS | {"header"}
    word_sets = (set(re.findall("[a-z]+", name)) - LAYOUT_WORDS for name in names)
    return {word for words in word_sets if words <= keywords for word in words}
