"""Parses an HTML page into text blocks annotated with their position in the page structure."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Void elements have no end tag, containers group paragraphs, and block elements break text flow.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
CONTAINER_TAGS = frozenset("article body div form html main section td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote br caption center dd details dialog dl dt fieldset figcaption figure "
    "footer h1 h2 h3 h4 h5 h6 header hr li menu nav ol p pre summary table th tr ul".split()
)
HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Elements whose content is never article text.
NON_ARTICLE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select "
    "style svg template textarea title video".split()
)

# Class, id or role keywords that mark boilerplate, even if it differs on every page of a site.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies discussion footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
ARTICLE_NAMES = frozenset("article entry post story".split())

# Words that only describe the position or layout of boilerplate. A name containing any other word,
# such as "social-policy" or "has-sidebar", does not mark boilerplate.
QUALIFIER_NAMES = ARTICLE_NAMES | frozenset(
    "area articles bar block body bottom box btn button buttons col column container desktop form "
    "global header icons inner item items left link links list main mobile outer page panel posts "
    "primary reader right secondary section side site slot sticky stories text thread top unit "
    "user wrap wrapper zone".split()
)

# Keywords for boilerplate that contains its own articles, and keywords that are never a topic.
SECONDARY_CONTENT_NAMES = frozenset(
    "comment comments discussion promo related replies sponsored".split()
)
NON_TOPIC_NAMES = frozenset(
    "ad ads advert adverts comment comments replies sidebar".split()
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME_PATTERN = re.compile(r"(?<![a-z\d])[a-z]*\d+[a-z][a-z\d]*")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

BLOCK_FIELDS = (
    *("link_chars", "heading", "in_article", "container", "family"),
    *("first", "end", "part_first", "part_end"),
)


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element. It contains the blocks in the index range ``[first, end)``."""

    tag: str
    parent: "_Element | None" = None
    classes: str | None = None
    first: int = 0
    end: int = 0
    is_hidden: bool = False
    is_extra: bool = False
    is_header: bool = False
    has_headline: bool = False
    has_main_part: bool = False
    may_wrap: bool = True
    article: "_Element | None" = None
    container: "_Element | None" = None
    section: "_Element | None" = None


def read_blocks(html: str) -> tuple[list[str], list[tuple[int, ...]]]:
    """Parse a page and return the text and ``BLOCK_FIELDS`` values of each block.

    ``heading`` is the heading level, or 0 for other blocks. ``container`` is the id of the element
    that groups the block with its neighbours, and similar sibling containers share a ``family``.
    ``first`` and ``end`` are the block range of that element, or of the enclosing article;
    ``part_first`` and ``part_end`` widen it to the enclosing main element or section with a
    headline. ``link_chars`` excludes an article's citations: external links and links that its text
    introduces. Content that the markup identifies as non-article text is dropped.
    """
    parser = _BlockParser()
    # HTMLParser rejects unknown marked sections and overlong charrefs, which browsers tolerate.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.replace("<![", "<! [")))
    parser.close()
    return parser.texts_and_fields()


def _extract_boilerplate_words(names: str | None) -> set[str]:
    """Return the words of the names that consist only of boilerplate keywords and qualifiers."""
    keywords = set()
    for name in (names or "").split():
        words = {
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(
                _GENERATED_NAME_PATTERN.sub("", name)
            )
        }
        if words - QUALIFIER_NAMES <= BOILERPLATE_NAMES:
            keywords |= words
    return keywords


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = _Element("html")
        self._elements = [root]
        self._open = [root]
        self._holders = [root]
        self._n_open = Counter()
        self._blocks: list[tuple[str, int, _Element]] = []
        self._pieces: list[str] = []
        self._link_chars = 0
        self._is_citing = self._leads_away = self._has_seen_article = False

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].is_hidden:
            self._end_block()
        if tag in VOID_TAGS:
            return
        if tag in BLOCK_TAGS and self._open[-1].tag not in NON_ARTICLE_TAGS:
            while self._holders[-1].tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self._close_last()
        parent = self._holders[-1]
        element = _Element(tag, parent, first=len(self._blocks), article=parent.article)
        element.is_hidden = self._open[-1].is_hidden or tag in NON_ARTICLE_TAGS
        keywords = (
            self._read_attributes(element, dict(attributes)) if attributes else ()
        )
        element.is_header = tag == "header" or "header" in keywords
        if element.is_header:
            is_content_header = (
                parent.article
                or self._n_open["main"]
                or ARTICLE_NAMES.intersection(keywords)
            )
            element.is_extra |= not is_content_header
        element.is_extra |= tag == "form"
        self._open.append(element)
        self._n_open[tag] += 1
        if tag in BLOCK_TAGS:
            element.article = element if tag == "article" else parent.article
            self._elements.append(element)
            self._holders.append(element)
        else:
            element.is_hidden |= element.is_extra

    def handle_endtag(self, tag: str) -> None:
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            self._close_last()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._pieces.append(data)
            if self._n_open["a"]:
                is_citation = self._in_text() and (self._is_citing or self._leads_away)
                self._link_chars += 0 if is_citation else len(data.strip())

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._close_last()
        self._end_block()
        self._elements[0].end = len(self._blocks)

    def texts_and_fields(self) -> tuple[list[str], list[tuple[int, ...]]]:
        """Return the text and fields of each block. Must be called after ``close``."""
        element_ids, families = {}, {}
        for element_id, element in enumerate(self._elements):
            groups_blocks = (
                element.tag in CONTAINER_TAGS and element.end - element.first > 1
            )
            is_container = (
                groups_blocks or element.tag == "article" or not element.parent
            )
            element.container = element if is_container else element.parent.container
            is_headline_section = (
                element.has_headline
                and groups_blocks
                and element.tag not in ("html", "body")
            )
            parent_section = element.parent and element.parent.section
            element.section = (
                element
                if is_headline_section or element.tag == "main"
                else parent_section
            )
            scope = element.parent, element.article
            signature = element.tag, element.classes, element.has_headline
            element_ids[element] = element_id, families.setdefault(
                (scope, signature), element_id
            )

        def build_fields(link_chars: int, block_element: _Element) -> tuple[int, ...]:
            enclosing = block_element.article or block_element.container
            section = block_element.article or block_element.section or enclosing
            block_type = HEADING_LEVELS.get(block_element.tag, 0), bool(
                block_element.article
            )
            ranges = enclosing.first, enclosing.end, section.first, section.end
            return (
                link_chars,
                *block_type,
                *element_ids[block_element.container],
                *ranges,
            )

        return [text for text, *_ in self._blocks], [
            build_fields(*rest) for _, *rest in self._blocks
        ]

    def _in_text(self) -> bool:
        return bool(self._n_open["article"] or self._n_open["main"])

    def _read_attributes(
        self, element: _Element, attributes: dict[str, str | None]
    ) -> set[str]:
        """Set the element's flags from its attributes and return its class, role and id keywords."""
        keywords = _extract_boilerplate_words(
            attributes.get("class")
        ) | _extract_boilerplate_words(attributes.get("role"))
        # The id of a heading or content section is an anchor named after its topic.
        if element.tag not in HEADING_LEVELS:
            id_keywords = _extract_boilerplate_words(attributes.get("id"))
            keywords |= (
                id_keywords & NON_TOPIC_NAMES
                if element.tag == "section" and self._in_text()
                else id_keywords
            )
        if element.tag == "a":
            self._leads_away = "//" in (attributes.get("href") or "")
        element.classes = attributes.get("class")
        element.may_wrap = keywords.isdisjoint(SECONDARY_CONTENT_NAMES)
        element.is_extra = not BOILERPLATE_NAMES.isdisjoint(keywords)
        element.is_extra &= element.tag not in ("html", "body", "main")
        element.is_hidden |= (
            "hidden" in attributes or attributes.get("aria-hidden") == "true"
        )
        element.is_hidden |= bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        return keywords

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block_element = self._holders[-1]
            self._blocks.append((text, min(self._link_chars, len(text)), block_element))
            if block_element.tag != "li":
                self._is_citing = (
                    text.endswith(":") or HEADING_LEVELS.get(block_element.tag, 0) > 1
                )
        self._pieces, self._link_chars = [], 0

    def _close_last(self) -> None:
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        if element.tag not in BLOCK_TAGS:
            return
        if not element.is_hidden:
            self._end_block()
        self._holders.pop()
        is_first_article = not (self._has_seen_article or self._n_open["article"])
        element.has_main_part |= element.tag == "main" or (
            element.tag == "article" and is_first_article
        )
        if element.is_extra and not self._belongs_to_article(element):
            del self._blocks[element.first :]
        element.end = len(self._blocks)
        if element.end > element.first:
            element.parent.has_headline |= element.has_headline or element.tag == "h1"
            element.parent.has_main_part |= element.has_main_part
        if element.has_main_part:
            self._has_seen_article = element.end > element.first

    def _belongs_to_article(self, element: _Element) -> bool:
        """Return whether apparent boilerplate actually wraps the article or is just its headline."""
        if not (element.has_headline or element.has_main_part and element.may_wrap):
            return False
        if len(self._blocks) == element.first:
            return False
        _, link_chars, block_elements = zip(*self._blocks[element.first :])
        if element.is_header:
            return link_chars == (0,) and element.parent.tag not in ("html", "body")
        return any(block_element.tag == "p" for block_element in block_elements)
