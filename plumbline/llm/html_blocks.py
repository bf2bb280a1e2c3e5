"""Parse an HTML page into a flat list of text blocks with shallow features."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from itertools import pairwise

import pyarrow as pa

BLOCK = pa.struct(
    [
        ("text", pa.string()),
        ("words", pa.int32()),
        ("link_density", pa.float64()),
        ("region", pa.int32()),
        ("in_body", pa.bool_()),
        ("is_prose", pa.bool_()),
    ]
)

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set("audio button canvas object select svg template video".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set("blockquote dd dt li p pre".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article body center div main section td".split()
)
_OTHER_BLOCK_TAGS = set(
    "address caption details dl fieldset figcaption figure hr ol summary table th tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | _OTHER_BLOCK_TAGS
# These elements are implicitly closed by the next start tag of the same name.
_AUTO_CLOSING_TAGS = set("a dd dt li option p td th tr".split())
# Container score multiplier, applied once per cue: contains the headline, is marked as content, is an article.
_CUE_WEIGHT = 4

# Keywords that commonly identify page sections in class, id and role attributes.
_BOILERPLATE_NAME = re.compile(
    r"\b(?:ads?|advert\w*|aside|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|dialog"
    r"|foot(?:er)?|head(?:er)?|masthead|menus?|modal|nav(?:bar|igation)?|newsletter|notices?|pagination|popup|promo\w*"
    r"|related|repl(?:y|ies)|search|shar(?:e|ing)|side(?:bar)?|social|sponsor\w*|subscribe|toolbar|topbar|widgets?)\b"
)
_CONTENT_NAME = re.compile(r"\b(?:article|content|entry|main|post|story)\b")
# Names like "tag-social" or "has-sidebar" describe an element's topic or context rather than its role.
_INCIDENTAL_NAME = re.compile(r"(?<![\w-])(?:category|has|no|tag|with)-[\w-]+")
_HEADING_WORDS = {"head", "header"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Unterminated markup still matches, up to the end of the page if necessary, so scanning takes linear time.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\b[^>]*>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")


class Region(IntEnum):
    """A block's page region as inferred from markup, ordered from least to most likely to contain the article."""

    FURNITURE = 0
    OUTSIDE_CONTENT = 1
    OPEN = 2
    ARTICLE = 3


class _ContentHint(IntEnum):
    FURNITURE = 0
    NONE = 1
    CONTENT = 2
    ARTICLE = 3


def text_blocks(html: bytes) -> list[tuple]:
    """Split a page's visible text at block-level tags and return ``BLOCK`` tuples in document order.

    ``link_density`` is the fraction of a block's words inside links. ``in_body`` is true for blocks in
    the container with the most body text and for a headline directly before it. ``is_prose`` is true
    for paragraphs, headings, quotations and list items.
    """
    page = html.decode("utf-8-sig", "replace")
    extractor = _BlockExtractor()
    position = 0
    for match in _MARKUP.finditer(page):
        extractor.add_text(page[position : match.start()])
        position = match.end()
        if match["end"]:
            extractor.close(match["tag"].lower())
        elif match["tag"]:
            extractor.open(match["tag"].lower(), match["attributes"])
    extractor.add_text(page[position:])
    return extractor.blocks()


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    mark: _ContentHint = _ContentHint.NONE
    is_unseen: bool = False
    is_link: bool = False
    is_prose: bool = False
    container: "_Element | None" = None
    # Number of non-link words in the subtree, and whether any descendant is an <h1> or <main>.
    words: int = 0
    holds_lead: bool = False
    in_body: bool = False


class _BlockExtractor:
    """Tracks a page's open elements and collects the text runs between block-level tags."""

    def __init__(self) -> None:
        self._current = _Element("#document")
        self._current.container = self._current
        self._elements = [self._current]
        self._open = Counter()
        self._runs: list[tuple[str, int, int, _Element]] = []
        self._text: list[str] = []
        self._link_words = 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self._open["p"]:
            self.close("p")
        if tag in _AUTO_CLOSING_TAGS and self._current.tag == tag:
            self.close(tag)
        if tag in _BLOCK_TAGS:
            self._end_run()
        if tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._enter(
                tag,
                {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)},
            )

    def close(self, tag: str) -> None:
        while self._open[tag]:
            closed = self._current
            if closed.tag in _BLOCK_TAGS:
                self._end_run()
            self._open[closed.tag] -= 1
            self._current = closed.parent
            if closed.tag == tag:
                return
        if tag in _BLOCK_TAGS:
            self._end_run()

    def add_text(self, text: str) -> None:
        if text and not self._current.is_unseen:
            self._text.append(unescape(_LONG_REFERENCE.sub(r"&#\1", text)))
            self._link_words += len(text.split()) if self._current.is_link else 0

    def blocks(self) -> list[tuple]:
        self._end_run()
        self._settle_marks()
        body = self._find_body()
        if not body.holds_lead:
            self._attach_headline()
        return [
            (
                text,
                words,
                link_words / words,
                _resolve_region(element.mark, body.mark),
                element.in_body,
                element.is_prose,
            )
            for text, words, link_words, element in self._runs
        ]

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._current
        element = self._current = _Element(
            tag, parent, _classify_element(tag, attributes)
        )
        is_hidden = "hidden" in attributes or bool(
            _INVISIBLE_STYLE.search(attributes.get("style", ""))
        )
        element.is_unseen = parent.is_unseen or tag in _NON_TEXT_TAGS or is_hidden
        element.is_link = parent.is_link or tag == "a" and "href" in attributes
        element.is_prose = (
            tag in _PROSE_TAGS or parent.is_prose and tag not in _BLOCK_TAGS
        )
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        self._elements.append(element)
        self._open[tag] += 1

    def _end_run(self) -> None:
        if words := "".join(self._text).split():
            self._runs.append(
                (
                    " ".join(words),
                    len(words),
                    min(self._link_words, len(words)),
                    self._current,
                )
            )
        self._text, self._link_words = [], 0

    def _settle_marks(self) -> None:
        root, *elements = self._elements
        for _, words, link_words, element in self._runs:
            element.words += words - link_words
        for element in reversed(elements):
            element.parent.words += element.words
            element.parent.holds_lead |= element.holds_lead or element.tag in (
                "h1",
                "main",
            )
        for element in elements:
            # A form or a class like "left-sidebar" is just a page wrapper if it has an <h1> or <main> and most of the text.
            is_wrapper = (
                element.holds_lead
                and element.words > 0.6 * root.words
                and element.tag != "header"
            )
            if element.mark == _ContentHint.FURNITURE and is_wrapper:
                element.mark = _ContentHint.NONE
            hints = element.mark, element.parent.mark
            element.mark = (
                _ContentHint.FURNITURE
                if _ContentHint.FURNITURE in hints
                else max(hints)
            )
            # An article's header is boilerplate, except for its headline.
            if (
                element.tag == "h1"
                and (ancestor := element.container.parent)
                and ancestor.mark == _ContentHint.ARTICLE
            ):
                element.mark = _ContentHint.ARTICLE

    def _find_body(self) -> _Element:
        scores, headline_containers = Counter(), set()
        for _, words, link_words, element in self._runs:
            if element.mark == _ContentHint.FURNITURE:
                continue
            if element.tag == "h1":
                headline_containers.add(element.container)
                continue
            scores[element.container] += 2 * (words - link_words)
            if ancestor := element.container.parent:
                scores[ancestor.container] += words - link_words
        root, *elements = self._elements
        for container in scores:
            scores[container] *= _CUE_WEIGHT ** (
                (container in headline_containers) + container.mark - _ContentHint.NONE
            )
        # An <article> containing the headline is chosen as the body regardless of its length.
        articles = [
            element
            for element in elements
            if element.tag == "article" and element.holds_lead and element.mark
        ]
        body = (
            max(articles, key=lambda article: article.words)
            if articles
            else max(scores, key=scores.get, default=root)
        )
        body.in_body = True
        for element in elements:
            element.in_body |= element.parent.in_body
        return body

    def _attach_headline(self) -> None:
        for previous, element in pairwise(element for *_, element in self._runs):
            if element.in_body:
                previous.in_body |= previous.tag == "h1"
                return


def _classify_element(tag: str, attributes: dict[str, str]) -> _ContentHint:
    if tag not in _BLOCK_TAGS or tag == "body":
        return _ContentHint.NONE
    raw_names = _INCIDENTAL_NAME.sub(
        "", " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    )
    ignored = _HEADING_WORDS if tag in _HEADING_TAGS else ()
    names = " ".join(
        word
        for word in map(str.lower, _NAME_WORD.findall(raw_names))
        if word not in ignored
    )
    if tag in _BOILERPLATE_TAGS or _BOILERPLATE_NAME.search(names):
        return _ContentHint.FURNITURE
    if tag == "article":
        return _ContentHint.ARTICLE
    return (
        _ContentHint.CONTENT
        if tag == "main" or _CONTENT_NAME.search(names)
        else _ContentHint.NONE
    )


def _resolve_region(hint: _ContentHint, body_hint: _ContentHint) -> Region:
    if hint == _ContentHint.FURNITURE:
        return Region.FURNITURE
    if hint == _ContentHint.ARTICLE == body_hint:
        return Region.ARTICLE
    return Region.OPEN if hint >= body_hint else Region.OUTSIDE_CONTENT
