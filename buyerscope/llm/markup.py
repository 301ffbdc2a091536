"""Strip HTML markup from a page, producing one line per text block."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Every alternative can terminate at the end of the input, so malformed markup is also parsed in linear time.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")

# Void elements have no content, block elements end a line, and containers are the block elements used for layout.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table td th tr ul".split()
)
_CONTAINER_TAGS = frozenset("center div section table td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Sections subdivide a single text, so all top-level sections share this part id.
_SECTIONS = -1

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer iframe label menu nav select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
_NAME_PARTS = re.compile(
    r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*|[A-Z]?[a-z]+|[A-Z]+"
)


class Line(NamedTuple):
    """A text block and its layout features.

    ``weight`` is the length of the non-link text, or 0 if the block is mostly links. ``gap`` counts the container
    boundaries since the previous line. ``article`` is the id of the enclosing article or main element, or 0 if there is
    none. ``part`` is the equivalent id for the outermost container or table cell.
    """

    text: str
    weight: int
    gap: int
    article: int
    is_title: bool
    is_heading: bool
    part: int


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: _Element | None
    block: _Element | None = None
    dropped: bool = False
    suspect: bool = False
    is_header: bool = False
    in_link: bool = False
    chars: int = 0
    holds_title: bool = False
    holds_main: bool = False
    article: int = 0
    in_article: bool = False
    part: int = 0


def strip_markup(page: str) -> list[Line]:
    """Return a page's non-boilerplate text blocks, with character references decoded and whitespace collapsed."""
    events = list(_iter_parse_events(page))
    _mark_boilerplate(list(dict.fromkeys(element for element, _ in events)))
    lines = []
    fragments = []
    link_len = 0
    gap = 0
    block = None
    for element, text in events:
        if text is not None and not element.dropped:
            fragments.append(
                html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            link_len += len(fragments[-1].strip()) * element.in_link
            block = element.block
        elif text is None and element.name in _BLOCK_TAGS:
            if line := " ".join("".join(fragments).split()):
                is_title = block.name == "h1"
                weight = (
                    len(line)
                    if is_title and block.article
                    else (len(line) - link_len) * (link_len < 0.7 * len(line))
                )
                n_boundaries = max(gap - (block.name in _CONTAINER_TAGS), 0)
                is_heading = block.name in _HEADING_TAGS
                lines.append(
                    Line(
                        line,
                        weight,
                        n_boundaries,
                        block.article,
                        is_title,
                        is_heading,
                        block.part,
                    )
                )
                gap = -(block.name in _CONTAINER_TAGS)
            fragments, link_len = [], 0
            gap += element.name in _CONTAINER_TAGS and not element.dropped
    return lines


def _iter_parse_events(page: str) -> Iterator[tuple[_Element, str | None]]:
    """Yield ``(parent, text)`` for each text node and ``(element, None)`` whenever an element opens or closes."""
    current = root = _Element("body", None)
    root.block = root
    open_counts, position = Counter(), 0

    def close_element(name: str) -> Iterator[tuple[_Element, None]]:
        nonlocal current
        remaining = max(open_counts[name] - 1, 0)
        while open_counts[name] > remaining:
            yield current, None
            open_counts[current.name] -= 1
            current = current.parent

    yield root, None
    after_break = False
    for tag in _MARKUP.finditer(page):
        text, position = page[position : tag.start()], tag.end()
        if text:
            current.chars += len(text) * (not current.in_link)
            yield current, text
        name = (tag[3] or "").lower()
        if name == "br":
            # A single <br> is whitespace; two in a row end the block.
            yield (
                (_Element("p", current), None)
                if after_break and not text.strip()
                else (current, " ")
            )
        elif tag[2]:
            yield from close_element(name)
        elif name not in ("", "html", "head", "body"):
            if name in _BLOCK_TAGS:
                yield from close_element("p")
            if name == "a" or name == current.block.name in (
                "li",
                "dd",
                "dt",
                "td",
                "th",
            ):
                yield from close_element(name)
            element = _open_element(name, tag[4], current)
            yield element, None
            if name not in _VOID_TAGS and (
                name in _BLOCK_TAGS or name == "a" or not tag[4].endswith("/")
            ):
                current = element
                open_counts[name] += 1
        after_break = name == "br"
    current.chars += len(page) - position
    yield from ((current, page[position:]), (root, None))


def _open_element(name: str, attribute_text: str, parent: _Element) -> _Element:
    element = _Element(
        name,
        parent,
        parent.block,
        name in _BOILERPLATE_TAGS,
        name == "form",
        name == "header",
    )
    element.in_link = parent.in_link
    element.holds_title, element.holds_main = name == "h1", name == "main"
    if name in _BLOCK_TAGS:
        element.block = element
    if attribute_text:
        attrs = {
            key.lower(): "".join(values)
            for key, *values in _ATTRIBUTE.findall(attribute_text)
        }
        words = {
            word.lower()
            for key in ("class", "id", "role")
            for word in _NAME_PARTS.findall(attrs.get(key, ""))
        }
        element.in_link |= name == "a" and "href" in attrs
        element.dropped |= "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        element.suspect |= (
            not words.isdisjoint(_BOILERPLATE_KEYWORDS) and parent.block.name != "pre"
        )
        element.is_header |= "header" in words and words.isdisjoint(
            ("article", "entry", "post", "section")
        )
    return element


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Propagate boilerplate flags, article ids and part ids down the element tree.

    A form tag or boilerplate keyword is ignored on elements that wrap the page's main content.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.chars += element.chars * (not element.dropped)
        element.parent.holds_title |= element.holds_title
        element.parent.holds_main |= element.holds_main
    for element_id, element in enumerate(descendants, 1):
        parent = element.parent
        is_article = element.name == "article"
        wraps_main = element.holds_main or (
            element.holds_title and 2 * element.chars > root.chars
        )
        # Treat a nested article as a reader comment, and a header inside an article as part of its content.
        suspect = element.suspect or (is_article and parent.in_article)
        element.dropped |= (
            parent.dropped
            or (suspect and not wraps_main)
            or (element.is_header and not parent.article)
        )
        element.in_article = parent.in_article or is_article
        element.article = (
            element_id if is_article or element.name == "main" else parent.article
        )
        element.part = parent.part
        if (
            not parent.part
            and element.name in _CONTAINER_TAGS
            and element.name != "table"
        ):
            element.part = _SECTIONS if element.name == "section" else element_id
