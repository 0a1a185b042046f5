"""Segmentation of HTML pages into text blocks, tolerant of malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import regex

PAGE = "page"
MAIN = "main"
ARTICLE = "article"
ARTICLE_HEADER = "article-header"
FORM = "form"
FURNITURE = "furniture"
UNSEEN = "unseen"

# HTML tags, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset("blockquote li ol p pre ul".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer header label menu nav".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())

# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
)
_ARTICLE_NAME = re.compile(
    r"article|(article|entry|post|story)[-_]*(body|content|text)"
)
_LAYOUT_NAME = re.compile(r"(category|has|is|no|tag|with)[-_]")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")

_MARKUP = regex.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    regex.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden", re.IGNORECASE)
_LONG_NUMERIC_ENTITY = re.compile(r"&#(\d{9,})")


class Block(NamedTuple):
    """A block of visible text. ``heading`` is the heading level, or 0 for other text.

    ``box`` is the id of the container element around a paragraph, list or heading, or 0 if not applicable.
    """

    text: str
    link_chars: int
    region: str
    heading: int
    box: int


class _Element(NamedTuple):
    tag: str
    region: str
    link: bool
    heading: int
    box: int
    in_paragraph: bool


def parse_blocks(page: str) -> Iterator[Block]:
    """Yield the visible text blocks in document order, with entities decoded and whitespace collapsed."""
    stack = [_Element("", PAGE, False, 0, 0, False)]
    open_tags = Counter()
    fragments: list[tuple[str, _Element]] = []

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    for element_id, (text, is_closing, tag, raw_attributes) in enumerate(
        _tokenize(page), start=1
    ):
        if text and stack[-1].region != UNSEEN:
            if fragments and fragments[-1][1].region != stack[-1].region:
                yield from _flush(fragments)
            fragments.append((text, stack[-1]))
        if tag == "br":
            fragments.extend((" ", element) for _, element in fragments[-1:])
        elif is_closing and not open_tags[tag] and tag != "p":
            continue
        elif (
            tag
            and tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and stack[-1].region != UNSEEN
        ):
            yield from _flush(fragments)
            if not is_closing:
                close_tag("p")
        if is_closing or tag in _SIBLING_CLOSED_TAGS and stack[-1].tag == tag:
            close_tag(tag)
        if (
            tag
            and not is_closing
            and tag not in _VOID_TAGS
            and not _is_self_closing(raw_attributes)
        ):
            stack.append(_open(tag, raw_attributes, element_id, stack[-1]))
            open_tags[tag] += 1
    yield from _flush(fragments)


def _tokenize(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments, scripts and similar markup have an empty tag name."""
    position = 0
    while markup := _MARKUP.search(page, position):
        closing_slash, tag, raw_attributes = markup.groups("")
        text = page[position : markup.start()]
        tag = tag.lower()
        position = markup.end()
        if (
            tag in _RAW_TEXT_TAGS
            and not closing_slash
            and not _is_self_closing(raw_attributes)
        ):
            end_tag = re.compile(
                rf"</{tag}(?:[\s/][^>]*)?(?:>|\Z)", re.IGNORECASE
            ).search(page, position)
            tag = ""
            position = end_tag.end() if end_tag else len(page)
        yield text, bool(closing_slash), tag, raw_attributes
    yield page[position:], False, "", ""


def _is_self_closing(raw_attributes: str) -> bool:
    return raw_attributes == "/" or raw_attributes.endswith((" /", '"/', "'/"))


def _open(tag: str, raw_attributes: str, element_id: int, parent: _Element) -> _Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    in_link = parent.link or tag == "a" and "href" in attributes
    is_container = tag not in _INLINE_TAGS and tag not in _PARAGRAPH_TAGS
    container_id = (0 if tag == "body" else element_id) if is_container else parent.box
    in_paragraph = tag in _PARAGRAPH_TAGS or parent.in_paragraph and not is_container
    heading = int(tag[1]) if tag in _HEADING_TAGS else parent.heading
    return _Element(
        tag,
        _classify_region(tag, attributes, parent.region),
        in_link,
        heading,
        container_id,
        in_paragraph,
    )


def _classify_region(tag: str, attributes: dict[str, str], parent_region: str) -> str:
    is_hidden = "hidden" in attributes or _INVISIBLE_STYLE.search(
        attributes.get("style", "")
    )
    if parent_region == UNSEEN or tag in _NON_TEXT_TAGS or is_hidden:
        return UNSEEN
    if (
        tag == "main" or attributes.get("role", "").lower() == "main"
    ) and parent_region != ARTICLE:
        return MAIN
    if parent_region == FURNITURE or tag in ("html", "body"):
        return parent_region
    names = _extract_element_names(attributes) if attributes else ()
    words = {
        word
        for name in names
        if not _LAYOUT_NAME.match(name)
        for word in re.findall("[a-z]+", name)
    }
    if not words.isdisjoint(_BOILERPLATE_NAMES):
        return FURNITURE
    if tag == "header" or "header" in words:
        return FURNITURE if parent_region in (PAGE, FORM) else ARTICLE_HEADER
    if tag in _BOILERPLATE_TAGS:
        return FURNITURE
    # Unlike other boilerplate, a form may wrap the whole page, including the article.
    if tag == "form":
        return FORM
    return (
        ARTICLE
        if tag == "article" or any(map(_ARTICLE_NAME.fullmatch, names))
        else parent_region
    )


def _extract_element_names(attributes: dict[str, str]) -> list[str]:
    """Return lowercased class, id, role and itemprop names. ``sideBar`` gives both ``sidebar`` and ``side-bar``."""
    raw_names = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    )
    return f"{raw_names} {_CAMEL_CASE_BOUNDARY.sub('-', raw_names)}".lower().split()


def _flush(fragments: list[tuple[str, _Element]]) -> Iterator[Block]:
    """Clear ``fragments`` and yield their text as one block, unless it is all whitespace."""
    decoded = [(_unescape_entities(text), element) for text, element in fragments]
    fragments.clear()
    if text := " ".join("".join(text for text, _ in decoded).split()):
        link_chars = sum(
            len(" ".join(text.split())) for text, element in decoded if element.link
        )
        _, first = decoded[0]
        yield Block(
            text,
            link_chars,
            first.region,
            first.heading,
            first.box if first.in_paragraph else 0,
        )


def _unescape_entities(text: str) -> str:
    """Decode HTML entities, truncating long numeric references first.

    Python refuses to parse integers with thousands of digits, and eight digits already exceed the Unicode range.
    """
    return html.unescape(
        _LONG_NUMERIC_ENTITY.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )
