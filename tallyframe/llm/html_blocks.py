"""Split a web page into its leaf blocks: runs of text between block-level tags.

Tolerates what browsers tolerate: missing end tags, stray markup, unclosed comments and
attributes. Runs in time proportional to the page.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = frozenset("script style template noembed noframes noscript iframe svg math object".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# An opening tag ends these open elements, up to the given container.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_VALUE_OR_END = re.compile(r"""=\s*(?:(["'])|[^\s"'>][^\s>]*)|>""")
_ATTRIBUTE = re.compile(r"""([\w:-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_INVISIBLE = re.compile(r"""\shidden(?=[\s=/>])|\sstyle\s*=\s*["']?[^"'>]*\bdisplay\s*:\s*none""", re.I)
_NAME = re.compile(r"/?([a-zA-Z][^\s/>]*)")


@dataclass
class Element:
    """An open element, linked to the one around it; ``hidden`` if it or one around it isn't shown."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None = None
    hidden: bool = False
    # For what callers derive from an element and those around it, so that it is done once.
    derived: frozenset | None = None


@dataclass
class Block:
    text: str
    element: Element | None
    link_chars: int

    def ancestors(self) -> list[Element]:
        """The elements around the block, innermost first."""
        found, element = [], self.element
        while element:
            found.append(element)
            element = element.parent
        return found


@dataclass
class Page:
    title: str = ""
    links: list[str] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def _tag_end(html: str, at: int) -> tuple[int, bool]:
    """Index after the ``>`` that closes the tag, past any in quoted attribute values, and
    whether the tag closes itself with ``/>``. Quotes elsewhere in the tag mean nothing."""
    while found := _VALUE_OR_END.search(html, at):
        if found[0] == ">":
            return found.end(), found.start() > at and html[found.start() - 1] == "/"
        closing = html.find(found[1], found.end()) if found[1] else -1
        at = closing + 1 if closing >= 0 else found.end()
    return len(html), False


def parse_page(html: str | None) -> Page:
    """Title, link targets and leaf blocks of a page; a NULL page has none.

    Elements that are hidden by an attribute or their own style have no text. Character references are decoded and each run of white space becomes one space.
    """
    html, page = html or "", Page()
    open_elements: list[Element] = []
    open_tags: Counter[str] = Counter()
    pieces: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            page.blocks.append(Block(text, open_elements[-1] if open_elements else None, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def close(tags: set[str], within: set[str]) -> None:
        if not any(open_tags[t] for t in tags):
            return
        for i in range(len(open_elements) - 1, -1, -1):
            if open_elements[i].tag in tags:
                open_tags.subtract(e.tag for e in open_elements[i:])
                del open_elements[i:]
                return
            if open_elements[i].tag in within:
                return

    while at < len(html):
        start = html.find("<", at)
        name = _NAME.match(html, start + 1) if start >= 0 else None
        if start < 0 or (not name and html[start + 1 : start + 2] not in ("!", "?", "/")):
            end = len(html) if start < 0 else start + 1
            if not (open_elements and open_elements[-1].hidden):
                pieces.append(unescape(html[at:end]))
            at = end
            continue
        if start > at and not (open_elements and open_elements[-1].hidden):
            text = unescape(html[at:start])
            pieces.append(text)
            if any(e.tag == "a" for e in open_elements[-4:]):
                linked += len(text.strip())
        if not name:
            mark = "-->" if html.startswith("<!--", start) else ">"
            stop = html.find(mark, start + 2)
            at = stop + len(mark) if stop >= 0 else len(html)
            continue
        at, empty = _tag_end(html, start + 1)
        tag = name[1].lower()
        closing = html[start + 1] == "/"
        if empty and tag in ("svg", "math"):
            continue
        if not closing and (tag in _HIDDEN or tag in ("title", "textarea")):
            stop = re.compile(rf"</{re.escape(tag)}\b", re.I).search(html, at)
            inner = html[at : stop.start() if stop else len(html)]
            if tag == "title" and not page.title:
                page.title = " ".join(unescape(inner).split())
            at = _tag_end(html, stop.end())[0] if stop else len(html)
            continue
        if tag == "br":
            pieces.append(" ")
        if tag not in _INLINE:
            flush()
        if closing:
            close({tag}, set())
        elif tag not in _VOID:
            attributes = {}
            if html.find("=", start, at) >= 0:
                for key, *values in _ATTRIBUTE.findall(html, name.end(), at):
                    attributes.setdefault(key.lower(), unescape("".join(values)))
            if tag == "a" and attributes.get("href"):
                page.links.append(attributes["href"])
            if tag in _ENDS:
                close(*_ENDS[tag])
            elif tag not in _INLINE:
                close({"p"}, {"td", "th", "li", "div", "section", "article", "body", "button"})
            parent = open_elements[-1] if open_elements else None
            hidden = bool((parent and parent.hidden) or _INVISIBLE.search(html, name.end(), at))
            open_elements.append(Element(tag, attributes, parent, hidden))
            open_tags[tag] += 1
    flush()
    return page
