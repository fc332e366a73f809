"""Split a web page into the leaf blocks of its DOM.

Like a browser, the parser tolerates unclosed, doubly closed and truncated tags. It runs in time
linear in the page size, regardless of nesting depth.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby
    s samp small span strike strong sub sup time tt u var""".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor treated as visible text.
RAW_TEXT_TAGS = set("script style title textarea noscript iframe".split())
# Elements that are implicitly closed by the next start tag in the same group.
SIBLING_TAG_GROUPS = {
    "li": "li",
    "dt": "dd",
    "dd": "dd",
    "td": "td",
    "th": "td",
    "option": "option",
}

# Tags that indicate boilerplate. ``hidden`` is a pseudo-tag for any element that is not displayed.
BOILERPLATE_TAGS = set(
    "aside button dialog footer form hidden label menu nav select svg template".split()
)
# Tags that provide context for all of their descendants.
STRUCTURAL_TAGS = BOILERPLATE_TAGS | set(
    "article blockquote figure header li main section table".split()
)
# Maximum name tokens per element (from its id, role and classes), and the token for having an id.
NAME_WORDS, HAS_ID = 16, "#"

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Element:
    """A DOM node with counts of the link (``linked``) and non-link (``plain``) characters under it.

    Elements are numbered in document order, and ``last`` is the highest number in the subtree.
    ``marks`` maps each structural tag to the nearest ancestor-or-self element with that tag.
    """

    def __init__(
        self,
        number: int,
        parent: "Element | None",
        tag: str,
        names: list[str],
        hidden: bool,
    ):
        self.parent = parent
        self.tag = tag
        self.names = names
        self.number = self.last = number
        self.plain = self.linked = 0
        self.depth = parent.depth + 1 if parent else 0
        self.named_above = parent and parent.nearest_named()
        self.marks = parent.marks if parent else {}
        if hidden or tag in STRUCTURAL_TAGS:
            self.marks = self.marks | {"hidden" if hidden else tag: self}

    def nearest_named(self) -> "Element | None":
        """Return this element if it has name tokens, otherwise its nearest named ancestor."""
        return self if self.names else self.named_above

    def holds(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return self.number <= other.number <= self.last

    def lineage(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    """A run of text uninterrupted by block-level tags, with its count of link characters."""

    text: str
    linked: int
    element: Element


class Page:
    """A parsed page with its ``title``, and its ``elements`` and ``blocks`` in document order."""

    def __init__(self, html: str):
        self.elements = [Element(0, None, "root", [], False)]
        self.blocks: list[Block] = []
        self.title = ""
        self._open = self.elements[:]
        self._n_open = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        # The currently open named inline element, and those containing the current block's text.
        self._span, self._spans = None, set()
        pos = 0
        while tag_match := _MARKUP.search(html, pos):
            if tag_match.start() > pos:
                self._add_text(html[pos : tag_match.start()])
            pos = tag_match.end()
            tag = (tag_match[2] or "").lower()
            if tag_match[1]:
                self._close(tag)
            elif tag in RAW_TEXT_TAGS:
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
                if tag == "title" and end_match and not self.title:
                    self.title = " ".join(
                        unescape(html[pos : end_match.start()]).split()
                    )
                pos = end_match.end() if end_match else len(html)
            elif tag:
                self._start(tag, tag_match[3])
        self._add_text(html[pos:])
        self._end_block()
        for element in reversed(self.elements[1:]):
            element.parent.plain += element.plain
            element.parent.linked += element.linked
            element.parent.last = max(element.parent.last, element.last)

    def _add_text(self, raw_text: str) -> None:
        self._pieces.append(text := unescape(raw_text))
        if n_chars := len(text.strip()):
            self._linked += n_chars * self._in_link
            self._spans.add(self._span)

    def _end_block(self) -> None:
        if self._spans:
            text = " ".join("".join(self._pieces).split())
            element = self._open[-1]
            # Except in headings, a named inline element wrapping the whole block becomes its element.
            span = self._spans.pop()
            if span and not self._spans and element.tag not in HEADING_TAGS:
                element = self._add_element(span[0], list(span[1:]), False)
            link_chars = min(self._linked, len(text))
            element.plain += len(text) - link_chars
            element.linked += link_chars
            self.blocks.append(Block(text, link_chars, element))
        self._pieces, self._linked, self._span, self._spans = [], 0, None, set()

    def _add_element(self, tag: str, names: list[str], hidden: bool) -> Element:
        self.elements.append(
            Element(len(self.elements), self._open[-1], tag, names, hidden)
        )
        return self.elements[-1]

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag not in VOID_TAGS and not attributes.endswith("/"):
            names, hidden = _parse_attributes(attributes)
            if tag in INLINE_TAGS and not hidden:
                if names and not self._span:
                    self._span = tag, *names
                return
            self._end_block()
            open_tag = self._open[-1].tag
            if (open_tag == "p" and tag not in INLINE_TAGS) or SIBLING_TAG_GROUPS.get(
                tag, ""
            ) == SIBLING_TAG_GROUPS.get(open_tag):
                self._close(open_tag)
            self._open.append(self._add_element(tag, names, hidden))
            self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._span and self._span[0] == tag:
            self._span = None
        elif self._n_open[tag]:
            self._end_block()
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self._open.pop().tag
                self._n_open[closed_tag] -= 1
        elif tag == "p":
            self._end_block()


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's lowercase name tokens (splitting camel case) and whether it is hidden."""
    if not attributes:
        return [], False
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    name_text = " ".join(
        values.get(name, "") for name in ("id", "role", "itemprop", "class")
    )
    hidden = "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    tokens = [HAS_ID] * ("id" in values) + [
        token.lower() for token in _NAME_WORD.findall(name_text)
    ]
    return list(dict.fromkeys(tokens))[:NAME_WORDS], hidden
