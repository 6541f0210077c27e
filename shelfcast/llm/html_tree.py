"""A lenient HTML parser that builds an element tree in a single, non-recursive pass."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Void elements, which have no content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# End tag patterns for raw text elements, whose content is neither parsed nor emitted as text.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?![^\s/>])|\Z", re.I)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
# Open elements that each start tag implicitly closes. Block tags also close an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<slash>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.S | re.X,
)
# Truncates numeric references: 8 digits exceed any code point, and int() rejects thousands.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``place`` is its document-order index, ``block`` the nearest block's."""

    name: str
    attributes: str
    place: int
    parent: int
    block: int


class PageTree:
    """A parsed page: ``elements`` in document order under one body root, and their text ``runs``.

    Each run is the text between two tags, stored as (element index, block number, decoded text).
    """

    def __init__(self, page: str):
        self.elements = [Element("body", "", 0, 0, 0)]
        self.runs: list[tuple[int, int, str]] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._blocks = 0
        pos = 0
        while match := _MARKUP_PATTERN.search(page, pos):
            self._add_text(page[pos : match.start()])
            pos = match.end()
            tag = (match["name"] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            self._blocks += tag in BLOCK_TAGS
            if match["slash"]:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(page, pos).start()
            else:
                self._start(tag, match["rest"])
        self._add_text(page[pos:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if text:
            self.runs.append((self._current.place, self._blocks, text))

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._end(tag)
        elif tag in BLOCK_TAGS and tag != "br":
            tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
            while (
                enclosing_tag := self.elements[self._current.block].name
            ) in tags_to_close:
                self._end(enclosing_tag)
        idx = len(self.elements)
        block_idx = idx if tag in BLOCK_TAGS else self._current.block
        self.elements.append(
            Element(tag, attributes, idx, self._current.place, block_idx)
        )
        if tag not in _VOID_TAGS and not (
            tag in ("svg", "math") and attributes.endswith("/")
        ):
            self._current = self.elements[idx]
            self._open[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Unmatched end tags are ignored."""
        target_depth = self._open[tag] - 1
        while self._open[tag] > max(target_depth, 0):
            self._open[self._current.name] -= 1
            self._current = self.elements[self._current.parent]
