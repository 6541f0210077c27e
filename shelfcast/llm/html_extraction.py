"""Main content extraction from web pages using composite text density (Sun et al., 2011).

Body text has many characters per tag and few links. Each element is scored by this density, and
the element with the highest sum of child densities is the main container. The minimum density on
the path from it to the body is the threshold for including additional containers. Ads and user
comments are also dense, so elements that the markup identifies as boilerplate are removed first.
"""

import math
import re
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column

from shelfcast.llm.execution import apply_text_udf
from shelfcast.llm.html_tree import BLOCK_TAGS, Element, PageTree

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header menu nav object select svg template
    video""".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer gdpr header masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    share sidebar social sponsor sponsored subscribe widget""".split()
)
_NAMING_ATTR_PATTERN = re.compile(
    r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S*)""", re.I
)
# Modifier classes such as "has-sidebar" describe an element's context, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|category|tag)[-_][\w-]*", re.I)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_QUOTED_VALUE_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# Without this floor, density would not depend on text length on pages that have no links.
_MIN_LINK_RATIO = 0.1
# An additional container needs at least this fraction of the main container's density sum.
_MIN_CONTENT_FRACTION = 0.5


def extract_main_text(page: Column | str = "html") -> Column:
    """Extract the main text of a full HTML page, one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages yield an empty string. Malformed markup is parsed on a best-effort basis,
    with no limit on length or nesting depth. Each row is processed independently.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(map(extract_page_text, pages.to_pylist()), pa.string())

    return apply_text_udf(extract_batch, "string", page)


def extract_page_text(page: str) -> str:
    """Extract the main text of a single page. See ``extract_main_text``."""
    tree = PageTree(page.removeprefix("\ufeff"))
    is_content = _DensityStats(tree).content()
    runs = [(block, text) for idx, block, text in tree.runs if is_content[idx]]
    blocks = (
        "".join(text for _, text in group)
        for _, group in groupby(runs, lambda run: run[0])
    )
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, weighted to penalize links. Zero denominators are treated as 1."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    link_penalty = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    )
    return (
        chars
        / tags
        * math.log(inverse_link_ratio)
        / math.log(math.log(link_penalty + math.e))
    )


class _DensityStats:
    """Per-element counts, densities and density sums, indexed by ``Element.place``."""

    def __init__(self, tree: PageTree):
        self.elements = elements = tree.elements
        own_chars = [0] * len(elements)
        for idx, _, text in tree.runs:
            own_chars[idx] += len(text.strip())
        in_link = self._inherited([element.name == "a" for element in elements])
        link_ratio = sum(n for n, linked in zip(own_chars, in_link) if linked) / max(
            sum(own_chars), 1
        )
        link_ratio = max(link_ratio, _MIN_LINK_RATIO)

        self.shown = [
            not boilerplate
            for boilerplate in self._inherited(self._furniture(own_chars))
        ]
        own_chars = [n * shown for n, shown in zip(own_chars, self.shown)]
        own_link_chars = [n * linked for n, linked in zip(own_chars, in_link)]
        is_link = [
            shown and element.name == "a"
            for element, shown in zip(elements, self.shown)
        ]
        self.chars, self.link_chars = self._summed(own_chars), self._summed(
            own_link_chars
        )
        tags, link_tags = (
            [total - own_count for total, own_count in zip(self._summed(flags), flags)]
            for flags in (self.shown, is_link)
        )
        element_counts = zip(self.chars, tags, self.link_chars, link_tags)
        self.density = [
            composite_density(*counts, link_ratio) for counts in element_counts
        ]
        # An element's direct text counts as one additional child.
        self.sums = [
            composite_density(n, 1, n_link, 0, link_ratio)
            for n, n_link in zip(own_chars, own_link_chars)
        ]
        for element in elements[1:]:
            self.sums[element.parent] += self.density[element.place]

    def content(self) -> list[bool]:
        """Return whether each element's direct text is part of the main content."""
        best_containers = self._best_containers()
        path = [best_containers[0]]
        while path[-1]:
            path.append(self.elements[path[-1]].parent)
        threshold = min(self.density[idx] for idx in path)
        articles = [idx for idx in path if self.elements[idx].name == "article"]
        content_roots = (
            {articles[0]} if articles else self._parts(best_containers, path, threshold)
        )
        is_link_list = [
            element.name in BLOCK_TAGS
            and density < threshold
            and 2 * link_chars > chars
            for element, density, link_chars, chars in zip(
                self.elements, self.density, self.link_chars, self.chars
            )
        ]
        in_content = self._inherited(
            [element.place in content_roots for element in self.elements]
        )
        flags = zip(in_content, self.shown, self._inherited(is_link_list))
        return [
            selected and shown and not in_link_list
            for selected, shown, in_link_list in flags
        ]

    def _parts(
        self, best_containers: list[int | None], path: list[int], threshold: float
    ) -> set[int]:
        """Select the main container, its headline and the best container of each dense subtree."""
        main, ancestors = path[0], set(path[1:])
        is_sparse = self._inherited([density < threshold for density in self.density])
        candidates = {
            idx
            for idx, sparse in zip(best_containers, is_sparse)
            if idx is not None and not sparse
        }
        selected = {
            idx
            for idx in candidates
            if self.sums[idx] >= _MIN_CONTENT_FRACTION * self.sums[main]
        }
        preceding = (
            elem for elem in reversed(self.elements[:main]) if elem.parent in ancestors
        )
        headlines = (elem.place for elem in preceding if elem.name == "h1")
        return selected | {main, next(headlines, main)}

    def _best_containers(self) -> list[int | None]:
        """For each subtree, find the parent of block elements with the highest density sum."""
        block_parents = {
            elem.parent for elem in self.elements if elem.name in BLOCK_TAGS
        }
        best = [
            (
                elem.place
                if elem.place in block_parents and self.elements[elem.block].name != "p"
                else None
            )
            for elem in self.elements
        ]
        for element in reversed(self.elements):
            child_best = best[element.place]
            parent_best = best[element.parent]
            if child_best is not None and (
                parent_best is None or self.sums[child_best] > self.sums[parent_best]
            ):
                best[element.parent] = child_best
        return best

    def _furniture(self, own_chars: list[int]) -> list[bool]:
        """Flag elements marked as boilerplate, except those that wrap the main content."""
        tag_names = [element.name for element in self.elements]
        chars = self._summed(own_chars)
        main_counts = self._summed([name == "main" for name in tag_names])
        h1_counts = self._summed([name == "h1" for name in tag_names])
        in_article = self._inherited([name == "article" for name in tag_names])
        is_boilerplate = []
        for idx, markers in enumerate(map(_find_boilerplate_markers, self.elements)):
            if in_article[idx] and h1_counts[idx]:
                markers -= {"header"}
            may_be_wrapper = markers == {"form"} or (
                h1_counts[idx] and "header" not in markers
            )
            is_wrapper = main_counts[idx] or (
                may_be_wrapper and 2 * chars[idx] > chars[0]
            )
            is_boilerplate.append(bool(markers) and not is_wrapper)
        return is_boilerplate

    def _summed(self, values: list[int]) -> list[int]:
        """Sum ``values`` over each element's subtree."""
        totals = list(values)
        for element in self.elements[:0:-1]:
            totals[element.parent] += totals[element.place]
        return totals

    def _inherited(self, flags: list[bool]) -> list[bool]:
        """Propagate each element's flag to all of its descendants."""
        flags = list(flags)
        for element in self.elements:
            flags[element.place] |= flags[element.parent]
        return flags


def _find_boilerplate_markers(element: Element) -> set[str]:
    markers = {element.name} & _BOILERPLATE_TAGS
    if attributes := element.attributes:
        tokens = _NAME_TOKEN_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub(
                "", " ".join(_NAMING_ATTR_PATTERN.findall(attributes))
            )
        )
        markers |= _BOILERPLATE_KEYWORDS.intersection(
            token.lower().rstrip("0123456789") for token in tokens
        )
        unquoted_tokens = (
            _QUOTED_VALUE_PATTERN.sub(" ", attributes).lower().replace("=", " ").split()
        )
        if "hidden" in unquoted_tokens or _HIDDEN_STYLE_PATTERN.search(attributes):
            markers.add("hidden")
    return markers
