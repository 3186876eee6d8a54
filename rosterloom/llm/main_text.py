"""Main text extraction from web pages using the line-block distribution algorithm.

Markup and boilerplate are stripped so that each text block becomes one line, while links and
layout container boundaries become blank lines. Line lengths are summed over a sliding window. The
main content starts where that sum rises sharply (the surge point) and ends where it drops to zero.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from html import unescape
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from rosterloom.llm.batches import Batches, map_batches, split_batches
from rosterloom.llm.frames import to_valid_utf8

# HTML elements, grouped by how they affect text structure.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
_ITEM_TAGS = frozenset("li dt dd tr td th".split())
_LAYOUT_TAGS = frozenset(
    "body main article section div center header footer nav aside form td".split()
)
_OTHER_BLOCK_TAGS = (
    "br hr ul ol dl table caption figure figcaption address details summary".split()
)
_BLOCK_TAGS = _PROSE_TAGS.union(_ITEM_TAGS, _LAYOUT_TAGS, _OTHER_BLOCK_TAGS)
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select label template svg canvas object video".split()
)
# Words in a class, id or role that indicate boilerplate, and modifier prefixes to ignore because
# they only describe the page.
_BOILERPLATE_WORD_PATTERN = re.compile(
    "ads?|advert.*|sponsor.*|promos?|banner|cookies?|consent|notices?|popup|modal|newsletter"
    "|subscribe|sidebar|widgets?|complementary|related|share|social|comments?|replies|menu|nav"
    "|navbar|navigation|breadcrumbs?|pagination|masthead|footer|contentinfo"
)
_MODIFIER_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>"
    r".*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")
_LANDMARK_RANKS = {"main": 1, "article": 2}
_LINK_SHARE, _STORY_SHARE = 0.6, 0.3
_BLANK_LINES_BETWEEN_CONTAINERS = 3


class Line(NamedTuple):
    """A block's text, effective length, and enclosing landmark and layout container."""

    text: str = ""
    weight: int = 0
    block: str = ""
    landmark: int = 0
    box: int = 0


class _Element(NamedTuple):
    """An open HTML element and the state inherited by the text inside it."""

    name: str = ""
    first_line: int = 0
    block: str = ""
    hidden: bool = False
    linked: bool = False
    landmark: int = 0
    box: int = 0


def _is_boilerplate(name: str, attributes: str, landmark: int) -> bool:
    # Inside an article, a header contains the headline and a nested article is a comment.
    is_nested_article = name == "article" and landmark == _LANDMARK_RANKS[name]
    if (
        name in _BOILERPLATE_TAGS
        or (name == "header" and not landmark)
        or is_nested_article
    ):
        return True
    if name in ("html", "body"):
        return False
    for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if key == "hidden" or (
            key == "style" and "display:none" in value.replace(" ", "")
        ):
            return True
        if key in ("class", "id", "role"):
            names = value.strip("\"'").split()
            relevant_names = " ".join(
                part for part in names if not part.startswith(_MODIFIER_CLASS_PREFIXES)
            )
            words = re.findall("[a-z]+", relevant_names)
            if any(map(_BOILERPLATE_WORD_PATTERN.fullmatch, words)) or (
                "header" in words and not landmark
            ):
                return True
    return False


class _LineExtractor:
    """Parse a page into ``lines`` and ``stories`` (line ranges of containers with a headline)."""

    def __init__(self, html: str):
        self.lines: list[Line] = []
        self.stories: list[tuple[int, int]] = []
        self._open = [_Element()]
        self._open_names = Counter()
        self._parts = []
        self._link_chars = 0
        self._headline = -1
        position = 0
        for tag in _MARKUP_PATTERN.finditer(html):
            self._text(html[position : tag.start()])
            position = tag.end()
            _, closing, name, attributes = tag.groups()
            if closing:
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes, place=position)
        self._text(html[position:])
        self._end_line()
        while len(self._open) > 1:
            self._end(self._open[-1].name)

    def _text(self, raw: str) -> None:
        if raw and not self._open[-1].hidden:
            self._parts.append(unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", raw)))
            self._link_chars += len(self._parts[-1].strip()) * self._open[-1].linked

    def _start(self, name: str, attributes: str, place: int) -> None:
        if name in _BLOCK_TAGS:
            block = self._open[-1].block
            if (block == "p" and name != "br") or (
                block == name and name in _ITEM_TAGS
            ):
                self._end(block)
            self._end_line()
        if (
            name in _VOID_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            return
        parent = self._open[-1]
        hidden = parent.hidden or _is_boilerplate(name, attributes, parent.landmark)
        # An <article> is a single container, and a <section> without attributes only subdivides
        # the surrounding text.
        in_article = parent.landmark == _LANDMARK_RANKS["article"]
        is_container = (
            name in _LAYOUT_TAGS
            and not in_article
            and (attributes or name != "section")
        )
        element = _Element(
            name,
            first_line=len(self.lines),
            block=name if name in _BLOCK_TAGS else parent.block,
            hidden=hidden and name != "main",
            linked=parent.linked or name == "a",
            landmark=max(parent.landmark, _LANDMARK_RANKS.get(name, 0)),
            box=place if is_container else parent.box,
        )
        self._open.append(element)
        self._open_names[name] += 1

    def _end(self, name: str) -> None:
        if not self._open_names[name]:
            return
        if name in _BLOCK_TAGS:
            self._end_line()
        closed = _Element()
        while closed.name != name:
            closed = self._open.pop()
            self._open_names[closed.name] -= 1
            if closed.name in _LAYOUT_TAGS:
                self._end_box(closed)

    def _end_box(self, container: _Element) -> None:
        if container.first_line <= self._headline:
            self.stories.append((container.first_line, len(self.lines)))
        # Treat a container with only one line of unwrapped text as a paragraph of its parent.
        if (
            container.first_line == len(self.lines) - 1
            and self.lines[-1].block == container.name
        ):
            self.lines[-1] = self.lines[-1]._replace(box=self._open[-1].box)

    def _end_line(self) -> None:
        """Flush the current block. Link-heavy blocks get zero weight, except prose in a landmark."""
        element = self._open[-1]
        text = " ".join("".join(self._parts).split())
        is_prose = element.block in _PROSE_TAGS
        is_link_heavy = self._link_chars > _LINK_SHARE * len(text)
        self._parts, self._link_chars = [], 0
        if not text:
            return
        if element.block == "h1":
            self._headline = len(self.lines)
        weight = (
            0 if is_link_heavy and not (is_prose and element.landmark) else len(text)
        )
        output_text = text if weight or is_prose else ""
        self.lines.append(
            Line(output_text, weight, element.block, element.landmark, element.box)
        )


def _select_headline_container(page: _LineExtractor, landmark: int) -> list[Line]:
    """Return the lines of the innermost container with a headline and enough text, or all lines."""
    body_weights = (
        line.weight * (line.block != "h1" and line.landmark == landmark)
        for line in page.lines
    )
    prefix_sums = list(accumulate(body_weights, initial=0))
    for start, end in page.stories:
        if prefix_sums[end] - prefix_sums[start] >= _STORY_SHARE * prefix_sums[-1]:
            return page.lines[start:end]
    return page.lines


def strip_markup(html: str) -> list[Line]:
    """Return a page's candidate content lines, with blank lines at container boundaries."""
    page = _LineExtractor(html)
    top_landmark = max((line.landmark for line in page.lines if line.weight), default=0)
    has_article = top_landmark == _LANDMARK_RANKS["article"]
    lines = (
        page.lines if has_article else _select_headline_container(page, top_landmark)
    )
    # Don't create gaps for links in an <article>, or for a container within another's prose.
    lines = [
        line
        for line in lines
        if line.landmark == top_landmark and (line.weight or not has_article)
    ]
    last_prose_index = {
        line.box: i for i, line in enumerate(lines) if line.block in _PROSE_TAGS
    }
    spaced_lines, contiguous_until = [], 0
    for i, line in enumerate(lines):
        if i > contiguous_until and line.box != lines[i - 1].box:
            spaced_lines += [Line()] * _BLANK_LINES_BETWEEN_CONTAINERS
        if line.block in _PROSE_TAGS:
            contiguous_until = max(
                contiguous_until, last_prose_index[line.box], i + (line.block == "h1")
            )
        spaced_lines.append(line)
    return spaced_lines


def find_content_range(lengths: Sequence[int], window: int, surge: float) -> slice:
    """Return the slice of lines from the first qualifying text region through the last.

    Lengths are summed over a sliding window of ``window`` lines. A region starts where the sum
    rises from zero and ends where it returns to zero. It qualifies if its text length is at least
    ``surge`` times that of the largest region.
    """
    prefix_sums = list(accumulate([*[0] * window, *lengths, *[0] * window], initial=0))
    # Window ``i`` covers lines ``[i - window, i)``; the first and last windows are empty.
    window_sums = [
        after - before for before, after in zip(prefix_sums, prefix_sums[window:])
    ]
    empty_windows = (i for i, size in enumerate(window_sums) if not size)
    region_sizes = {
        (start, end): prefix_sums[end] - prefix_sums[start]
        for start, end in pairwise(empty_windows)
    }
    min_size = max(max(region_sizes.values()) * surge, 1)
    regions = [bounds for bounds, size in region_sizes.items() if size >= min_size]
    return slice(regions[0][0], regions[-1][1] - window) if regions else slice(0)


def extract_page_text(html: str, window: int = 3, surge: float = 0.5) -> str:
    """Extract the main text of a single page, one block per line."""
    lines = strip_markup(html)
    content_lines = lines[
        find_content_range([line.weight for line in lines], window, surge)
    ]
    return "\n".join(line.text for line in content_lines if line.text)


def _extract_text_batches(
    window: int, surge: float, batches: Batches
) -> Iterator[list]:
    for batch in split_batches(batches, "html"):
        texts = [
            extract_page_text(html, window, surge) for html in batch["html"].to_pylist()
        ]
        yield [batch["page_id"], batch["url"], texts]


def extract_main_text(
    pages: DataFrame, window: int = 3, surge: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_chars`` per row, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. The ``surge`` threshold is relative to the page, so short articles are also found.
    Null ``html`` and boilerplate-only pages produce empty text. Truncated pages produce whatever
    text is present. IDs and URLs are passed through, even if null or duplicated.
    """
    rows = pages.select("page_id", "url", to_valid_utf8("html"))
    schema = "page_id bigint, url string, text string"
    texts = map_batches(rows, partial(_extract_text_batches, window, surge), schema)
    return texts.withColumn("n_chars", length("text").cast("bigint"))
