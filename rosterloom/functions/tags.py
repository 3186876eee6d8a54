"""Vectorized HTML parser that finds elements in an Arrow batch of pages inside a Spark task.

Void elements and ``<x/>`` close immediately. An end tag closes the nearest open element with the
same name and its descendants, and is ignored if there is none. Any remaining elements close at the
end of the page. Comments, scripts and styles produce no elements or text.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The elements that HTML defines as having no content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Matches a comment, script or style up to its terminator or the end of the page.
_NON_CONTENT_PATTERN = r"(?is)<!--.*?(?:--\s*>|$)" + "".join(
    rf"|<{name}(?:\s(?:[^>]*[^/>])?)?>.*?(?:</\s*{name}\s*>|$)"
    for name in ("script", "style")
)
# Pages are split on every "<", so the rare angle brackets inside a tag are escaped first.
_BRACKET_IN_TAG_PATTERN = r"""<[a-zA-Z/?][^<>]*(?:<|=\s*(?:"[^"]*|'[^']*)>)"""
_MARKUP_PATTERN = re.compile(
    _NON_CONTENT_PATTERN
    + r"""|<([a-z/?](?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(>?)"""
)
_OPENS_WITH_TAG_PATTERN = r"^[a-zA-Z/!?][^>]*>"
_TAG_NAME_PATTERN = re.compile(r"(/?)\s*([^\s/]*)")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


def _escape_brackets(markup: re.Match) -> str:
    tag_body = markup[1]
    return (
        "<" + tag_body.replace("<", "&lt;").replace(">", "&gt;") + markup[2]
        if tag_body
        else "<!>"
    )


def _transform_where(
    texts: pa.Array, mask: pa.Array, transform: Callable[[str], str]
) -> pa.Array:
    """Apply ``transform`` where ``mask`` is true. Other values are never converted to Python objects."""
    replacements = list(map(transform, texts.filter(mask).to_pylist()))
    return (
        pc.replace_with_mask(texts, mask, pa.array(replacements))
        if replacements
        else texts
    )


def _split_at_tags(pages: pa.Array) -> pa.ListArray:
    """Split each page into ``tag>text`` tokens. The first token represents the document root."""
    needs_escaping = pc.match_substring_regex(pages, _BRACKET_IN_TAG_PATTERN)
    pages = _transform_where(
        pages, needs_escaping, lambda page: _MARKUP_PATTERN.sub(_escape_brackets, page)
    )
    content = pc.replace_substring_regex(pages, _NON_CONTENT_PATTERN, "<!>")
    return pc.split_pattern(pc.binary_join_element_wise("!", content, ">"), "<")


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits must not fail the whole job.
        return text


def _split_tag_and_text(tokens: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split each token into its tag and decoded text. A "<" that does not start a tag is kept as text."""
    is_plain_text = pc.invert(pc.match_substring_regex(tokens, _OPENS_WITH_TAG_PATTERN))
    tokens = _transform_where(tokens, is_plain_text, lambda token: "!><" + token)
    parts = pc.split_pattern(tokens, ">", max_splits=1)
    tags = pc.list_element(parts, 0)
    texts = pc.list_element(parts, 1)
    return tags, _transform_where(
        texts, pc.match_substring(texts, "&"), _decode_entities
    )


def _parse_tag(tag: str) -> tuple[str, int, dict[str, str] | None]:
    """Return a tag's name, nesting depth delta and attributes (``None`` unless it is a start tag)."""
    name_match = _TAG_NAME_PATTERN.match(tag)
    name = name_match[2].lower()
    attr_text = tag[name_match.end() :]
    if name_match[1] or tag[0] in "!?":
        return name, -len(name_match[1]), None
    attr_matches = _ATTRIBUTE_PATTERN.findall(attr_text)
    attributes = {
        key.lower(): double_quoted or single_quoted or unquoted
        for key, double_quoted, single_quoted, unquoted in attr_matches
    }
    if "&" in attr_text:
        attributes = {key: _decode_entities(value) for key, value in attributes.items()}
    is_self_closing = name in _VOID_TAGS or (
        attr_text.endswith("/") and _ATTRIBUTE_PATTERN.sub("=", attr_text).endswith("/")
    )
    return name, int(not is_self_closing), attributes


def _encode(values: Iterable) -> tuple[np.ndarray, list]:
    """Dictionary-encode ``values``, returning the indices and the distinct values."""
    index_by_value = {}
    return np.int32(
        [index_by_value.setdefault(value, len(index_by_value)) for value in values]
    ), list(index_by_value)


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ``[start, stop)`` ranges, returning list offsets and the concatenated indices."""
    offsets = np.concatenate([[0], np.cumsum(stops - starts)])
    return offsets, np.repeat(starts - offsets[:-1], stops - starts) + np.arange(
        offsets[-1]
    )


def _find_element_ends(
    depth_deltas: np.ndarray, names: np.ndarray, page_ends: np.ndarray
) -> np.ndarray:
    """For each tag, return the index of the tag at which its element ends."""
    ends = np.where(depth_deltas > 0, page_ends, np.arange(len(depth_deltas)))
    # Match and remove adjacent start/end tag pairs while each pass removes over 10% of the rest.
    unmatched, previous_count = np.flatnonzero(depth_deltas), np.inf
    while len(unmatched) < 0.9 * previous_count:
        delta, name, page = (
            np.diff(column[unmatched]) for column in (depth_deltas, names, page_ends)
        )
        pairs = np.flatnonzero((delta < 0) & (name == 0) & (page == 0))
        ends[unmatched[pairs]] = unmatched[pairs + 1]
        unmatched, previous_count = np.delete(unmatched, [pairs, pairs + 1]), len(
            unmatched
        )
    # Fall back to a stack for the remaining, improperly nested tags.
    current_page = None
    tags = np.column_stack(
        [unmatched, depth_deltas[unmatched], names[unmatched], page_ends[unmatched]]
    )
    for index, delta, name, page in tags.tolist():
        if page != current_page:
            current_page = page
            open_tags = []
            open_counts = defaultdict(int)
        if delta > 0:
            open_tags.append((index, name))
            open_counts[name] += 1
        elif open_counts[name]:
            popped_name = None
            while popped_name != name:
                start, popped_name = open_tags.pop()
                ends[start] = index
                open_counts[popped_name] -= 1
    return ends


class PageBatch:
    """Pages flattened into one tag sequence. Each element is identified by its start tag's index.

    Pages from the same site repeat the same few tags, so each distinct tag is parsed only once.
    """

    def __init__(self, pages: pa.Array):
        page_tokens = _split_at_tags(pages)
        tokens = page_tokens.flatten().dictionary_encode()
        tags, texts = _split_tag_and_text(tokens.dictionary)
        self.texts = pa.DictionaryArray.from_arrays(tokens.indices, texts, safe=False)
        tags = tags.dictionary_encode()
        self.tags = tags.indices.take(tokens.indices).to_numpy()
        distinct_tags = tags.dictionary.to_numpy(zero_copy_only=False)
        self.names, depth_deltas, self.attributes = zip(*map(_parse_tag, distinct_tags))

        is_start = np.array([attributes is not None for attributes in self.attributes])
        classes = [
            (attributes or {}).get("class", "") for attributes in self.attributes
        ]
        kind_codes, self.kinds = _encode(zip(self.names, classes))
        self.starts = np.flatnonzero(is_start[self.tags])
        self.start_kinds = kind_codes[self.tags[self.starts]]

        page_offsets = page_tokens.offsets.to_numpy()
        names = _encode(self.names)[0][self.tags]
        page_ends = np.repeat(page_offsets[1:], np.diff(page_offsets))
        self.ends = _find_element_ends(
            np.int8(depth_deltas)[self.tags], names, page_ends
        )
        self.pages = page_offsets[:-1]
        self.ends[self.pages] = page_offsets[1:]

    def find(
        self, predicate: Callable[[str, str], bool], scopes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return list offsets and each scope's descendants whose tag and classes satisfy ``predicate``."""
        is_match = np.array([predicate(*kind) for kind in self.kinds])
        matches = self.starts.compress(is_match.take(self.start_kinds))
        starts = matches.searchsorted(scopes + 1)
        stops = matches.searchsorted(self.ends[scopes])
        offsets, match_indices = _expand_ranges(starts, np.maximum(starts, stops))
        return offsets, matches[match_indices]

    def values(self, elements: np.ndarray, attr: str | None) -> pa.Array:
        """Return each element's text, or the value of ``attr`` if given."""
        if attr:
            attr_values = [
                self.attributes[tag].get(attr.lower())
                for tag in self.tags[elements].tolist()
            ]
            return pa.array(attr_values, pa.string())
        offsets, token_indices = _expand_ranges(elements, self.ends[elements])
        texts = self.texts.take(token_indices).dictionary_decode()
        return pc.binary_join(pa.ListArray.from_arrays(offsets, texts), "")
