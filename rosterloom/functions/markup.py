"""HTML selectors and the column function that applies them.

Spark has no lenient HTML parser, so element lookup is the only step that runs outside the JVM. It
processes Arrow batches in chunks and returns raw text; cleaning, pairing and type conversion
are left to Spark expressions.
"""

import re
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from rosterloom.functions.tags import PageBatch

# Serialize this module with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit the chunk size, since parsing uses many times more memory than the raw pages.
_PORTION_BYTES = 2 << 20


@dataclass(frozen=True)
class Selector:
    """Matches elements by tag and class, and specifies whether to extract text or an attribute.

    ``match`` sets how ``classes`` is compared: ``token`` matches one of the element's classes,
    ``exact`` requires the same classes in the same order, and ``regex`` treats it as a pattern.
    The tag ``*`` matches any tag. Elements matching any of the ``alternatives`` are also selected.
    """

    tag: str
    classes: str | None = None
    match: Literal["token", "exact", "regex"] = "token"
    attr: str | None = None
    alternatives: tuple["Selector", ...] = ()

    def __post_init__(self):
        if self.match not in ("token", "exact", "regex"):
            raise ValueError(f"match must be token, exact or regex, not {self.match!r}")

    def picks(self, tag: str, classes: str) -> bool:
        if self.tag.lower() in (tag, "*") and self._accepts(classes.split()):
            return True
        return any(alternative.picks(tag, classes) for alternative in self.alternatives)

    def _accepts(self, classes: list[str]) -> bool:
        if self.classes is None:
            return True
        if self.match == "regex":
            return any(
                re.search(self.classes, name) for name in [*classes, " ".join(classes)]
            )
        return (
            classes == self.classes.split()
            if self.match == "exact"
            else self.classes in classes
        )


@dataclass(frozen=True)
class AllMatches:
    """Extracts the values of all matches in document order, with null for a missing attribute."""

    selector: Selector

    def read(self, batch: PageBatch, scopes: np.ndarray) -> pa.Array:
        offsets, matches = batch.find(self.selector.picks, scopes)
        return pa.ListArray.from_arrays(offsets, self.describe(batch, matches))

    def describe(self, batch: PageBatch, elements: np.ndarray) -> pa.Array:
        return batch.values(elements, self.selector.attr)


class FirstMatch(AllMatches):
    """Extracts the first match's value, or null if there is no match or it lacks the attribute."""

    def read(self, batch: PageBatch, scopes: np.ndarray) -> pa.Array:
        offsets, matches = batch.find(self.selector.picks, scopes)
        has_match = np.diff(offsets) > 0
        first_values = self.describe(batch, matches[offsets[:-1][has_match]])
        return first_values.take(pa.array(np.cumsum(has_match) - 1, mask=~has_match))


class MatchCount(AllMatches):
    """Counts the matching elements."""

    def read(self, batch: PageBatch, scopes: np.ndarray) -> pa.Array:
        return pa.array(np.diff(batch.find(self.selector.picks, scopes)[0]))


class ElementSummaries(AllMatches):
    """Extracts the ``tag``, ``classes`` and ``value`` of every match."""

    def describe(self, batch: PageBatch, elements: np.ndarray) -> pa.Array:
        tags = pa.array(batch.names).take(batch.tags[elements])
        columns = [
            tags,
            batch.values(elements, "class"),
            super().describe(batch, elements),
        ]
        return pa.StructArray.from_arrays(columns, ["tag", "classes", "value"])


@dataclass(frozen=True)
class NestedFields(AllMatches):
    """Extracts one struct per match, reading ``fields`` from that match's descendants."""

    fields: Mapping[str, AllMatches]

    def describe(self, batch: PageBatch, elements: np.ndarray) -> pa.Array:
        return _extract_fields(self.fields, batch, elements)


def _extract_fields(
    fields: Mapping[str, AllMatches], batch: PageBatch, scopes: np.ndarray
) -> pa.Array:
    columns = [field.read(batch, scopes) for field in fields.values()]
    return pa.StructArray.from_arrays(columns, list(fields))


def _portions(pages: pa.Array) -> Iterator[pa.Array]:
    """Group whole pages into chunks of at most ``_PORTION_BYTES``, not counting each chunk's last page."""
    sizes = pc.binary_length(pages).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // _PORTION_BYTES
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    return (
        pages[start:stop]
        for start, stop in pairwise([0, *boundaries.tolist(), len(pages)])
    )


def extract_html_fields(
    html: Column | str, fields: Mapping[str, AllMatches], bulky: bool = False
) -> Column:
    """Extract ``fields`` into a struct in a single pass over each page. Null is treated as ``''``.

    Set ``bulky`` for fields that can be larger than the page itself, such as the text of nested
    elements. Results are then streamed to Spark in chunks instead of buffered for a whole batch.
    """

    def parse_chunk(pages: pa.Array) -> pa.Array:
        # Deduplicate before parsing: error pages and frequently fetched pages repeat in the log.
        encoded_pages = pages.fill_null("").dictionary_encode()
        batch = PageBatch(encoded_pages.dictionary)
        return _extract_fields(fields, batch, batch.pages).take(encoded_pages.indices)

    def parse_batch(pages: pa.Array) -> pa.Array:
        chunks = list(_portions(pages.cast(pa.string())))
        if len(chunks) == 1:
            return parse_chunk(chunks[0])
        parsed = pa.concat_arrays(list(map(parse_chunk, chunks)))
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return parsed

    def stream_parsed_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield from map(parse_chunk, _portions(pages.cast(pa.string())))
            pa.default_memory_pool().release_unused()

    return_type = from_arrow_type(parse_batch(pa.array([""])).type)
    # Mark as nondeterministic so Catalyst does not copy the UDF into filters and parse pages twice.
    return arrow_udf(
        stream_parsed_chunks if bulky else parse_batch, return_type
    ).asNondeterministic()(html)
