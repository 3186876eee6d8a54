"""Near-duplicate detection using SetSketch and locality-sensitive hashing (LSH).

1. Sketch each text's shingle set. Texts with identical sets are collapsed into one node.
2. Bucket nodes that match on a band of registers. Within each bucket, a joint likelihood estimate
   selects candidate pairs, whose connected components form candidate clusters.
3. Re-read only the documents in candidate clusters and verify their edges on the full sets.

When a common passage fills a bucket or cluster with dissimilar documents, it is split by their
rarest shingles, with no loss of recall.

With the default bands, the false negative rate is about one in a million for a pair at a threshold
of 0.85, and a few times higher at 0.8. Pairs below the threshold are never linked.
"""

import hashlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    substring,
    xxhash64,
)

from rosterloom.llm import setsketch
from rosterloom.llm.arrays import (
    PackedTexts,
    hash_ngrams,
    hash_ranges,
    counts_to_offsets,
    parent_indices,
    pack_column,
    expand_ranges,
    run_start_mask,
    split_words,
    unpack_column,
)
from rosterloom.llm.batches import Batches, map_batches, split_batches
from rosterloom.llm.frames import (
    KEY,
    select_keyed_rows,
    document_key,
    to_doc_id,
    disable_broadcast,
    materialize,
    stored_briefly,
    text_or_empty,
)
from rosterloom.llm.linking import find_components_within_groups
from rosterloom.operators.skew import salted_join

_SKETCHES_SCHEMA = (
    "doc bigint, version int, size bigint, fingerprint binary, registers binary"
)
_SETS_SCHEMA = (
    "node bigint, group bigint, size bigint, registers binary, payload binary"
)
_SHINGLES_SCHEMA = "node bigint, size bigint, group bigint"
# Long documents occupy multiple slots in a tile, which bounds each tile's size in bytes.
_SHINGLES_PER_PLACE, _MOST_PLACES = 4096, 128


def build_shingle_sets(column: pa.Array, width: int) -> PackedTexts:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles."""
    texts = unpack_column(pc.ascii_lower(column))
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    # Pad texts with fewer than ``width`` words to one shingle.
    padded_offsets = counts_to_offsets(np.maximum(word_counts, width))
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[expand_ranges(padded_offsets[:-1], word_counts)] = hash_ranges(
        texts.data, words.starts, words.ends
    )
    sizes = np.where(word_counts > 0, np.diff(padded_offsets) - width + 1, 0)
    shingles = hash_ngrams(hashes, width)[expand_ranges(padded_offsets[:-1], sizes)]
    offsets = counts_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][sizes > 0]] = True
    return PackedTexts(
        shingles[is_first],
        offsets - np.searchsorted(np.flatnonzero(~is_first), offsets),
    )


def _sketch_batches(width: int, registers: int, batches: Batches) -> Iterator[list]:
    for batch in split_batches(batches, "text"):
        sets = build_shingle_sets(batch["text"], width)
        sketches = setsketch.compute_sketches(sets, registers)
        yield [
            *batch.select(KEY).columns,
            np.diff(sets.offsets),
            [
                hashlib.sha256(sets.data[start:end]).digest()
                for start, end in pairwise(sets.offsets.tolist())
            ],
            pack_column(sketches.ravel(), np.arange(len(batch) + 1) * registers),
        ]


def _attach_shingle_sets(width: int, batches: Batches) -> Iterator[list]:
    for batch in split_batches(batches, "text"):
        passthrough = batch.select(["node", "group", "size", "registers"])
        yield [
            *passthrough.columns,
            pack_column(*build_shingle_sets(batch["text"], width)),
        ]


def _make_sketch_predicate(
    threshold: Fraction, column: str, block: pa.RecordBatch
) -> Callable:
    sketches = unpack_column(block[column], np.uint16).data.reshape(len(block), -1)
    sizes = block["size"].to_numpy()
    return partial(setsketch.may_reach, sketches, sizes, threshold=float(threshold))


def _make_jaccard_predicate(threshold: Fraction, block: pa.RecordBatch) -> Callable:
    is_candidate = _make_sketch_predicate(threshold, "registers", block)
    shingles, offsets = unpack_column(block["payload"], np.uint64)
    sets = np.split(shingles, offsets[1:-1])

    def meets_threshold(left_set: np.ndarray, right_set: np.ndarray) -> bool:
        combined = np.concatenate([left_set, right_set])
        combined.sort()
        overlap = np.count_nonzero(combined[1:] == combined[:-1])
        return (
            overlap * threshold.denominator
            >= (len(combined) - overlap) * threshold.numerator
        )

    def verify_pairs(left_indices: np.ndarray, right_indices: np.ndarray) -> np.ndarray:
        mask = is_candidate(left_indices, right_indices)
        pairs = zip(left_indices[mask].tolist(), right_indices[mask].tolist())
        mask[mask] = [meets_threshold(sets[i], sets[j]) for i, j in pairs]
        return mask

    return verify_pairs


def _explode_shingles(width: int, batches: Batches) -> Iterator[list]:
    for batch in split_batches(batches, "text"):
        shingles, offsets = build_shingle_sets(batch["text"], width)
        row_idx = parent_indices(np.diff(offsets))
        yield [
            batch["node"].take(row_idx),
            np.diff(offsets)[row_idx],
            shingles.view(np.int64),
        ]


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` ID per distinct non-empty set, with its smallest document key."""
    first_doc = F.min(struct(*KEY, "size", "registers")).alias("first")
    sets = sketches.filter("size > 0").groupBy("fingerprint").agg(first_doc)
    return sets.select(
        monotonically_increasing_id().alias("node"), "fingerprint", "first.*"
    )


def _with_weights(members: DataFrame) -> DataFrame:
    weight = least(ceil(col("size") / _SHINGLES_PER_PLACE), lit(_MOST_PLACES))
    return members.select("node", "group", weight.alias("weight"))


def _group_by_rare_shingles(
    texts: DataFrame,
    nodes: DataFrame,
    width: int,
    threshold: Fraction,
    chosen: DataFrame,
) -> DataFrame:
    """Group the ``chosen`` nodes by their rarest shingles (prefix filtering).

    A match must share at least a ``threshold`` fraction of a set's shingles. After dropping the
    most frequent shingles, up to just under that fraction, at least one shared shingle remains.
    This filters out passages common to many documents.
    """
    keys = nodes.join(disable_broadcast(chosen), "node", "left_semi").select(
        "node", *KEY
    )
    node_texts = texts.join(disable_broadcast(keys), KEY).dropDuplicates(KEY)
    with stored_briefly(
        map_batches(node_texts, partial(_explode_shingles, width), _SHINGLES_SCHEMA)
    ) as shingles:
        counts = shingles.groupBy("group").count().filter("count > 1")
        rank = row_number().over(
            Window.partitionBy("node").orderBy(desc("count"), "group")
        )
        return materialize(
            salted_join(shingles, disable_broadcast(counts), ["group"], ["node"])
            .withColumn("rank", rank.cast("bigint"))
            .filter(
                col("rank") * threshold.denominator >= col("size") * threshold.numerator
            )
            .transform(_with_weights)
        )


def _assign_lsh_buckets(nodes: DataFrame, bands: int, band_width: int) -> DataFrame:
    """Assign each ``node`` to one LSH bucket (``group``) per band of its registers."""
    band_bytes = 2 * band_width
    band_hash = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
    )
    banded = nodes.withColumn("band", explode(sequence(lit(0), lit(bands - 1))))
    return banded.select("node", band_hash.alias("group"), lit(1).alias("weight"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    bands: int = 32,
    band_width: int = 5,
    tile_size: int = 256,
) -> DataFrame:
    """Find connected components of documents, linking pairs at or above a Jaccard ``similarity``.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its
    distinct shingles of ``shingle_words`` words, or by a single shingle if it is shorter.
    ``tile_size`` limits how many group members one task compares and never affects the result.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in
    the component), ``kept`` (whether this is that document) and ``version``, which distinguishes
    rows sharing an ID. Null, empty or blank texts are never linked, null IDs sort last, and rows
    with the same ID and text get the same result.
    """
    if not 0 < similarity <= 1 or min(shingle_words, bands, band_width, tile_size) < 1:
        raise ValueError(
            "the similarity must be above 0 and at most 1, and all sizes positive"
        )
    threshold = Fraction(similarity).limit_denominator()
    texts = docs.select(*document_key(), text_or_empty())
    sketches = map_batches(
        texts,
        partial(_sketch_batches, shingle_words, bands * band_width),
        _SKETCHES_SCHEMA,
    )
    with ExitStack() as stack:
        sketches = stack.enter_context(stored_briefly(sketches))
        nodes = stack.enter_context(stored_briefly(_deduplicate_sets(sketches)))
        regroup = partial(
            _group_by_rare_shingles, texts, nodes, shingle_words, threshold
        )
        candidate_clusters = find_components_within_groups(
            _assign_lsh_buckets(nodes, bands, band_width),
            nodes.select("node", "size", col("registers").alias("payload")),
            partial(_make_sketch_predicate, threshold, "payload"),
            regroup,
            tile_size,
        )
        candidate_nodes = nodes.join(
            disable_broadcast(candidate_clusters.toDF("node", "group")), "node"
        )
        candidates = texts.join(disable_broadcast(candidate_nodes), KEY).dropDuplicates(
            KEY
        )
        with stored_briefly(
            map_batches(
                candidates, partial(_attach_shingle_sets, shingle_words), _SETS_SCHEMA
            )
        ) as sets:
            make_predicate = partial(_make_jaccard_predicate, threshold)
            components = find_components_within_groups(
                _with_weights(sets), sets, make_predicate, regroup, tile_size
            )

        node_keys = nodes.select("node", "fingerprint", *KEY)
        labeled_nodes = node_keys.join(disable_broadcast(components), "node", "left")
        labeled_nodes = materialize(
            labeled_nodes.withColumn("component", coalesce("component", "node"))
        )
        canonical_keys = labeled_nodes.groupBy("component").agg(
            F.min(struct(*KEY)).alias("leader")
        )
        canonical_lookup = salted_join(
            labeled_nodes, disable_broadcast(canonical_keys), ["component"], ["node"]
        )
        canonical_lookup = disable_broadcast(
            canonical_lookup.select("fingerprint", "leader")
        )
        canonical_key = coalesce("leader", struct(*KEY))
        return materialize(
            salted_join(
                sketches, canonical_lookup, ["fingerprint"], KEY, "left"
            ).select(
                to_doc_id("doc").alias("doc_id"),
                col("size").alias("n_shingles"),
                to_doc_id(canonical_key["doc"]).alias("component_id"),
                (canonical_key == struct(*KEY)).alias("kept"),
                "version",
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the canonical row of each :func:`find_near_duplicates` component, with all columns."""
    rows = select_keyed_rows(
        docs, disable_broadcast(find_near_duplicates(docs, **options).filter("kept"))
    )
    return rows.dropDuplicates(KEY).select("row.*")
