"""Exact deduplication by sorting on content.

Normalised texts are range-partitioned on sampled boundaries, Spark's external sort makes duplicates
adjacent, and each text is compared in full with the previous one. Equality never relies on a hash.

The partition key includes the document id, so a heavily duplicated text spans several partitions
instead of skewing one. Runs at partition boundaries are then merged, again by their full text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    first,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    substring,
    xxhash64,
)

from rosterloom.llm.arrays import to_list_array, run_start_mask
from rosterloom.llm.batches import Batches, map_batches
from rosterloom.llm.frames import (
    KEY,
    select_keyed_rows,
    document_key,
    to_doc_id,
    collapse_whitespace,
    materialize,
    text_or_empty,
)

# Range-partition on a text prefix and a full-text checksum to keep the boundary sample small.
_SPLITTER_BYTES = 16
_RUNS_SCHEMA = (
    "docs array<bigint>, versions array<int>, text_sha256 string, edge binary"
)


def _group_duplicate_runs(batches: Batches) -> Iterator[list]:
    """Emit one row per run of equal texts, including the text if the run may span batches."""
    for batch in batches:
        content = batch["content"]
        differs_from_prev = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_starts = np.flatnonzero(np.r_[True, differs_from_prev])
        offsets = np.r_[run_starts, len(batch)]
        # A partition boundary can only split texts with the batch's first or last checksum.
        checksum_group = np.cumsum(
            run_start_mask(batch["checksum"].to_numpy()[run_starts])
        )
        is_boundary = (checksum_group == 1) | (checksum_group == checksum_group[-1])
        yield [
            to_list_array(batch["doc"], offsets),
            to_list_array(batch["version"], offsets),
            batch["text_sha256"].take(run_starts),
            content.take(pa.array(run_starts, mask=~is_boundary)),
        ]


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group rows whose ``text`` is identical after collapsing ASCII whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id in its group),
    ``group_size``, ``kept``, ``text_sha256`` of the normalised text, and ``version``, which
    distinguishes rows that share an id. Null text is treated as empty and null ids sort last.
    Exactly one row per group is kept, even if that row is itself duplicated.
    """
    content = collapse_whitespace(text_or_empty()).cast("binary")
    keyed_docs = docs.select(*document_key(), content.alias("content")).withColumns(
        {
            "start": substring("content", 1, _SPLITTER_BYTES),
            "checksum": xxhash64("content"),
        }
    )
    sorted_docs = (
        keyed_docs.repartitionByRange("start", "checksum", "doc")
        .sortWithinPartitions("start", "checksum", "content", *KEY)
        .select(*KEY, "checksum", "content", sha2("content", 256).alias("text_sha256"))
    )
    runs = map_batches(sorted_docs, _group_duplicate_runs, _RUNS_SCHEMA).withColumn(
        "run", monotonically_increasing_id()
    )
    runs = materialize(runs)

    min_doc = col("docs")[0]
    run_size = size("docs").cast("bigint")
    # Each window holds one small row per batch, regardless of the number of duplicates.
    text_window = Window.partitionBy("edge").orderBy("least", "version", "run")
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_runs = (
        runs.filter(col("edge").isNotNull())
        .select("run", "edge", min_doc, col("versions")[0], run_size)
        .toDF("run", "edge", "least", "version", "size")
        .select(
            "run",
            first("run").over(full_window).alias("first_run"),
            first("least").over(full_window).alias("least"),
            F.sum("size").over(full_window).alias("size"),
        )
    )
    members = runs.join(boundary_runs, "run", "left").select(
        coalesce("least", min_doc).alias("least"),
        coalesce("size", run_size).alias("group_size"),
        (coalesce("first_run", "run") == col("run")).alias("leads"),
        "text_sha256",
        posexplode(arrays_zip("docs", "versions")),
    )
    return members.select(
        to_doc_id("col.docs").alias("doc_id"),
        to_doc_id("least").alias("keep_id"),
        "group_size",
        (col("leads") & (col("pos") == 0)).alias("kept"),
        "text_sha256",
        col("col.versions").alias("version"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the row that :func:`find_exact_duplicates` keeps per group, with all its columns."""
    retained_docs = select_keyed_rows(docs, find_exact_duplicates(docs).filter("kept"))
    return retained_docs.dropDuplicates(KEY).select("row.*")
