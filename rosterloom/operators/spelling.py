"""An exact edit-distance join that uses blocking to avoid comparing all pairs.

Both sides get blocking keys such that any two words within two edits share one, and only those
sharing a key are compared. Short words are blocked on variants with up to two characters deleted,
and long words on each of three segments. Oversized blocks are subdivided by removing the shared
segment and blocking again on the remainder.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    xxhash64,
)

from rosterloom.operators.skew import salted_join
from rosterloom.sources.scratch import spill

MAX_EDITS = 2

# Deletion keys are very selective, but their number grows quadratically with word length.
_LONG_WORD_LENGTH = 48
# A block is oversized if both its word count and its candidate count exceed this limit.
_MAX_BLOCK_SIZE = 16


def _deletion_keys(entries: DataFrame) -> DataFrame:
    """Hash each distinct variant with up to two characters deleted. Similar words share a key."""
    single_deletion = "concat(left(rest, i), substr(rest, i + 2))"
    variant_hash = f"xxhash64(key, overlay({single_deletion}, '', j + 1, 1))"
    position_keys = f"transform(sequence(i, length(rest)), j -> {variant_hash})"
    keys = f"array_distinct(flatten(transform(sequence(0, length(rest)), i -> {position_keys})))"
    return entries.selectExpr("text", "is_word", f"explode({keys}) AS key")


def _segment_keys(entries: DataFrame) -> DataFrame:
    """Build a ``key`` for each of three segments, covering nearby lengths and offsets for words.

    Two edits leave at least one segment intact and shift it by at most two positions. With that
    segment removed, the remainders (``rest``) are still within two edits.
    """

    def segment_boundary(segment_index: Column) -> Column:
        return floor(col("size") * segment_index / (MAX_EDITS + 1)).cast("int")

    tolerance = col("is_word").cast("int") * MAX_EDITS
    offsets = explode(sequence(-tolerance, tolerance))
    start = segment_boundary(col("third")) + col("shift") + 1
    length = segment_boundary(col("third") + 1) - segment_boundary(col("third"))
    key = xxhash64("key", "size", "third", substr("rest", start, length)).alias("key")
    return (
        entries.withColumn("size", offsets)
        .withColumn("size", F.length("rest") + col("size"))
        .withColumn("third", explode(sequence(lit(0), lit(MAX_EDITS))))
        .withColumn("shift", offsets)
        .filter(start > 0)
        .select(
            "text",
            "is_word",
            key,
            overlay("rest", lit(""), start, length).alias("rest"),
        )
        .distinct()
    )


def build_blocking_keys(words: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build the blocking keys of each ``text``. ``is_word`` distinguishes words from candidates."""
    sides = [
        side.selectExpr(
            f"{name} AS text", f"{is_word} AS is_word", "0L AS key", f"{name} AS rest"
        )
        for side, name, is_word in (
            (words, "word", True),
            (candidates, "candidate", False),
        )
    ]
    entries, keys = DataFrame.union(*sides), []
    # The candidate's length determines the key type, so words near the threshold get both types.
    length = F.length("rest")
    tolerance = col("is_word").cast("int") * MAX_EDITS
    min_side_count = least(count_if("is_word"), count_if(~col("is_word"))).alias(
        "fewer"
    )
    while True:
        keys.append(
            _deletion_keys(entries.filter(length - tolerance <= _LONG_WORD_LENGTH))
        )
        long_entries = entries.filter(length + tolerance > _LONG_WORD_LENGTH)
        if long_entries.isEmpty():
            return reduce(DataFrame.union, keys)
        segments = spill(_segment_keys(long_entries))
        shared_keys = segments.groupBy("key").agg(min_side_count).filter("fewer > 0")
        segments = spill(salted_join(segments, shared_keys, ["key"], ["text"]))
        keys.append(
            segments.filter(col("fewer") <= _MAX_BLOCK_SIZE).select(
                "text", "is_word", "key"
            )
        )
        entries = segments.filter(col("fewer") > _MAX_BLOCK_SIZE)


def find_fuzzy_matches(words: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return all ``word`` and ``candidate`` pairs within two edits, with their ``distance``.

    An edit inserts, deletes or substitutes one code point.
    """
    keys = build_blocking_keys(words, candidates)
    probes = keys.filter("is_word").selectExpr("text AS word", "key")
    index = keys.filter("NOT is_word").selectExpr("text AS candidate", "key")
    # Prevent a broadcast: the planner's size estimate misses the hundreds of keys per word.
    return (
        probes.hint("merge")
        .join(index.hint("merge"), "key")
        .select(
            "word",
            "candidate",
            levenshtein("word", "candidate", MAX_EDITS).alias("distance"),
        )
        .filter(col("distance") >= 0)
        .distinct()
    )
