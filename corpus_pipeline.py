"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All
stages except the last preserve the ``documents`` schema. Null text is treated as an empty string.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rosterloom.llm.bpe import vocabulary_path
from rosterloom.llm.exact_dedup import drop_exact_duplicates
from rosterloom.llm.frames import read_table, materialize, stored_briefly
from rosterloom.llm.near_dedup import drop_near_duplicates
from rosterloom.llm.packing import tokenize_into_pieces, pack_pieces
from rosterloom.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, WORD_VOCABULARY
from rosterloom.llm.suffix_dedup import remove_repeated_bytes
from rosterloom.llm.toxicity import drop_toxic

# About 50 tokens. Repeats of at least this length rarely occur by chance (Lee et al., 2022).
PASSAGE_BYTES = 200


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above the per-language toxicity threshold learned from ``labels``."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents on whitespace-normalized text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, keeping the first occurrence, and recompute ``n_chars``.

    A document whose entire text is removed is kept with an empty string.
    """
    deduplicated = remove_repeated_bytes(docs, PASSAGE_BYTES, keep_first=True)
    return deduplicated.withColumn("n_chars", length("text").cast("bigint"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its tokens and position in a packed sequence."""
    vocab_path = vocabulary_path(WORD_VOCABULARY)
    chunks = tokenize_into_pieces(docs, vocab_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(chunks, SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("suffix_array_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on ``documents``.

    Each stage's output is materialized in the shared directory. Only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in PIPELINE_STAGES)
    with ExitStack() as stack:
        for stage in filter_stages:
            docs = stack.enter_context(stored_briefly(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))
