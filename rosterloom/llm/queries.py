"""Queries that run each operator on its table in a data directory, with digests for long texts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    trim,
)

from rosterloom.llm import bpe
from rosterloom.llm.chat_trees import build_prefix_trees, decode_conversations
from rosterloom.llm.exact_dedup import find_exact_duplicates
from rosterloom.llm.frames import read_table, collapse_whitespace, stored_briefly
from rosterloom.llm.main_text import extract_main_text
from rosterloom.llm.near_dedup import find_near_duplicates
from rosterloom.llm.packing import tokenize_into_pieces, pack_pieces
from rosterloom.llm.search import build_index, search
from rosterloom.llm.substring_dedup import remove_repeated_words
from rosterloom.llm.suffix_dedup import remove_repeated_bytes
from rosterloom.llm.toxicity import classify_toxicity

WORD_VOCABULARY = "word_bpe_49k.json"
CHAT_VOCABULARY = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 4096, 1

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY content)
"""

REPEATED_WORDS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS content
    FROM words
), judged AS (
    SELECT doc_id, place, word, place + 19 <= size
           AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def _sha256(column: Column | str, name: str) -> Column:
    return sha2(column, 256).alias(name)


def _char_count(column: str, name: str) -> Column:
    return length(column).cast("bigint").alias(name)


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Round-trip turns through prefix trees and return counts and digests per conversation."""
    vocabulary = bpe.vocabulary_path(CHAT_VOCABULARY)
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return decode_conversations(
        build_prefix_trees(turns, vocabulary), vocabulary
    ).select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        _sha256(array_join(lines, ""), "turns_sha256"),
        _char_count("loss_text", "loss_chars"),
        _sha256("loss_text", "loss_sha256"),
        _char_count("formatted", "formatted_chars"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.85 Jaccard similarity on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, shingle_words=3, similarity=0.85).drop("version")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, bpe.vocabulary_path(WORD_VOCABULARY), round_trip=True
    ).select(
        "doc_id",
        (length("token_ids") / bpe.ID_BYTES).cast("bigint").alias("n_tokens"),
        _sha256("token_ids", "ids_sha256"),
        _sha256("decoded", "decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels for model evaluation.

    ``predicted`` uses a threshold of 0.5, and ``rejected`` uses the per-language threshold.
    """
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    return classify_toxicity(
        read_table(spark, data_dir, "documents"), train_labels
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 hits in the corpus, querying with every 50th document's full text."""
    docs = read_table(spark, data_dir, "documents")
    queries = docs.filter(col("doc_id") % 50 == 0).withColumnRenamed(
        "doc_id", "query_id"
    )
    with stored_briefly(build_index(docs)) as index:
        return search(index, queries, k=10)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing all 400-byte substrings that occur more than once."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(
        docs, 400, report="cut", whole_characters=False
    ).select(
        "doc_id",
        col("cut.size").alias("n_bytes"),
        col("cut.removed").alias("n_removed"),
        size("cut.spans").cast("bigint").alias("n_spans"),
        _sha256("text", "kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing every 20-word span that occurred earlier."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_words(docs, 20, report="cut").select(
        "doc_id",
        col("cut.size").alias("n_words"),
        col("cut.removed").alias("n_removed"),
        _sha256(trim(collapse_whitespace(col("text"))), "kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the placement of each piece."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = bpe.vocabulary_path(WORD_VOCABULARY)
    pieces = tokenize_into_pieces(docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    pieces = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalization."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "version"
    )
