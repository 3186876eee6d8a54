"""Test that operators that shuffle return the same rows after shuffle output is lost."""

import pytest
from pyspark.sql.functions import col, expr

from rosterloom.llm import queries
from rosterloom.llm.frames import SCHEMAS, read_table
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import make_repetitive_corpus


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(*row, "en", None, None) for row in make_repetitive_corpus()]
    spark.createDataFrame(rows, SCHEMAS["documents"]).write.parquet(
        f"{folder}/documents.parquet"
    )
    return str(folder)


def conversation_digests(spark, folder):
    # Synthetic chats: the prompt is a document's first character and the reply is its full text.
    turns = expr(
        "stack(2, 0, 'user', left(text, 1), 1, 'assistant', text) AS (turn, role, text)"
    )
    docs_df = read_table(spark, folder, "documents")
    return queries.compute_conversation_digests(
        docs_df.select(col("doc_id").alias("conv_id"), turns)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        conversation_digests,
        queries.packed_pieces,
        queries.near_copies,
        queries.repeated_bytes,
        queries.repeated_words,
        queries.related_documents,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, as_if_large, corpus_dir, query, request
):
    if query is not queries.exact_copies and not request.config.getoption(
        "thorough", False
    ):
        pytest.skip("runs only with --thorough")
    expected = collect_rows(query(spark, corpus_dir))
    losses = request.getfixturevalue("losses")
    assert_rows(query(spark, corpus_dir), expected)
    assert expected and losses
