from collections import defaultdict
from hashlib import sha256

from rosterloom.llm import queries
from rosterloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import assert_rows, settings
from tests.llm.brute_force import normalize_whitespace
from tests.llm.corpora import collect_by_id, make_documents_df, make_repetitive_corpus
from tests.llm.samples import query_documents


def test_exact_copies_query_matches_reference_sql(spark, sample_dir):
    expected = query_documents(sample_dir, queries.EXACT_DUPLICATES_SQL)
    assert_rows(queries.exact_copies(spark, sample_dir), expected)


def test_hot_key_is_grouped_across_partitions_and_batches(spark, as_if_large):
    variants = [
        "hot text",
        "hot \t text",
        "hot\x0btext",
        "hot\r\ntext",
        " hot text",
        "hot text",
    ]
    rows = make_repetitive_corpus() + [(1000 + i, variants[i % 6]) for i in range(300)]
    rows += [(2000, "long " * 400_000 + "a"), (2001, "long " * 400_000 + "b")]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalize_whitespace(text)].append(doc_id)
    expected = {
        doc_id: (
            min(ids),
            len(ids),
            doc_id == min(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    }
    conf = {
        "spark.sql.shuffle.partitions": 9,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
    }
    with settings(spark, conf):
        result = find_exact_duplicates(make_documents_df(spark, rows))
        assert (
            collect_by_id(result, "keep_id", "group_size", "kept", "text_sha256")
            == expected
        )


def test_keeps_one_row_per_duplicate_group_and_sorts_null_ids_last(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c"), (5, None), (4, "")]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"), [(1, "a"), (1, "b"), (None, "c"), (4, "")]
    )
    result = (
        find_exact_duplicates(docs_df)
        .filter("group_size = 3")
        .select("doc_id", "keep_id", "kept")
    )
    assert_rows(result, [(1, 1, True), (1, 1, False), (None, 1, False)])
