import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from rosterloom.llm import frames, queries
from rosterloom.llm.frames import SCHEMAS, read_table, materialize
from tests.helpers import assert_scalable
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    words,
)

# A made-up placeholder for a toxic word.
TOXIC_WORD = "grumbletoad"


def write_tables(spark, folder, **rows_by_table):
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(rows_by_table.get(name, []), schema)
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty_corpus"))


def test_each_stage_removes_expected_content_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(0)
    texts = {
        i: " ".join(words(rng, 150, 300) + [TOXIC_WORD] * (i % 5 == 0))
        for i in range(200)
    }
    passage = " ".join(texts[3].split()[20:80])
    texts[200] = texts[1].replace(" ", "\n")
    texts[201] = " ".join(apply_random_edits(rng, texts[2].split(), 1))
    texts[202] = f"before|{passage}|after"
    texts |= {
        203: None,
        204: f"{texts[4]} {TOXIC_WORD}",
        None: " ".join(words(rng, 50_000, 300)),
    }
    rows = [
        (doc_id, text, doc_id and "en", None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    folder = write_tables(
        spark, tmp_path, labels=[(i, int(i % 5 == 0)) for i in range(200)]
    )
    docs_df = make_documents_df(spark, [*rows, rows[6]], SCHEMAS["documents"])

    *filters, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    dropped_ids_by_stage = [{*range(0, 200, 5), 204}, {200}, {201}, set()]
    for (_, stage), dropped_ids in zip(filters, dropped_ids_by_stage, strict=True):
        filtered_df = materialize(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        texts, docs_df = {
            doc_id: texts[doc_id] for doc_id in texts.keys() - dropped_ids
        }, filtered_df
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == texts.keys()
    texts |= {202: "before||after", 203: ""}
    assert collect_by_id(docs_df, "text", "n_chars") == {
        doc_id: (text, len(text)) for doc_id, text in texts.items()
    }
    assert {
        row.doc_id for row in pack(spark, docs_df, folder).collect()
    } == texts.keys()


def conversation_digests(spark, folder):
    return queries.compute_conversation_digests(
        read_table(spark, folder, "conversations")
    )


@pytest.mark.parametrize(
    "query",
    [
        conversation_digests,
        queries.near_copies,
        queries.page_texts,
        queries.token_digests,
        queries.toxicity_scores,
        queries.related_documents,
        queries.repeated_bytes,
        queries.repeated_words,
        queries.packed_pieces,
        queries.exact_copies,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results_with_scalable_plans(
    spark, empty_corpus, monkeypatch, query
):
    original_write = frames._written
    monkeypatch.setattr(
        frames, "_written", lambda df, path: original_write(assert_scalable(df), path)
    )
    assert assert_scalable(query(spark, empty_corpus)).collect() == []


def test_temp_table_is_stored_in_checkpoint_dir_and_deleted_on_exit(spark):
    original_conf = spark.conf.getAll
    with frames.stored_briefly(spark.range(3, numPartitions=1)) as df:
        path = Path(urlparse(*df.inputFiles()).path)
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()
    assert original_conf.items() <= spark.conf.getAll.items()
