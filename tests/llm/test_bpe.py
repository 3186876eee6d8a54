import json
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rosterloom.llm import bpe, queries
from tests.helpers import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df
from tests.llm.samples import read_document_rows


def reference_round_trips(vocab_name, texts):
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path(vocab_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        (
            np.array(encoding.ids, "<u4").tobytes(),
            tokenizer.decode(encoding.ids, skip_special_tokens=False),
        )
        for encoding in encodings
    ]


def test_merge_symbols_skips_stale_entries_and_merges_leftmost_pair_first():
    merges = {(2, 3): (0, 10), (1, 2): (1, 11), (1, 10): (2, 12), (4, 4): (3, 13)}
    assert bpe.merge_symbols([1, 2, 3, 1, 2, 4, 4, 4], merges) == [12, 11, 13, 4]
    assert bpe.merge_symbols([], merges) == []


@pytest.mark.parametrize("kind", [bpe.Codec, bpe.LibraryCodec])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_codecs_match_tokenizers_library(name, kind, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_WORDS", 500)
    rng = random.Random(0)
    parts = [*map(chr, range(0x180)), *"́̌  Σ漢🙂ﬁ", *[" ", "the", "ing"] * 30]
    parts += [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "'s",
        "'LL",
        "'",
        "12",
    ] * 4
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS[1:], "ab" * 20_000]
    texts += [f"a{chr(code)}b 1{chr(code)}." for code in range(256)]
    codec = kind(Path(bpe.vocabulary_path(name)).read_text(encoding="utf-8"))
    for batch in (texts[:700], texts):
        ids = codec.encode(pa.array(batch))
        actual = list(zip(ids.to_pylist(), codec.decode(ids).to_pylist()))
        assert actual == reference_round_trips(name, batch)


def test_token_digests_query_matches_tokenizers_library(spark, sample_dir):
    doc_ids, texts = zip(*read_document_rows(sample_dir))
    expected = [
        (
            doc_id,
            len(tokens) // 4,
            sha256(tokens).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, (tokens, text) in zip(
            doc_ids, reference_round_trips(queries.WORD_VOCABULARY, texts)
        )
    ]
    assert_rows(queries.token_digests(spark, sample_dir), expected)


def test_edge_case_rows_round_trip(spark):
    vocab_path = bpe.vocabulary_path("byte_bpe_50k.json")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (9, "long text " * 30_000),
    ]
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), vocab_path), vocab_path
    )
    assert_rows(decoded_df, [(doc_id, text or "") for doc_id, text in rows])
    tokens = [(1, None), (2, np.array([0, 2**31, 1], "<u4").tobytes())]
    tokens = make_documents_df(spark, tokens, "doc_id bigint, token_ids binary")
    assert_rows(bpe.decode(tokens, vocab_path), [(1, ""), (2, '!"')])


def test_rejects_unsupported_vocabulary(spark, tmp_path):
    spec = json.loads(Path(bpe.vocabulary_path("byte_bpe_50k.json")).read_bytes())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"decoder": {"type": "Metaspace"}})
    )
    with pytest.raises(ValueError, match="supported"):
        bpe.encode(make_documents_df(spark, []), str(tmp_path / "other.json"))
