import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from rosterloom.llm import queries
from rosterloom.llm.bpe import vocabulary_path
from rosterloom.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from tests.helpers import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.llm.samples import read_document_rows

PIECE_COLUMNS = "doc_id", "piece", "start", "length"


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_VOCABULARY))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 1], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def sequence_lengths(packed_df):
    lengths = Counter()
    placements = packed_df.select("sequence_id", "offset", "length").collect()
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return lengths


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 12)

    def apply_placement(gaps, target, length):
        return [gap - length * (i == target) for i, gap in enumerate(gaps)]

    rng, packer, gaps = random.Random(0), SumOfSquaresPacker(12), []
    for length in rng.choices(range(1, 13), k=300):
        gaps = [*gaps[: packer.sequences], 12]
        min_cost = min(
            sum_of_squares(apply_placement(gaps, i, length))
            for i, gap in enumerate(gaps)
            if gap >= length
        )
        sequence_id, offset = packer.place(length)
        assert offset == 12 - gaps[sequence_id] <= 12 - length
        gaps = apply_placement(gaps, sequence_id, length)
        assert sum_of_squares(gaps) == min_cost
    with pytest.raises(ValueError, match="13 tokens"):
        packer.place(13)


def test_packed_pieces_query_packs_all_tokens_near_optimally(spark, sample_dir):
    packed_df = queries.packed_pieces(spark, sample_dir)
    pieces = reference_pieces(read_document_rows(sample_dir), 4096)
    assert_rows(
        packed_df.select(*PIECE_COLUMNS, "ids_crc32"),
        [(*p[:4], zlib.crc32(p[4])) for p in pieces],
    )
    lengths = sequence_lengths(packed_df)
    assert max(lengths.values()) <= 4096
    assert len(lengths) <= 1.01 * math.ceil(lengths.total() / 4096)


def test_edge_case_rows_are_packed_in_shards_and_assembled(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (20, "a " * 7),
        (21, "a " * 8),
    ]
    rows.append((22, "a long text " * 2000))
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), vocabulary_path(queries.WORD_VOCABULARY), 8, 1
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 8, shard_pieces=300)
    assert_rows(
        packed_df.select(*PIECE_COLUMNS, "token_ids"), list(reference_pieces(rows, 8))
    )
    assert max(sequence_lengths(packed_df).values()) == 8
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.token_ids[4 * piece.offset :].startswith(piece.token_ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        assert piece.shard == "extra"
