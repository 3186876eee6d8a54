"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with a gap (remaining capacity) of exactly g tokens. Each
piece is placed to minimize the sum of N(g) squared. This keeps gaps of every size available, so
later pieces can find an exact fit.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from rosterloom.llm.batches import Batches, map_batches
from rosterloom.llm.bpe import ID_BYTES, LibraryCodec, encode
from rosterloom.llm.frames import materialize
from rosterloom.operators.skew import get_shuffle_partitions

# Each shard leaves one partially filled sequence, which is one in thousands at this shard size.
PIECES_PER_SHARD = 16_000
_NO_SEQUENCE = 2**30
_PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint"


class SumOfSquaresPacker:
    """Online bin packer that tracks open sequences by remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self._with_gap = defaultdict(list)
        # Change in the sum of squares when a sequence leaves or enters each gap size. Gap
        # ``capacity`` (a new sequence) and gap 0 (a full sequence) do not contribute.
        self._leaving = np.r_[np.full(capacity, _NO_SEQUENCE), 0].astype(np.int32)
        self._entering = np.r_[0, np.ones(capacity)].astype(np.int32)

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence ID and offset, breaking ties by best fit."""
        if not 1 <= length <= self.capacity:
            raise ValueError(f"a piece has {length} tokens, not 1 to {self.capacity}")
        cost_deltas = self._leaving[length:] + self._entering[:-length]
        gap = length + int(cost_deltas.argmin())
        if gap == self.capacity:
            sequence_id, self.sequences = self.sequences, self.sequences + 1
        else:
            sequence_id = self._with_gap[gap].pop()
            self._recount(gap)
        if gap > length:
            self._with_gap[gap - length].append(sequence_id)
            self._recount(gap - length)
        return sequence_id, self.capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._with_gap[gap])
        self._leaving[gap] = 1 - 2 * count if count else _NO_SEQUENCE
        self._entering[gap] = 2 * count + 1


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and the packed ``token_ids``.
    Null or empty text yields one piece with only ``end_id``. Duplicate rows yield duplicate pieces.
    """
    terminated_ids = concat(
        "token_ids", lit(end_id.to_bytes(ID_BYTES, "little"))
    ).alias("ids")
    tokens = encode(docs, vocabulary, codec=LibraryCodec).select(
        "doc_id", terminated_ids
    )
    starts = sequence(lit(0), F.length("ids") - 1, lit(capacity * ID_BYTES))
    pieces = transform(
        starts, lambda start: substring("ids", start + 1, capacity * ID_BYTES)
    )
    return tokens.select(
        "doc_id", posexplode(pieces).alias("piece", "token_ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("token_ids") / ID_BYTES).cast("bigint").alias("length"),
        "token_ids",
    )


def _pack_shards(capacity: int, shards: int, batches: Batches) -> Iterator[list]:
    current_shard = packer = None
    for batch in batches:
        placements = []
        for shard, length in zip(
            batch["shard"].to_pylist(), batch["length"].to_pylist()
        ):
            if shard != current_shard:
                current_shard = shard
                packer = SumOfSquaresPacker(capacity)
            sequence_id, offset = packer.place(length)
            placements.append((sequence_id * shards + shard, offset))
        yield [batch["row"], *zip(*placements)]


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece to a sequence, adding or replacing ``sequence_id`` and ``offset``.

    Each piece's ``length`` must be from 1 to ``capacity``; pieces with null or zero length are
    dropped. Pieces are hash-partitioned into shards of about ``shard_pieces``, and each shard is
    packed by one task in descending length order. The result is independent of input order.
    """
    rows = pieces.filter(col("length") > 0).select("length", struct("*").alias("row"))
    rows = materialize(rows.withColumn("checksum", xxhash64("row")))
    num_shards = max(math.ceil(rows.count() / shard_pieces), 1)
    sorted_rows = (
        rows.withColumn("shard", pmod("checksum", lit(num_shards)).cast("int"))
        .repartitionById(max(num_shards, get_shuffle_partitions(rows)), "shard")
        .sortWithinPartitions("shard", desc("length"), "checksum")
    )
    schema = StructType([rows.schema["row"], *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    placements = map_batches(
        sorted_rows, partial(_pack_shards, capacity, num_shards), schema
    )
    row = placements.row.withField("sequence_id", col("sequence_id"))
    return placements.select(
        row.withField("offset", col("offset")).alias("row")
    ).select("row.*")


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its packed ``token_ids``, doc IDs and piece offsets."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    tokens = aggregate("pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        placements.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            tokens.alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
