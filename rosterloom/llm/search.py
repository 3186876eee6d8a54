"""Exact top-k BM25 search over a sharded inverted index.

Shards are built within each partition, without a shuffle. Document frequencies and the mean
document length are computed over the whole corpus and sent with the queries, so scores are
comparable across shards and merging their top hits is exact. Queries are broadcast in blocks of
bounded size.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    inline,
    lit,
    log1p,
    posexplode,
    sort_array,
    spark_partition_id,
)

from rosterloom.llm.arrays import (
    PackedTexts,
    to_list_array,
    counts_to_offsets,
    run_start_mask,
    term_hashes,
)
from rosterloom.llm.batches import Batches, map_batches, split_batches
from rosterloom.llm.frames import (
    LAST_ID,
    document_key,
    to_doc_id,
    materialize,
    stored_briefly,
    to_valid_utf8,
)
from rosterloom.llm.wand import (
    SCORE_QUANTUM,
    Bm25Params,
    Queries,
    IndexShard,
    TopK,
    build_shard,
    search_shard,
)
from rosterloom.operators.ordering import with_running_aggregate
from rosterloom.operators.skew import salted_join
from rosterloom.sources.tables import create_empty_df

SHARD_BYTES, BLOCK_TERMS = 8 << 20, 2_000_000
_LISTS_PER_MERGE = 1024
_INDEX_SCHEMA = (
    "docs array<bigint>, lengths array<bigint>, terms array<bigint>, frequencies array<int>, "
    "postings binary, counts binary"
)
# ``loss`` is the negated score, so an ascending sort orders hits by highest score, then by ID.
_HITS_SCHEMA = "query bigint, hits array<struct<loss: double, doc: bigint>>"


def _build_index_shards(shard_bytes: int, batches: Batches) -> Iterator[list]:
    for batch in split_batches(batches, "text", shard_bytes):
        hashes, offsets = zip(
            *(term_hashes(chunk["text"]) for chunk in split_batches([batch], "text"))
        )
        lengths = np.concatenate(list(map(np.diff, offsets)))
        shard = build_shard(
            batch["doc"].to_numpy(),
            PackedTexts(np.concatenate(hashes), counts_to_offsets(lengths)),
        )
        list_columns = [
            to_list_array(values, np.array([0, len(values)])) for values in shard[:4]
        ]
        yield [
            *list_columns,
            *([values.astype("<i4").tobytes()] for values in shard[4:]),
        ]


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build an inverted index from ``doc_id`` and ``text``, one row per ``shard_bytes`` of text.

    Terms are lowercased runs of letters, marks and digits, stored as 64-bit hashes. Every input row
    counts as a document, including duplicates, and null text is treated as empty. Persist the index
    before searching it.
    """
    texts_df = docs.select(document_key()[0], to_valid_utf8())
    return map_batches(
        texts_df, partial(_build_index_shards, shard_bytes), _INDEX_SCHEMA
    )


def _extract_query_terms(batches: Batches) -> Iterator[list]:
    for batch in split_batches(batches, "text"):
        hashes, offsets = term_hashes(batch["text"])
        yield [
            np.repeat(batch["query"].to_numpy(), np.diff(offsets)),
            hashes.view(np.int64),
        ]


def _with_idf(terms_df: DataFrame, index: DataFrame, num_docs: int) -> DataFrame:
    frequencies_df = index.select(inline(arrays_zip("terms", "frequencies"))).toDF(
        "term", "frequency"
    )
    doc_freq = F.sum("frequency")
    idf = log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    return salted_join(
        terms_df, frequencies_df.groupBy("term").agg(idf), ["term"], ["query"]
    )


def _split_query_ranges(
    terms_df: DataFrame, k: int, block_terms: int
) -> list[tuple[int, int]]:
    """Split query IDs into inclusive ranges of bounded size.

    Each range has at most ``block_terms`` terms and hits, excluding those of its first query.
    """
    counts_df = terms_df.groupBy("query").count()
    totals_df = with_running_aggregate(
        counts_df, [], ["query"], F.sum, col("count") + k, "total"
    )
    blocks = totals_df.groupBy(floor(col("total") / block_terms))
    return sorted(
        row[1:] for row in blocks.agg(F.min("query"), F.max("query")).collect()
    )


def _pack_queries(terms: pa.Table) -> tuple:
    """Pack one block of query terms into the fields of :class:`Queries`."""
    query_ids, hashes, idf = (
        terms[name].to_numpy() for name in ("query", "term", "idf")
    )
    unique_terms, first_indices, slots = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    order = np.lexsort((slots, query_ids))
    starts = np.flatnonzero(run_start_mask(query_ids[order]))
    offsets = np.r_[starts, len(order)]
    return (
        query_ids[order[starts]],
        offsets,
        slots[order].astype(np.int32),
        unique_terms,
        idf[first_indices],
    )


def _search_shards(
    block: Broadcast, bm25: Bm25Params, k: int, batches: Batches
) -> Iterator[list]:
    queries = Queries(*block.value)
    # Share thresholds across the task's shards so that pruning improves with each shard.
    top_k = TopK(len(queries.ids), k)
    for batch in batches:
        for row in zip(*batch.columns):
            list_fields = (cell.values.to_numpy() for cell in row[:4])
            binary_fields = (np.frombuffer(cell.as_buffer(), "<i4") for cell in row[4:])
            search_shard(IndexShard(*list_fields, *binary_fields), queries, bm25, top_k)
    is_hit = top_k.scores > 0
    hits = pa.StructArray.from_arrays(
        [-top_k.scores[is_hit], top_k.docs[is_hit]], ["loss", "doc"]
    )
    yield [queries.ids, to_list_array(hits, counts_to_offsets(is_hit.sum(axis=1)))]


def _get_global_top_k(
    index: DataFrame, terms_df: DataFrame, bm25: Bm25Params, k: int
) -> DataFrame:
    block = index.sparkSession.sparkContext.broadcast(_pack_queries(terms_df.toArrow()))
    hits_df = map_batches(
        index.select(*IndexShard._fields),
        partial(_search_shards, block, bm25, k),
        _HITS_SCHEMA,
    )
    top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    # Aggregate in two stages so that no query collects the hits from all tasks at once.
    hits_df = hits_df.withColumn(
        "bundle", floor(spark_partition_id() / _LISTS_PER_MERGE)
    )
    merged_df = materialize(
        hits_df.groupBy("query", "bundle").agg(top_hits).groupBy("query").agg(top_hits)
    )
    block.destroy()
    return merged_df


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Find the top ``k`` documents in a persisted index for each ``query_id`` and its full ``text``.

    Returns ``query_id``, a 1-based ``rank``, ``doc_id`` and ``score``. Each distinct query term
    counts once, with IDF ln(1 + (N - n + 0.5) / (n + 0.5)). Ties are broken by ascending ID, nulls
    last. A document must share a term with the query to match, so a null or empty query has no
    hits. Rows with the same ``query_id`` form one query. ``block_terms`` limits the size of each
    broadcast.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    lengths_df = index.select(explode("lengths").alias("length"))
    num_docs, num_words = lengths_df.agg(count("*"), F.sum("length")).first()
    bm25 = Bm25Params((num_words or 1) / (num_docs or 1), k1, b)
    query_key = coalesce(col("query_id").cast("bigint"), lit(LAST_ID)).alias("query")
    texts_df = queries.select(query_key, to_valid_utf8())
    terms_df = map_batches(texts_df, _extract_query_terms, "query bigint, term bigint")
    with (
        stored_briefly(terms_df.distinct()) as terms_df,
        stored_briefly(
            _with_idf(terms_df, index, num_docs).sortWithinPartitions("query")
        ) as terms_df,
    ):
        block_results = [
            _get_global_top_k(
                index, terms_df.filter(col("query").between(*id_range)), bm25, k
            )
            for id_range in _split_query_ranges(terms_df, k, block_terms)
        ]
    hits_df = reduce(
        DataFrame.union,
        block_results,
        create_empty_df(index.sparkSession, _HITS_SCHEMA),
    )
    return hits_df.select("query", posexplode("hits")).select(
        to_doc_id("query").alias("query_id"),
        (col("pos") + 1).alias("rank"),
        to_doc_id("col.doc").alias("doc_id"),
        (-col("col.loss") * SCORE_QUANTUM).alias("score"),
    )
