"""Pack conversations into prefix trees so that shared leading turns are computed once.

Sorting conversations by their turns gives the depth-first order of their prefix tree, so each one
adds only the turns after its common prefix with the previous one. Position ids are relative to a
token's own conversation, and each turn lists the token spans it may attend to: its ancestors and
itself. With a causal mask restricted to those spans, a model processes every conversation exactly
as it would in isolation.

Conversations are first assigned to routes (partition keys) using only hashes. The texts are then
shuffled once. If the route table is too large to broadcast, only conversations with a shared first
turn are shuffled a second time.
"""

from collections.abc import Iterator
from functools import partial
from itertools import takewhile

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rosterloom.llm.batches import Batches, slice_by_size, map_batches
from rosterloom.llm.chat_template import (
    ChatTokenizer,
    parse_turns,
    read_ranks,
    unescape,
)
from rosterloom.llm.frames import LAST_ID, materialize, stored_briefly, to_valid_utf8
from rosterloom.operators.ordering import with_running_aggregate

_TREES_SCHEMA = (
    "token_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    "nodes array<struct<start: int, end: int, attends: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<conv_id: bigint, last_node: int>>"
)
_CONVERSATIONS_SCHEMA = (
    "conv_id bigint, turns array<struct<role: string, text: string>>, "
    "formatted string, loss_text string"
)
_TOKENS_PER_BATCH = 1 << 18
# Routing uses the hashes of at most this many leading turns, to keep rows small.
_MAX_ROUTING_TURNS = 8
# Sized to hold the text of a few full trees, so that route boundaries rarely split a tree.
ROUTE_BYTES = 1 << 18
# Fixed per-turn overhead, so that empty turns also count towards a route's size.
_TURN_BYTES = 32


class _PrefixTree:
    """Builds the columns of one tree, tracking the node path of the last conversation added."""

    def __init__(self):
        self.token_ids = []
        self.position_ids = []
        self.loss_mask = []
        self.nodes, self.conversations = [], []
        self._path = []

    def add(
        self, conv_id: int | None, shared: int, encoded_turns: list[tuple[list, list]]
    ) -> None:
        """Add a conversation whose first ``shared`` turns match the previous conversation."""
        del self._path[shared:]
        for ids, mask in encoded_turns[shared:]:
            start = len(self.token_ids)
            end = len(self.token_ids) + len(ids)
            attention_spans = list(self.nodes[self._path[-1]][2]) if self._path else []
            position = sum(
                span_end - span_start for span_start, span_end in attention_spans
            )
            is_contiguous = attention_spans and attention_spans[-1][1] == start
            attention_spans.append(
                (attention_spans.pop()[0] if is_contiguous else start, end)
            )
            self.token_ids += ids
            self.position_ids += range(position, position + len(ids))
            self.loss_mask += mask
            self._path.append(len(self.nodes))
            self.nodes.append((start, end, attention_spans))
        self.conversations.append((conv_id, self._path[-1]))

    def row(self) -> tuple:
        return (
            self.token_ids,
            self.position_ids,
            self.loss_mask,
            self.nodes,
            self.conversations,
        )


def _get_cached_tokenizer(shared: Broadcast) -> ChatTokenizer:
    # Workers reuse broadcast values across tasks, so each builds its tokenizer only once.
    if "tokens" not in shared.value:
        shared.value["tokens"] = ChatTokenizer(shared.value["ranks"])
    return shared.value["tokens"]


def _share(df: DataFrame, vocab_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast({"ranks": read_ranks(vocab_path)})


def _iter_trees(
    tokenizer: ChatTokenizer, max_tokens: int, max_conversations: int, batches: Batches
) -> Iterator[_PrefixTree]:
    tree = None
    current_route = None
    prev_turns = []
    encoded_turns = []
    for batch in batches:
        keys = batch["route"].to_pylist(), batch["conv_id"].to_pylist()
        for route, conv_id, arrow_turns in zip(*keys, batch["turns"]):
            if route != current_route:
                current_route, prev_turns = route, []
            turns = [(turn["role"], turn["text"]) for turn in arrow_turns.as_py()]
            prefix_len = sum(takewhile(bool, map(tuple.__eq__, turns, prev_turns)))
            encoded_turns[prefix_len:] = [
                tokenizer.encode_turn(*turn) for turn in turns[prefix_len:]
            ]
            num_new_tokens = sum(len(ids) for ids, _ in encoded_turns[prefix_len:])
            if (
                not prefix_len
                or (
                    num_new_tokens and len(tree.token_ids) + num_new_tokens > max_tokens
                )
                or len(tree.conversations) >= max_conversations
            ):
                if tree:
                    yield tree
                tree, prefix_len = _PrefixTree(), 0
            tree.add(conv_id, prefix_len, encoded_turns)
            prev_turns = turns
    if tree:
        yield tree


def _build_tree_batches(
    shared: Broadcast, max_tokens: int, max_conversations: int, batches: Batches
) -> Iterator[list]:
    rows, batch_size = [], 0
    for tree in _iter_trees(
        _get_cached_tokenizer(shared), max_tokens, max_conversations, batches
    ):
        rows.append(tree.row())
        batch_size += len(tree.token_ids) + len(tree.conversations)
        if batch_size >= _TOKENS_PER_BATCH:
            yield list(zip(*rows))
            rows, batch_size = [], 0
    if rows:
        yield list(zip(*rows))


def _assign_routes(rows: DataFrame, route_bytes: int) -> DataFrame:
    """Assign a ``route`` to each conversation (``talk``) that shares its first turn with another.

    Shuffles hashes rather than the turn texts.
    """
    digest = xxhash64("row.role", "row.text").alias("digest")
    turn = struct("row.unnumbered", "row.turn", "row.role", digest)
    leading_turns = F.slice(sort_array(collect_list("turn")), 1, _MAX_ROUTING_TURNS)
    convs = (
        rows.select("talk", turn.alias("turn"), octet_length("row.text").alias("size"))
        .groupBy("talk")
        .agg(
            leading_turns["digest"].alias("path"),
            F.sum(col("size") + _TURN_BYTES).alias("size"),
        )
        .withColumn("opening", col("path")[0])
    )
    with stored_briefly(convs) as convs:
        singleton_id = when(count("*") == 1, F.min("talk")).alias("talk")
        shared_prefix_convs = convs.join(
            convs.groupBy("opening").agg(singleton_id), "talk", "left_anti"
        )
        with_offsets = with_running_aggregate(
            shared_prefix_convs,
            ["opening"],
            ["path", "talk"],
            F.sum,
            col("size"),
            "end",
        )
        route = xxhash64("opening", floor(col("end") / route_bytes))
        return materialize(
            with_offsets.select("talk", route.alias("route")).hint("rebalance")
        )


def _partition_by_prefix(turns: DataFrame, route_bytes: int) -> DataFrame:
    """Collect ``turns`` per ``conv_id``, with each route's rows contiguous and sorted by turns."""
    sort_cols = [col("turn").isNull().alias("unnumbered"), "turn"]
    rows = turns.select(
        coalesce("conv_id", lit(LAST_ID)).alias("talk"),
        "conv_id",
        struct(*sort_cols, to_valid_utf8("role"), to_valid_utf8()).alias("row"),
    )
    routes = _assign_routes(rows, route_bytes)

    def collect_turns(join_type: str, key: str) -> DataFrame:
        grouped = (
            rows.join(routes, "talk", join_type)
            .repartition(key)
            .groupBy(key, "conv_id")
        )
        return grouped.agg(sort_array(collect_list("row")).alias("turns"))

    turn_hashes = transform("turns", lambda turn: xxhash64(turn.role, turn.text))
    routed = collect_turns("inner", "route").sortWithinPartitions(
        "route", turn_hashes, "conv_id"
    )
    return routed.union(collect_turns("left_anti", "talk"))


def build_prefix_trees(
    turns: DataFrame,
    vocab_path: str,
    max_tokens: int = 16_384,
    max_conversations: int = 1024,
    route_bytes: int = ROUTE_BYTES,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per prefix tree.

    Each tree has ``token_ids``, ``position_ids`` and a ``loss_mask``; ``nodes``, one per turn with
    its ``start``, ``end`` and the spans it ``attends`` to; and ``conversations``, each with its
    ``last_node``. ``vocab_path`` points to a tiktoken ranks file.

    A tree that would exceed ``max_tokens`` or ``max_conversations`` continues in a new tree that
    repeats the shared turns. Conversations with a very common first turn are split across tasks in
    routes of about ``route_bytes``. The result is independent of input order and partitioning. A
    single conversation is never split, so it must fit in a task's memory.

    A null role or text is treated as empty. Rows with a null ``turn`` sort last, ties are broken by
    role and text, and duplicate rows become repeated turns. Rows with a null ``conv_id`` form one
    conversation.
    """
    build_batches = partial(
        _build_tree_batches, _share(turns, vocab_path), max_tokens, max_conversations
    )
    return map_batches(
        _partition_by_prefix(turns, route_bytes), build_batches, _TREES_SCHEMA
    )


def _decode_tree_batches(shared: Broadcast, batches: Batches) -> Iterator[list]:
    tokenizer = _get_cached_tokenizer(shared)
    for batch in batches:
        token_counts, conv_counts = (
            batch[name].value_lengths() for name in ("token_ids", "conversations")
        )
        for row_slice in slice_by_size(
            np.multiply(token_counts, conv_counts, dtype=np.int64), _TOKENS_PER_BATCH
        ):
            rows = []
            for ids, mask, nodes, conversations in zip(*batch[row_slice].columns):
                ids = ids.values.to_numpy()
                mask = mask.values.to_numpy(zero_copy_only=False)
                for conv_id, last_node in map(dict.values, conversations.as_py()):
                    spans = nodes[last_node]["attends"].as_py()
                    indices = np.concatenate(
                        [np.arange(span["start"], span["end"]) for span in spans]
                    )
                    formatted = tokenizer.decode(ids[indices].tolist())
                    loss_text = unescape(
                        tokenizer.decode(ids[indices[mask[indices]]].tolist())
                    )
                    rows.append((conv_id, parse_turns(formatted), formatted, loss_text))
            yield list(zip(*rows))


def decode_conversations(trees: DataFrame, vocab_path: str) -> DataFrame:
    """Reconstruct each conversation by decoding the tokens its last turn attends to.

    Returns ``conv_id``, ``turns``, the ``formatted`` text, and ``loss_text``, the unescaped text
    selected by the loss mask.
    """
    projected = trees.select("token_ids", "loss_mask", "nodes", "conversations")
    return map_batches(
        projected,
        partial(_decode_tree_batches, _share(trees, vocab_path)),
        _CONVERSATIONS_SCHEMA,
    )
