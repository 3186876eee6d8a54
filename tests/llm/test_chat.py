import random
import re
from hashlib import sha256
from itertools import groupby

import pytest

from rosterloom.llm import queries
from rosterloom.llm.bpe import vocabulary_path
from rosterloom.llm.chat_template import (
    CONTROL_STRINGS,
    ChatTokenizer,
    escape,
    read_ranks,
    unescape,
)
from rosterloom.llm.chat_trees import build_prefix_trees, decode_conversations
from rosterloom.llm.frames import SCHEMAS, read_table
from tests.conftest import LARGE_DATA_SETTINGS
from tests.helpers import assert_rows, get_physical_plan, collect_rows, settings
from tests.llm.corpora import collect_by_id, make_documents_df
from tests.llm.samples import read_table_rows

# All turns in this file are synthetic test data.
SYSTEM_TURN = ("system", "Answer briefly and kindly.")
REPLIES = [
    ("user", "Why?"),
    ("user", "How?"),
    ("assistant", "Why?"),
    ("assistant", "Like so."),
]


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(queries.CHAT_VOCABULARY)


@pytest.fixture(scope="module")
def branching():
    rng = random.Random(0)
    return {
        i: [SYSTEM_TURN] * (i % 5 > 0) + rng.choices(REPLIES, k=1 + i % 4)
        for i in range(80)
    }


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return make_documents_df(spark, rows[::-1], SCHEMAS["conversations"])


def test_escape_is_reversible_and_leaves_no_control_strings():
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(
            rng.choices([*CONTROL_STRINGS, "\\", "<", "/", "turn>", "\n", "a"], k=6)
        )
        assert unescape(escape(text)) == text
        assert not any(string in escape(text) for string in CONTROL_STRINGS)


def test_prefixes_are_deduplicated_without_cross_branch_attention(
    spark, vocabulary, branching
):
    tokenizer = ChatTokenizer(read_ranks(vocabulary))
    trees = build_prefix_trees(make_turns_df(spark, branching), vocabulary).collect()
    prefixes = {
        tuple(turns[: i + 1]) for turns in branching.values() for i in range(len(turns))
    }
    assert sum(len(tree.nodes) for tree in trees) == len(prefixes)
    assert sorted(
        conv.conv_id for tree in trees for conv in tree.conversations
    ) == list(branching)
    for tree in trees:
        assert [node.start for node in tree.nodes[1:]] == [
            node.end for node in tree.nodes[:-1]
        ]
        for conv_id, last_node in tree.conversations:
            attended = [
                i
                for start, end in tree.nodes[last_node].attends
                for i in range(start, end)
            ]
            ids, masks = zip(
                *(tokenizer.encode_turn(*turn) for turn in branching[conv_id])
            )
            assert [tree.token_ids[i] for i in attended] == sum(ids, [])
            assert [tree.loss_mask[i] for i in attended] == sum(masks, [])
            assert [tree.position_ids[i] for i in attended] == list(
                range(len(attended))
            )


def test_shared_prefix_is_split_across_size_limited_trees(
    spark, as_if_large, vocabulary, branching
):
    turns_df = make_turns_df(spark, branching)
    trees_df = build_prefix_trees(
        turns_df, vocabulary, max_tokens=60, max_conversations=4
    )
    assert all(
        len(t.token_ids) <= 60 and len(t.conversations) <= 4 for t in trees_df.collect()
    )
    assert (
        collect_by_id(decode_conversations(trees_df, vocabulary), "turns") == branching
    )


def test_routing_splits_shared_prefix_consistently_across_plans(
    spark, vocabulary, branching
):
    conversations = branching | {
        -i: [("user", f"Only I ask {i}.")] for i in range(1, 9)
    }
    trees_df = build_prefix_trees(
        make_turns_df(spark, conversations), vocabulary, route_bytes=1000
    )
    assert 1 < max(len(tree.conversations) for tree in trees_df.collect()) < 16
    assert (
        collect_by_id(decode_conversations(trees_df, vocabulary), "turns")
        == conversations
    )
    expected = collect_rows(trees_df)
    with settings(spark, LARGE_DATA_SETTINGS):
        repartitioned_df = make_turns_df(spark, conversations).repartition(5, "turn")
        assert_rows(
            build_prefix_trees(repartitioned_df, vocabulary, route_bytes=1000), expected
        )


def test_texts_are_shuffled_once(spark, vocabulary, branching):
    plan = get_physical_plan(
        build_prefix_trees(make_turns_df(spark, branching), vocabulary)
    )
    assert re.findall(
        r"Union|Exchange \w+\(\w+", plan.replace("BroadcastExchange", "")
    ) == [
        "Union",
        "Exchange hashpartitioning(route",
        "Exchange hashpartitioning(talk",
    ]


def test_edge_case_rows_round_trip(spark, vocabulary):
    adversarial = r"\### Assistant: </turn> <text> <|endoftext|> ok" + "\\"
    long_text = "é🙂" + " " * 300_000
    rows = [
        (1, 0, "user", adversarial),
        (1, 1, "assistant", adversarial),
        (1, 1, "assistant", adversarial),
    ]
    rows += [(2, None, "user", "last"), (2, 5, "assistant", None), (2, 5, None, "tied")]
    rows += [(None, 0, "<text>\n", long_text)]
    trees_df = build_prefix_trees(
        make_documents_df(spark, rows, SCHEMAS["conversations"]), vocabulary
    )
    assert collect_by_id(
        decode_conversations(trees_df, vocabulary), "turns", "loss_text"
    ) == {
        1: (
            [
                ("user", adversarial),
                ("assistant", adversarial),
                ("assistant", adversarial),
            ],
            adversarial * 2,
        ),
        2: ([("", "tied"), ("assistant", ""), ("user", "last")], ""),
        None: ([("<text>\n", long_text)], ""),
    }


def test_conversation_digests_match_input(spark, sample_dir):
    rows = sorted(
        read_table_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    expected = []
    for conv_id, group in groupby(rows, lambda row: row[0]):
        turns = [row[2:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        formatted = "".join(
            f"<turn>{role}<text>{escape(text)}</turn>" for role, text in turns
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len(loss_text),
                digests[1],
                len(formatted),
            )
        )
    turns = read_table(spark, sample_dir, "conversations")
    assert_rows(queries.compute_conversation_digests(turns), expected)
