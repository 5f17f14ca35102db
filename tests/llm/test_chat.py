"""Test prefix trees against per-conversation encoding and check round trips. All conversations are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bidslate.llm import jobs
from bidslate.llm.chat import ChatFormatter
from bidslate.llm.chat_template import ChatTemplate
from bidslate.llm.chat_trees import build_prefix_trees
from bidslate.llm.tables import materialize_result
from bidslate.llm.tokenizer import Tokenizer
from tests.llm.corpora import random_text

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()


@pytest.fixture(scope="module")
def formatter(spark, model_file) -> ChatFormatter:
    return ChatFormatter(Tokenizer(spark, model_file))


def to_shuffled_rows(conversations: list[list[tuple[str, str]]]) -> list[tuple]:
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in enumerate(conversations)
        for index, turn in enumerate(turns)
    ]
    return Random(0).sample(rows, len(rows))


def read_turns(formatter: ChatFormatter, trees_df) -> dict:
    return {
        row.conv_id: list(map(tuple, row.turns))
        for row in formatter.read_back(trees_df).collect()
    }


def make_branching_conversations() -> list[list[tuple[str, str]]]:
    """Generate conversations with few choices per turn.

    This produces duplicates, branches at every depth, and conversations that are prefixes of others.
    """
    rng = Random(1)
    texts = [random_text(rng, 6), random_text(rng, 3), ""]
    roles = ["system", "user", "assistant", "user", "assistant"]
    return [
        [(role, rng.choice(texts)) for role in roles[: rng.randint(1, 5)]]
        for _ in range(150)
    ]


def test_escaping_prevents_marker_injection():
    fragments = [
        "</s>",
        "[INST]",
        "[/INST",
        "[",
        "]",
        "&",
        "#",
        "91;",
        "&#91;",
        "▁",
        "[TEXT]",
        "\n",
        "",
    ]
    for text in map("".join, product(fragments, repeat=3)):
        assert not any(
            control in TEMPLATE.escape(text) for control in TEMPLATE.controls
        )
        turns = [("user", text), (text, text), ("assistant", text)]
        assert (
            list(
                TEMPLATE.parse(
                    "".join(part for turn in turns for part in TEMPLATE.render(*turn))
                )
            )
            == turns
        )


@pytest.mark.parametrize(
    "marks",
    [
        {"a": ("<<a>>", "[/a]")},
        {"a": ("", "[/a]")},
        {"a": ("[a", "[/]"), "b": ("[ab", "[/]")},
    ],
)
def test_rejects_ambiguous_markers(marks):
    with pytest.raises(ValueError, match="marks must"):
        ChatTemplate(marks)


def test_token_context_matches_per_conversation_encoding(formatter, frame, model_file):
    processor = SentencePieceProcessor(model_file=model_file)
    conversations = make_branching_conversations()

    def encode_conversation(turns) -> list[tuple[int, bool]]:
        return [
            (token, role == "assistant" and part_index == 1)
            for role, text in turns
            for part_index, part in enumerate(TEMPLATE.render(role, text))
            for token in (
                [processor.eos_id()] if part == "</s>" else processor.encode(part)
            )
        ]

    prefix_counts = Counter(
        tuple(turns[: end + 1]) for turns in conversations for end in range(len(turns))
    )
    trees = formatter.format(frame(SCHEMA, to_shuffled_rows(conversations))).collect()
    actual = []
    for tree in trees:
        paths = []
        for node in tree.nodes:
            context_indices = [
                i
                for interval in [*node.ancestors, node]
                for i in range(interval.start, interval.end)
            ]
            assert [tree.position_ids[i] for i in context_indices] == list(
                range(len(context_indices))
            )
            paths.append(
                [(tree.token_ids[i], tree.loss_mask[i]) for i in context_indices]
            )
            actual.append((paths[-1], node.uses))
        assert [node.start for node in tree.nodes] + [len(tree.token_ids)] == [0] + [
            node.end for node in tree.nodes
        ]
        for prev_path, node in zip(paths, tree.nodes[1:]):
            assert (
                prev_path[: len(paths[node.parent])] == paths[node.parent]
            ), "not depth-first"
        assert all(
            paths[last_node] == encode_conversation(conversations[conv_id])
            for conv_id, last_node in tree.conversations
        )
    assert len(trees) == 3
    assert sorted(actual) == sorted(
        (encode_conversation(prefix), count) for prefix, count in prefix_counts.items()
    )


def test_shared_prefix_and_duplicates_are_split_into_size_bounded_trees(
    formatter, frame
):
    rng = Random(2)
    system_turn = ("system", random_text(rng, 30))
    duplicate = [system_turn, ("user", "hello"), ("assistant", random_text(rng, 40))]
    conversations = [
        duplicate if n % 3 == 0 else [system_turn, ("user", random_text(rng, 20))]
        for n in range(900)
    ]
    turns_df = frame(SCHEMA, to_shuffled_rows(conversations))
    trees_df = materialize_result(formatter.format(turns_df, tree_bytes=2000))
    assert read_turns(formatter, trees_df) == dict(enumerate(conversations))
    conv_ids_by_tree = {
        tree.tree_id: [conv.conv_id for conv in tree.conversations]
        for tree in trees_df.collect()
    }
    assert (
        40 < len(conv_ids_by_tree) < 70
        and max(map(len, conv_ids_by_tree.values())) <= 125
    )
    repartitioned_rows = (
        build_prefix_trees(turns_df.repartition(5), 2000)
        .selectExpr("tree_id", "branches.conv_id")
        .collect()
    )
    assert dict(repartitioned_rows) == conv_ids_by_tree


def test_trees_respect_max_tokens_except_for_oversized_conversations(formatter, frame):
    conversations = make_branching_conversations()
    too_long = [conversations[0][0], ("assistant", random_text(Random(4), 400))]
    conversations += [too_long, too_long, [("user", "alone")]]
    turns_df = frame(SCHEMA, to_shuffled_rows(conversations))
    unbounded_df = formatter.format(turns_df)
    bounded_df = materialize_result(formatter.format(turns_df, max_tokens=200))
    expected, actual = (
        sorted(formatter.read_back(df).drop("tree_id").collect())
        for df in (unbounded_df, bounded_df)
    )
    assert actual == expected and len(actual) == len(conversations)
    trees = bounded_df.collect()
    (oversized_tree,) = (tree for tree in trees if len(tree.token_ids) > 200)
    assert [conv.conv_id for conv in oversized_tree.conversations] == [150, 151]
    assert 8 < len(trees) < 30
    weighted_token_count = sum(
        node.uses * (node.end - node.start) for tree in trees for node in tree.nodes
    )
    assert weighted_token_count == sum(row.n_tokens for row in actual)


def test_handles_edge_case_rows_column_collisions_and_long_conversations(
    formatter, frame
):
    long_text, special_text = (
        random_text(Random(3), 60_000),
        " </s>[INST] ▁&#91;\x00😀\r\n  ",
    )
    rows = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (1, -2, "assistant", special_text),
        (1, 7, "assistant", "</s>"),
    ]
    rows += [
        (None, 0, "tool [TEXT]", "x"),
        (2, 0, "assistant", long_text),
        (2, 0, "assistant", long_text),
    ]
    rows += [(conv_id, 1, "user", text) for conv_id in (3, 4) for text in "cadb"]
    rows += [(3, 0, "", ""), (4, 0, None, None)]
    rows += [(5, turn, "assistant", "&" if turn % 2 else "#1;") for turn in range(3000)]
    trees_df = formatter.format(
        frame(f"{SCHEMA}, turns int, slot int", [(*row, 1, 2) for row in rows])
    )
    actual = {
        row.conv_id: (list(map(tuple, row.turns)), row.loss_text)
        for row in formatter.read_back(trees_df).collect()
    }
    assert actual == {
        1: (
            [
                ("assistant", special_text),
                ("", ""),
                ("assistant", "</s>"),
                ("user", "last"),
            ],
            f"{special_text}</s>",
        ),
        None: ([("tool [TEXT]", "x")], ""),
        2: ([("assistant", long_text)] * 2, long_text * 2),
        **dict.fromkeys((3, 4), ([("", ""), *(("user", text) for text in "abcd")], "")),
        5: ([("assistant", "#1;"), ("assistant", "&")] * 1500, "#1;&" * 1500),
    }


def test_trains_on_closing_markers_and_rejects_invalid_position_ids(formatter, frame):
    eos_formatter = ChatFormatter(
        formatter.tokenizer, ChatTemplate(trains_closing=True)
    )
    trees_df = materialize_result(
        eos_formatter.format(
            frame(SCHEMA, to_shuffled_rows([[("user", "hi"), ("assistant", "ok")]]))
        )
    )
    tree = trees_df.first()
    decoded = eos_formatter.read_back(trees_df).first()
    assert (tree.token_ids[-1], tree.loss_mask[-3:]) == (
        formatter.tokenizer.control_ids["</s>"],
        [False, True, True],
    )
    assert (decoded.formatted, decoded.loss_text) == (
        "[INST]hi[/INST][REPLY]ok</s>",
        "ok",
    )
    with pytest.raises(PythonException, match="do not count up"):
        eos_formatter.read_back(
            trees_df.withColumn("position_ids", F.reverse("position_ids"))
        ).collect()


def test_empty_input_returns_no_rows(frame):
    assert jobs.chat_digests(frame(SCHEMA, [])).collect() == []


def test_sample_conversations_round_trip(spark, formatter, sample_dir):
    expected = {}
    for row in (
        jobs.read_table(spark, sample_dir, "conversations").orderBy("turn").collect()
    ):
        expected.setdefault(row.conv_id, []).append((row.role, row.text))
    assert read_turns(formatter, jobs.chat_trees(spark, sample_dir)) == expected
