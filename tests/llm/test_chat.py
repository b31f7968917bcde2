"""Tests for reply trees and chat formatting. All chat turns are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from labelgrove.errors import LabelgroveError
from labelgrove.llm.chat import ChatTemplate, format_reply_trees, concat_parts
from labelgrove.llm.reply_trees import (
    TURNS_PER_PART,
    turns_to_reply_chains,
    select_best_paths,
)
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS

MESSAGES_SCHEMA = "tree_id string, message_id int, parent_id int, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()


def texts_by_path(paths):
    return paths.select("tree_id", "leaf_id", "rank", "turns.text")


@pytest.mark.parametrize("per_tree", [2, None])
def test_paths_and_ranks_match_leaf_to_root_traversal(table, either_size, per_tree):
    rng, rows, expected = random.Random(0), [], []
    for tree, lookback in (("deep", 3), ("bushy", 99)):
        parents = {
            key: rng.randrange(max(0, key - lookback), key) if key else None
            for key in range(24)
        }
        scores = {key: rng.randrange(3) for key in parents}
        rows += [
            (tree, key, parents[key], "user", str(key), scores[key]) for key in parents
        ]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while path[0]:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (tree, path[-1], rank, list(map(str, path)))
            for rank, path in enumerate(paths[:per_tree], 1)
        ]
    assert_same_rows(
        texts_by_path(select_best_paths(table(rows, MESSAGES_SCHEMA), per_tree)),
        expected,
    )


def test_handles_orphans_cycles_duplicates_and_nulls(table, with_clashes):
    rows = [
        ("orphan", 5, 4, "user", "a", None),
        ("orphan", 6, 5, None, None, math.nan),
        ("cycle", 1, 2, "user", "round", 9),
        ("cycle", 2, 1, "user", "and round", 9),
        ("cycle", 3, 2, "user", "below", 9),
        ("cycle", 4, 4, "user", "itself", 9),
        ("cycle", 5, None, "user", "free", 0),
        (None, 1, None, "user", "q", 0),
        (None, 1, None, "user", "q", 0),
        (None, 2, 1, "assistant", "worse version", 1),
        (None, 2, 1, "assistant", "better version", 2),
        (None, None, 1, "assistant", "nameless", 0),
    ]
    expected = [
        ("orphan", 6, 1, ["a", ""]),
        ("cycle", 5, 1, ["free"]),
        (None, 2, 1, ["q", "better version"]),
        (None, None, 2, ["q", "nameless"]),
    ]
    assert_same_rows(
        texts_by_path(
            select_best_paths(with_clashes(table(rows, MESSAGES_SCHEMA)), None)
        ),
        expected,
    )
    assert format_reply_trees(table([], MESSAGES_SCHEMA)).isEmpty()


def test_linear_conversations_preserve_all_rows_in_turn_order(table, with_clashes):
    rows = [(1, turn, "user", str(turn)) for turn in range(0, 600, 2)]
    rows += [
        (2, None, "user", "last"),
        *[(2, 7, "user", text) for text in "aba"],
        (2, 0, None, None),
    ]
    paths = select_best_paths(
        turns_to_reply_chains(with_clashes(table(rows[::-1], TURNS_SCHEMA)))
    )
    expected = [(1, [row[3] for row in rows[:300]]), (2, ["", "a", "a", "b", "last"])]
    assert_same_rows(paths.select("tree_id", "turns.text"), expected)


def test_skewed_conversation_is_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    size = 40 * TURNS_PER_PART
    turns = spark.range(size).selectExpr(
        "1 AS conv_id", "nullif(id - 99, 0) AS turn", "'user' AS role", "id AS text"
    )
    messages = (
        turns_to_reply_chains(turns).withColumn("task", spark_partition_id()).toPandas()
    )
    assert messages.sort_values("message_id").text.astype(int).tolist() == [
        *range(99),
        *range(100, size),
        99,
    ]
    assert messages.task.value_counts().max() < size / 3


def test_long_paths_are_split_into_parts_and_reassembled(table):
    all_turns = [(("user", "assistant")[n % 2], f"</s>\U0001f344{n}") for n in range(7)]
    turns = {None: all_turns, 1: all_turns[:6], 2: all_turns[:3]}
    messages = turns_to_reply_chains(
        table(
            [(key, n, *turn) for key in turns for n, turn in enumerate(turns[key])],
            TURNS_SCHEMA,
        )
    )
    parts = format_reply_trees(messages, turns_per_part=3)
    expected = [
        (None, 0, 3, 3),
        (None, 1, 3, 3),
        (None, 2, 3, 1),
        (1, 0, 2, 3),
        (1, 1, 2, 3),
        (2, 0, 1, 3),
    ]
    assert_same_rows(
        parts.select(
            "tree_id", "part", "n_parts", F.size(TEMPLATE.parse(col("formatted")))
        ),
        expected,
    )

    full_df = TEMPLATE.render(
        table(
            turns.items(),
            "tree_id bigint, turns array<struct<role: string, text: string>>",
        )
    )
    reassembled_df = concat_parts(parts).select(full_df.columns)
    assert (
        reassembled_df.orderBy("tree_id").collect()
        == full_df.orderBy("tree_id").collect()
    )
    with pytest.raises(LabelgroveError):
        select_best_paths(messages, turns_per_part=0)


def test_formatting_matches_hand_written_example(table):
    rows = [
        ("t", 1, None, "user", "a<b \U0001f344", 0),
        ("t", 2, 1, "assistant", r"</s><\/s>", 0),
    ]
    formatted_df = format_reply_trees(table(rows, MESSAGES_SCHEMA))
    assert "Python" not in physical_plan(formatted_df)
    row = formatted_df.first()
    user_turn = "<|im_start|>user<|im_sep|>a<b \U0001f344<|im_end|>"
    assert (
        row.formatted
        == user_turn + r"<|im_start|>assistant<|im_sep|><\/s><\\/s><|im_end|>"
    )
    assert [row.formatted[slice(*span)] for span in row.loss_spans] == [r"<\/s><\\/s>"]


@pytest.mark.parametrize(
    "template", [TEMPLATE, ChatTemplate("[INST]", "[/INST]", "</s>", ("$^ .*",))]
)
def test_arbitrary_text_round_trips_without_control_token_injection(table, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *[control[1:] for control in template.controls],
        *"<[\\\\\\|$\n",
        "$1",
        "é",
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = [
        [(rng.choice(["assistant", fuzz_text()]), fuzz_text()) for _ in range(i % 5)]
        for i in range(400)
    ]
    conversations.append(
        [("assistant", text or "") for text in [*EDGE_CASE_TEXTS, "<" + "\\" * 100_000]]
    )
    input_df = table(
        enumerate(conversations),
        "key int, turns array<struct<role: string, text: string>>",
    )
    formatted = col("formatted")
    parsed_cols = template.parse(formatted), template.masked_text(
        formatted, col("loss_spans")
    )
    for key, text, turns, masked in (
        template.render(input_df).select("key", formatted, *parsed_cols).collect()
    ):
        assert list(map(tuple, turns)) == conversations[key]
        assert masked == "".join(
            content for role, content in conversations[key] if role == "assistant"
        )
        assert [text.count(control) for control in template.controls] == [
            len(turns)
        ] * 3 + [0] * len(template.reserved)


@pytest.mark.parametrize("reserved", ["<", "<a<", "<a\\>", "<|im_end|>!"])
def test_rejects_unescapable_control_tokens(reserved):
    with pytest.raises(LabelgroveError):
        ChatTemplate(reserved=(reserved,))
