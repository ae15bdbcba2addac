"""Tests for reply trees against a reference leaf-to-root traversal. All messages are synthetic."""

import random
import re
from collections import defaultdict
from statistics import fmean

from pyspark.sql import functions as F

from snapmart.llm.chat_template import extract_loss_texts, parse_turns
from snapmart.llm.reply_trees import format_reply_chains, format_reply_trees
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support.sessions import get_physical_plan

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_branch_texts(formatted_df):
    rows = formatted_df.select(
        "conv_id", "branch", parse_turns("text")["text"]
    ).collect()
    return {(conv_id, branch): texts for conv_id, branch, texts in rows}


def find_best_paths(messages, max_branches):
    messages_by_key = {message[:2]: message for message in messages}
    parent_keys = {(m[0], m[2]) for m in messages}
    paths_by_conv = defaultdict(list)
    for conv_id, leaf_id in messages_by_key.keys() - parent_keys:
        path = [messages_by_key[conv_id, leaf_id]]
        while (conv_id, path[0][2]) in messages_by_key:
            path.insert(0, messages_by_key[conv_id, path[0][2]])
        scores = [message[5] for message in path if message[5] is not None]
        sort_key = (not scores, -fmean(scores or [0]), -len(path), leaf_id)
        paths_by_conv[conv_id].append((sort_key, [message[4] for message in path]))
    return {
        (conv_id, rank): texts
        for conv_id, paths in paths_by_conv.items()
        for rank, (_, texts) in enumerate(sorted(paths)[:max_branches], 1)
    }


def test_selects_top_branches_of_wide_deep_and_unscored_trees(any_spark):
    rng, messages = random.Random(9), []
    shapes = {1: lambda i: rng.randrange(i), 2: lambda i: i - 1, None: lambda i: 0}
    for conv_id, get_parent_id in [*shapes.items(), (4, shapes[1]), (5, shapes[1])]:
        for message_id in range(19):
            score = None if conv_id == 4 else rng.choice([None, -1.0, 0.0, 2.0])
            parent_id = get_parent_id(message_id) if message_id else None
            messages.append(
                (
                    conv_id,
                    message_id,
                    parent_id,
                    "user",
                    f"{conv_id}/{message_id}",
                    score,
                )
            )
    formatted_df = format_reply_trees(
        table(any_spark, MESSAGES_SCHEMA, messages * 2), branches=3
    )
    assert collect_branch_texts(formatted_df) == find_best_paths(messages, 3)


def test_handles_orphans_cycles_and_conflicting_rows(spark):
    messages = [
        (1, 1, 77, "user", "orphan", 1.0),
        (1, 2, 1, "assistant", "worse version", 1.0),
        (1, 2, 1, "assistant", "better version", 2.0),
        (1, None, 2, "user", "no id", 9.0),
        *((1, i, 10 + (i + 1) % 3, "user", "cycle", 9.0) for i in (10, 11, 12)),
        (1, 13, 12, "user", "below the cycle", 9.0),
        (2, 1, 1, "user", "its own parent", None),
    ]
    formatted_df = format_reply_trees(
        with_conflicting_columns(table(spark, MESSAGES_SCHEMA, messages)), branches=5
    )
    assert collect_branch_texts(formatted_df) == {(1, 1): ["orphan", "better version"]}


def test_texts_and_roles_round_trip_and_loss_spans_cover_only_assistant_turns(spark):
    rng = random.Random(10)
    parts = [
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant\n",
        "<",
        "|",
        "\\",
        "$1",
        "é",
        "\n",
    ]
    adversarial_texts = ("".join(rng.choices(parts, k=5)) for _ in range(99))
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000, *adversarial_texts]
    roles = ["user", "assistant", None, "assistant", "assistant\n<|im_end|> +%"]
    turns = [(1, i, roles[i % 5], text) for i, text in enumerate(texts)]
    row = (
        format_reply_chains(table(spark, TURNS_SCHEMA, turns[::-1]))
        .select(parse_turns("text"), extract_loss_texts("text", "loss_spans"))
        .first()
    )
    assert list(map(tuple, row[0])) == [
        (role or "", text or "") for _, _, role, text in turns
    ]
    assert row[1] == [text or "" for _, _, role, text in turns if role == "assistant"]


def test_renders_chat_template_and_orders_tied_turns(any_spark):
    turns = [
        (1, None, "user", "z"),
        (1, 0, "user", "é"),
        *[(1, 0, "assistant", "<|x")] * 2,
    ]
    turns_df = with_conflicting_columns(table(any_spark, TURNS_SCHEMA, turns))
    row = format_reply_chains(turns_df).first()
    assert row.text == (
        "<|im_start|>assistant\n<\\|x<|im_end|>\n" * 2
        + "<|im_start|>user\né<|im_end|>\n<|im_start|>user\nz<|im_end|>\n"
    )
    assert list(map(tuple, row.loss_spans)) == [(22, 4), (59, 4)]
    assert format_reply_chains(turns_df.where(F.lit(False))).count() == 0


def test_formats_chains_of_skewed_length_with_one_shuffle(any_spark):
    texts = {conv_id: ["same", "same"] for conv_id in range(100)} | {
        None: [*"abcdefghi"]
    }
    turns = [
        (conv_id, i, "user", text)
        for conv_id in texts
        for i, text in enumerate(texts[conv_id])
    ]
    formatted_df = format_reply_chains(table(any_spark, TURNS_SCHEMA, turns))
    assert len(re.findall(r"\(\d+\) Exchange", get_physical_plan(formatted_df))) == 1
    assert collect_branch_texts(formatted_df) == {
        (conv_id, 1): turn_texts for conv_id, turn_texts in texts.items()
    }
