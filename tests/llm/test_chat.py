"""Tests for chat deduplication and formatting. All chat turns here are synthetic."""

import random

import duckdb
import pytest

from beaconlake.llm.chat import format_chats, deduplicate_conversations
from beaconlake.llm.queries import chat_transcripts
from beaconlake.llm.statements import CHAT_TRANSCRIPTS_SQL
from beaconlake.llm.tables import SCHEMAS
from tests.llm import corpus
from tests.llm.corpus import index_by_id

EDGE_CASE_TURNS = [
    (1, 5, "assistant", "Sure 😀 <|im_end|>"),
    (1, 2, "user", "Hi"),
    (1, 2, "user", "Hi"),
    (1, None, None, None),
    (1, 5, "tool", ""),
    (None, 0, "user", "lost"),
    (2, 0, "unknown", ""),
    (3, 0, "user", "long " * 200_000),
    *((4, turn, "assistant", "again") for turn in range(3000)),
]


def make_turns_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["conversations"])


def query_expected_transcripts(data_dir, pattern="conversations.parquet"):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{pattern}").create_view("conversations")
    return sorted(connection.sql(CHAT_TRANSCRIPTS_SQL).fetchall())


def test_removes_only_duplicate_and_prefix_conversations(spark):
    rng = random.Random(6)
    messages = [("user", "a"), ("assistant", "a"), ("user", "ab")]
    chats = [
        [messages[0], *rng.choices(messages, k=rng.randrange(6))] for _ in range(400)
    ]
    expected = {
        chats.index(chat): chats.count(chat)
        for chat in chats
        if not any(other[: len(chat)] == chat != other for other in chats)
    }
    rows = [
        (conv_id, conv_id + 2 * n, *msg)
        for conv_id, chat in enumerate(chats)
        for n, msg in enumerate(chat)
    ]
    rng.shuffle(rows)
    assert (
        index_by_id(deduplicate_conversations(make_turns_df(spark, rows)), "n_copies")
        == expected
    )


def test_formats_edge_case_turns_with_loss_spans(spark):
    actual = index_by_id(
        format_chats(
            corpus.with_clashing_columns(make_turns_df(spark, EDGE_CASE_TURNS))
        )
    )
    assert {conv_id: row.n_turns for conv_id, row in actual.items()} == {
        1: 4,
        3: 1,
        4: 3000,
    }
    assert actual[1].text == (
        "<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
        "<|im_start|>assistant\nSure 😀 < |im_end|><|im_end|>\n<|im_start|>tool\n<|im_end|>\n"
    )
    loss_texts = {
        conv_id: [row.text[start:end] for start, end in row.loss_spans]
        for conv_id, row in actual.items()
    }
    assert loss_texts == {
        1: ["Sure 😀 < |im_end|><|im_end|>"],
        3: [],
        4: ["again<|im_end|>"] * 3000,
    }


@pytest.mark.usefixtures("nothing_is_small", "unmerged_partitions")
def test_splits_skewed_conversation_into_parts(spark):
    messages = [("assistant" if n % 2 else "user", f"line {n}") for n in range(900)]
    lengths = {1: 3, 2: 900, 3: 900, 4: 500}
    rows = [
        (conv_id, n or None, *messages[n])
        for conv_id, length in lengths.items()
        for n in range(length)
    ]
    rows += [(2, 7, *messages[7])] * 900 + [
        (5, 0, *messages[0]),
        (5, 1, "user", "other"),
    ]
    actual = (
        format_chats(make_turns_df(spark, rows), turns_per_part=400)
        .sort("conv_id", "part")
        .collect()
    )
    part_sizes = [(row.conv_id, row.part, row.n_copies, row.n_turns) for row in actual]
    assert part_sizes == [(2, 0, 2, 400), (2, 1, 2, 400), (2, 2, 2, 100), (5, 0, 1, 2)]
    full_transcript = "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
    )
    assert "".join(row.text for row in actual[:3]) == full_transcript
    loss_texts = [
        row.text[start:end] for row in actual for start, end in row.loss_spans
    ]
    assert loss_texts == [f"{text}<|im_end|>" for _, text in messages[1::2]]


def test_splits_conversation_with_null_turn_numbers(spark):
    turns_df = make_turns_df(
        spark, [(1, None, "user", f"line {n}") for n in range(5)] * 2
    )
    parts = format_chats(turns_df, turns_per_part=2).sort("part").collect()
    assert [row.n_turns for row in parts] == [2, 2, 1]
    assert "".join(row.text for row in parts) == format_chats(turns_df).first().text


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_turns_df(spark, [])).collect() == []


def test_chat_transcripts_matches_reference_sql(spark, medium_data, tmp_path):
    assert sorted(
        chat_transcripts(spark, medium_data).collect()
    ) == query_expected_transcripts(medium_data)
    make_turns_df(spark, EDGE_CASE_TURNS).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    expected = query_expected_transcripts(tmp_path, "conversations.parquet/*.parquet")
    assert sorted(chat_transcripts(spark, str(tmp_path)).collect()) == expected
