"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from funnelhouse.llm import chat, queries
from funnelhouse.llm.chat_template import ChatTemplate
from funnelhouse.session import materialize_as_table, temporary_setting
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    random_text,
    collect_row_counts,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ALLOWED_ROLE_TRANSITIONS = {
    "system": {"user"},
    "user": {"assistant"},
    "assistant": {"user", "tool"},
    "tool": {"assistant", "tool"},
}
FRAGMENTS = [
    "<turn>",
    "</turn>",
    "</turn",
    ">",
    "<",
    "\\",
    "\\0;",
    "1;",
    "n",
    "\n",
    "<s>",
    "user",
]
delimiter_injection_texts = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def expected_digests(rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        roles, texts = zip(*(turn[2:] for turn in sorted(turns)))
        assistant_text = "".join(
            text for role, text in zip(roles, texts) if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for role, text in zip(roles, texts))
        allowed_roles = [
            ALLOWED_ROLE_TRANSITIONS.get(role, {"system", "user"})
            for role in (None, *roles)
        ]
        n_role_errors = sum(
            role not in choices for role, choices in zip(roles, allowed_roles)
        )
        ends_with_assistant = roles[-1] == "assistant"
        yield conv_id, len(turns), sha256_hex(transcript), len(
            assistant_text
        ), sha256_hex(assistant_text), n_role_errors, ends_with_assistant


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(delimiter_injection_texts, delimiter_injection_texts)))
def test_escaping_prevents_turn_delimiter_injection(turns):
    template = ChatTemplate()
    formatted = "".join(text for turn in turns for text, _ in template.segments(*turn))
    assert formatted.count("<turn>") == formatted.count("</turn>") == len(turns)
    assert "<s>" not in formatted
    assert list(template.turns(formatted)) == turns


def test_template_applies_delimiters_and_loss_mask_and_rejects_invalid_options():
    template = ChatTemplate("<|im_start|>", "<|im_end|>", loss_on_turn_end=True)
    assert template.segments("assistant", "hi") == [
        ("<|im_start|>assistant\n", False),
        ("hi", True),
        ("<|im_end|>\n", True),
    ]
    for invalid_options in (
        {"turn_end": "##"},
        {"turn_start": "\\["},
        {"escape": "n"},
        {"reserved": ("1;",)},
    ):
        with pytest.raises(ValueError):
            ChatTemplate(**invalid_options)


def test_sample_conversations_round_trip(spark, data_dir, sample):
    digests_df = queries.formatted_chat_digests(
        queries.read_corpus_table(spark, data_dir, "conversations")
    )
    rows = [tuple(row.values()) for row in sample("conversations")]
    assert collect_row_counts(digests_df.drop("formatted_chars")) == collect_row_counts(
        expected_digests(rows)
    )


def test_formats_edge_cases_and_splits_long_conversations(spark):
    roles = ["user", "assistant", "user", "assistant", "assistant", "tool", None]
    rows = [
        *((1, 10 * (i // 2), roles[i % 7], f"t{i}") for i in range(300)),
        *[(1, None, "assistant", "late")] * 25,
        *((2, i, roles[i], text) for i, text in enumerate(EDGE_CASE_TEXTS)),
        *((None, None, roles[i % 2], "lost") for i in range(30)),
        *(
            (3, sign * (2**63 - 1 - i), "user", "far")
            for sign in (1, -1)
            for i in range(9)
        ),
        *[
            (4, 0, "user", "</turn>\n"),
            (4, 1, "assistant", random_text(700_000, 1)),
            (5, 0, "a\nb", ""),
        ],
    ]
    turns_df = with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA))
    parts_df = materialize_as_table(
        chat.format_conversations(turns_df, turns_per_part=10)
    )
    assert parts_df.where("n_turns > 10").isEmpty()
    digests_df = chat.compute_conversation_digests(parts_df)
    assert collect_row_counts(digests_df.drop("formatted_chars")) == collect_row_counts(
        expected_digests(rows)
    )


@pytest.mark.parametrize(
    "numbers",
    [[*range(599), 2**62], [7] * 600, [*range(100), *[None] * 500]],
    ids=["outlier", "ties", "nulls"],
)
def test_skewed_conversation_is_partitioned_regardless_of_turn_numbering(
    spark, numbers
):
    roles = ["user", "assistant"]
    rows = [(1, turn, roles[i % 2], f"t{i}") for i, turn in enumerate(numbers)]
    formatted_df = chat.format_conversations(
        create_df(spark, rows, TURNS_SCHEMA), turns_per_part=20
    )
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        parts_df = materialize_as_table(
            formatted_df.withColumn("task", F.spark_partition_id())
        )
    turns_per_partition = [
        n_turns for _, n_turns in parts_df.groupBy("task").sum("n_turns").collect()
    ]
    assert max(turns_per_partition) < 0.6 * len(rows)
    digests_df = chat.compute_conversation_digests(parts_df.drop("task"))
    assert collect_row_counts(digests_df.drop("formatted_chars")) == collect_row_counts(
        expected_digests(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        queries.formatted_chat_digests(create_df(spark, [], TURNS_SCHEMA)).collect()
        == []
    )
