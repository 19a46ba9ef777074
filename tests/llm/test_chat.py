"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from reelmill.llm.chat import (
    ChatTemplate,
    format_conversations,
    summarize_formatted,
    unescape,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import NO_COALESCE_SETTINGS, largest_task_share, session_settings

TEMPLATES = [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>\n")]


def make_edge_case_turns(template):
    rng = random.Random(3)
    fragments = [
        *template.markers,
        template.closing[:-1],
        "<",
        "\\",
        "\\\\",
        "\n",
        "é",
        "😀",
        "word ",
        "\0",
    ]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant"]),
            "".join(rng.choices(fragments, k=rng.randint(0, 12))),
        )
        for conv_id in range(40)
        for turn in range(rng.randint(1, 11))
    ]
    rows += [
        (None, 0, "assistant", "no id"),
        (None, 1, "user", None),
        (1, None, None, "no number, no role"),
    ]
    rows += [
        (2, 0, template.closing, "a tie"),
        (50, 0, "assistant", "very long " * 300_000),
        *rows[:3],
    ]
    rng.shuffle(rows)
    return rows


def group_turns_by_conversation(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escapes_markers_and_backslashes_in_text(spark):
    turns = table(
        spark,
        "conversations",
        [(1, 1, "assistant", r"é\ </turn>"), (1, 0, "user", "Hi")],
    )
    (row,) = format_conversations(turns).collect()
    assert (
        row.text == r"<turn>user<text>Hi</turn><turn>assistant<text>é\\ <\/turn></turn>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [r"é\\ <\/turn>"]


@pytest.mark.usefixtures("either_limits")
@pytest.mark.parametrize("template", TEMPLATES)
def test_round_trip_preserves_turns_and_loss_mask(spark, template):
    rows = make_edge_case_turns(template)
    expected = group_turns_by_conversation(rows)
    formatted = format_conversations(
        with_conflicting_columns(table(spark, "conversations", rows)),
        template,
        part_turns=4,
    )

    texts = defaultdict(str)
    loss_segments = defaultdict(list)
    for part in formatted.orderBy("part").collect():
        assert len(template.parse(part.text)) <= 4
        texts[part.conv_id] += part.text
        loss_segments[part.conv_id] += [
            unescape(part.text[start:end]) for start, end in part.loss_spans
        ]
    assert {
        conv_id: template.parse(text) for conv_id, text in texts.items()
    } == expected
    assert loss_segments == {
        key: [text for role, text in turns if role == "assistant"]
        for key, turns in expected.items()
    }

    summaries = summarize_formatted(formatted, template).collect()
    assert len(summaries) == len(expected)
    for conv_id, *summary in summaries:
        transcript = "".join(f"{role}\n{text}\n" for role, text in expected[conv_id])
        loss_text = "".join(loss_segments[conv_id])
        assert summary == [
            len(expected[conv_id]),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            len(texts[conv_id]),
        ]


def test_large_conversation_is_distributed_across_tasks(spark):
    turns = table(
        spark, "conversations", [(1, turn, "user", "again") for turn in range(20_000)]
    )
    with session_settings(spark, NO_COALESCE_SETTINGS):
        assert largest_task_share(format_conversations(turns)) < 0.3


def test_empty_input_returns_no_rows(spark):
    assert (
        summarize_formatted(
            format_conversations(table(spark, "conversations", []))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "markers",
    [("<a>", "\n", "</a>"), ("### User", "<b>", "</b>"), ("<a\\>", "<b>", "</a>")],
)
def test_rejects_template_that_cannot_round_trip(markers):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(*markers)
