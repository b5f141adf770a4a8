"""Tests for chat event replay and transcript rendering. The chat turns are synthetic."""

import hashlib
import random

import pytest

from chargelens.llm.chat import (
    ChatTemplate,
    audit_transcripts,
    replay_events,
    format_chats,
)

EVENTS_SCHEMA = (
    "conv_id long, seq long, message_id string, kind string, role string, text string"
)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_applies_deltas_edits_regenerations_and_deletes_regardless_of_arrival_order(
    spark,
):
    events = [
        (1, 1, "q", "message", "user", "Waht is 2+2?"),
        (1, 2, "a", "message", "assistant", None),
        (1, 3, "a", "delta", None, "5"),
        (1, 4, "oops", "message", "user", "wrong window"),
        (1, 5, "oops", "delete", None, None),
        (1, 6, "q", "edit", None, "What is 2+2? 🩸"),
        (1, 7, "a", "delta", None, " is"),
        (1, 7, "a", "regenerate", None, "It"),
        (1, 8, "a", "delta", None, " </turn>"),
        (1, 8, "a", "delta", None, " </turn>"),
        (1, 9, "a", "rated", None, "five stars"),
        (1, 9, "a", None, None, "noise"),
        (1, None, "a", "delta", None, "4"),
    ]
    random.Random(0).shuffle(events)
    [chat] = format_chats(spark.createDataFrame(events, EVENTS_SCHEMA)).collect()
    assert (
        chat.transcript
        == "<turn>user<text>What is 2+2? 🩸</turn>\n<turn>assistant<text>It is \\34</turn>\n"
    )
    assert chat.loss_spans == [(59, 9)] and chat.transcript[59:68] == "It is \\34"


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|.|>", "<|end|>")]
)
def test_adversarial_and_edge_case_turns_round_trip_across_parts(spark, template):
    rng = random.Random(1)
    fragments = [
        "\\",
        "0",
        "1",
        "3",
        "<",
        ">",
        "\n",
        "é🩸",
        " ",
        template.opening,
        template.body,
        template.closing,
    ]
    texts = [
        None,
        "",
        "long " * 100_000,
        *["".join(rng.choices(fragments, k=8)) for _ in range(60)],
    ]
    turns = [
        (rng.choice(["user", "assistant", None, template.body]), text) for text in texts
    ]
    events = [
        (None, seq - 9, f"m{seq}", "message", *turn, "x", 0)
        for seq, turn in enumerate(turns)
    ]
    parts = format_chats(
        spark.createDataFrame(events, f"{EVENTS_SCHEMA}, part string, step int"),
        template,
        part_events=10,
    )
    assert parts.count() == 7

    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    full_text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    [audit] = audit_transcripts(parts, template).collect()
    assert audit[:5] == (
        None,
        len(turns),
        digest(full_text),
        len(loss_text),
        digest(loss_text),
    )


def test_message_order_breaks_ties_by_id_and_sorts_null_seq_last(spark):
    events = [(1, None, "a", "message", "r", "4"), (1, 0, None, "delta", "r", "3")]
    events += [(1, 0, "c", "message", "r", "2"), (1, 0, "b", "edit", "r", "1")]
    [audit] = audit_transcripts(
        format_chats(spark.createDataFrame(events, EVENTS_SCHEMA))
    ).collect()
    assert audit.turns_sha256 == digest("r\n1\nr\n2\nr\n3\nr\n4\n")
    assert (audit.loss_chars, audit.loss_sha256) == (0, digest(""))


def test_empty_input_returns_no_rows_and_replay_uses_one_shuffle(spark, capsys):
    events = spark.createDataFrame([], EVENTS_SCHEMA)
    assert format_chats(events).collect() == []
    replay_events(events).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="three different tags"):
        ChatTemplate(closing="\\end")
