"""Tests for chat reconstruction and rendering. All chat turns, including the adversarial ones, are synthetic."""

import hashlib
import random

import pytest

from churnmill.llm.chat import (
    KINDS,
    events_from_turns,
    fold_events,
    format_chats,
    parse_rendered_pages,
    transcript_digests,
)
from churnmill.operators import keys
from tests.compare import to_sorted_tuples

ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>assistant\n",
    "<",
    "|",
    "\\",
    "<\\|",
    "\n",
    "%0A",
    "%",
    "$1",
    "😀",
    "é",
    " ",
]


@pytest.fixture
def events(frame):
    schema = "conv_id long, turn long, seq long, kind string, role string, text string, log string, page string"
    return lambda rows: frame(schema, [(*row, "x", "y") for row in rows]).repartition(3)


@pytest.fixture
def turns(frame):
    schema = "conv_id long, turn long, role string, text string, seq string, kind string, rows string"
    return lambda rows: frame(
        schema, [(*row, "x", "y", "z") for row in rows]
    ).repartition(3)


def test_fold_events_matches_sequential_replay(events):
    rng = random.Random(0)
    state = {}
    roles = ["user", "tool", None]
    event_log = [
        (
            rng.choice([1, 2, None]),
            rng.choice([*range(40), None]),
            seq,
            kind,
            rng.choice(roles),
            f"{seq} ",
        )
        for seq, kind in enumerate(
            rng.choices([*KINDS, "delta", "delta", "typing", None], k=900)
        )
    ]
    for conv_id, turn, _, kind, role, text in (
        event for event in event_log if event[3] in KINDS
    ):
        old_role, old_text, is_deleted = state.get((conv_id, turn), ("", "", False))
        updated = (
            (old_text + text, is_deleted)
            if kind == "delta"
            else (text, kind == "delete")
        )
        state[conv_id, turn] = role or old_role, *updated
    expected = {
        (*turn_key, role, text)
        for turn_key, (role, text, is_deleted) in state.items()
        if not is_deleted
    }
    result = fold_events(events(rng.sample(event_log + event_log[::3], 1200))).collect()
    assert len(result) == len(expected) and set(result) == expected


def test_transcript_and_loss_mask_match_known_example(events):
    event_log = [
        (1, 0, None, "message", "user", "helo"),
        (1, 1, 2, "delta", "assistant", "Wrong"),
        (1, 0, 3, "edit", None, "hi <|x"),
        (1, 1, 4, "delta", None, "O"),
        (1, 1, 4, "regenerate", None, None),
        (1, 1, 5, "delta", None, "K😀"),
    ]
    pages_df = format_chats(events(event_log))
    formatted = (
        "<|im_start|>user\nhi <\\|x<|im_end|>\n<|im_start|>assistant\nOK😀<|im_end|>\n"
    )
    assert to_sorted_tuples(pages_df) == [
        (1, 0, formatted, [(formatted.index("OK"), 3)], True)
    ]
    plan = transcript_digests(pages_df)._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))


def test_adversarial_roles_and_texts_round_trip_across_pages(turns):
    rng = random.Random(1)
    messages = [
        (
            rng.choice(["assistant", "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=2))]),
            "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=i % 9)),
        )
        for i in range(700)
    ]
    messages.append(("assistant", "<" + "\\" * 300_000 + "|"))
    turns_df = turns([(1, 3 * i - 50, *message) for i, message in enumerate(messages)])
    pages = sorted(
        parse_rendered_pages(
            format_chats(events_from_turns(turns_df), page_turns=100)
        ).collect()
    )
    assert [len(page.turns) for page in pages] == [100] * 7 + [1]
    assert [turn for page in pages for turn in page.turns] == messages
    assert [text for page in pages for text in page.loss_texts] == [
        text for role, text in messages if role == "assistant"
    ]
    assert sum(page.formatted.count("<|") for page in pages) == 2 * len(messages)


def test_nulls_ties_and_duplicate_rows_are_preserved_as_turns(turns):
    rows = [
        (1, None, "assistant", "z"),
        (1, 0, "user", None),
        (1, 0, None, "a"),
        *[(1, 1, "assistant", "é")] * 2,
    ]
    (row,) = transcript_digests(
        format_chats(events_from_turns(turns(rows)), page_turns=2)
    ).collect()
    transcript = "\na\nuser\n\nassistant\né\nassistant\né\nassistant\nz\n"
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, "ééz")
    ]
    assert (row.n_turns, row.loss_chars, row.turns_sha256, row.loss_sha256) == (
        5,
        3,
        *digests,
    )


def test_format_chats_shuffles_once(spark):
    columns = [
        "id % 3 AS conv_id",
        "id AS turn",
        "id AS seq",
        "'delta' AS kind",
        "'user' AS role",
        "'a' AS text",
    ]
    plan = (
        format_chats(spark.range(9).selectExpr(*columns))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1 and "partial_collect_set" in plan


def test_is_whole_is_set_only_for_single_page_conversations(events):
    turn_keys = [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 2),
        (3, -1),
        (3, 0),
        (4, 0),
        (4, None),
        (5, 7),
        (6, 0),
        (None, 1),
        (None, 2),
    ]
    event_log = [
        *((*key, 0, "message", "assistant", str(key[1])) for key in turn_keys),
        (6, 0, 1, "delete", None, None),
    ]
    pages_df = format_chats(events(event_log), page_turns=2)
    assert to_sorted_tuples(pages_df.where("is_whole").select("conv_id", "page")) == [
        (1, 0)
    ]
    loss_texts = {1: "01", 2: "02", 3: "-10", 4: "0None", 5: "7", None: "12"}
    digests = dict(
        transcript_digests(pages_df).select("conv_id", "loss_sha256").collect()
    )
    assert digests == {
        conv_id: hashlib.sha256(text.encode()).hexdigest()
        for conv_id, text in loss_texts.items()
    }


@pytest.mark.parametrize(
    ("first_turn", "broadcast_bytes"), [(0, keys.MAX_BROADCAST_BYTES), (1, 0)]
)
def test_turn_numbering_is_consistent_with_and_without_sorting(
    turns, monkeypatch, first_turn, broadcast_bytes
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", broadcast_bytes)
    turns_by_conv = {
        1: [0, 1, 2],
        2: [1, 2, 3],
        3: [0, 2, 2],
        4: [0, 2, None],
        5: [-(2**63), 0, 2**63 - 1],
        None: [0, 1, 5],
    }
    rows = [
        (conv_id, turn, role, "")
        for conv_id, conv_turns in turns_by_conv.items()
        for turn, role in zip(conv_turns, "abc")
    ]
    result = (
        events_from_turns(turns(rows), first_turn)
        .select("conv_id", "turn", "role")
        .collect()
    )
    assert len(result) == len(rows)
    assert set(result) == {
        (conv_id, turn, role)
        for conv_id in turns_by_conv
        for turn, role in enumerate("abc")
    }


def test_empty_input_returns_no_transcripts(turns):
    assert transcript_digests(format_chats(events_from_turns(turns([])))).count() == 0
