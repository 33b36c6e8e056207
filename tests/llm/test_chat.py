"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256
from itertools import compress

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelmine.llm import budgets
from reelmine.llm.chat import format_conversations, audit_conversations
from reelmine.llm.kernels.chat import CONTROL_STRINGS, Template
from reelmine.llm.kernels.encoding import Encoder
from reelmine.llm.tokenization import broadcast_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, CONFLICTING_COLUMNS, PLACEHOLDER_VALUES
from tests.support.comparison import to_sorted_rows
from tests.support.frames import create_df

SCHEMA = f"conv_id bigint, turn bigint, role string, text string, {CONFLICTING_COLUMNS}"
RESERVED = [*CONTROL_STRINGS, "<|endoftext|>"]
TEMPLATE = Template(RESERVED)
FRAGMENTS = [*RESERVED, *"<[]>/\\s ", "/s>", "INST]", "|endoftext|>", "user"]
injection_texts = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | injection_texts,
            injection_texts,
        )
    )
)
def test_escaping_prevents_turn_injection(turns):
    formatted = "".join("".join(TEMPLATE.render(*turn)) for turn in turns)
    assert list(TEMPLATE.parse(formatted)) == turns
    assert not any(
        marker in TEMPLATE.escape(text) for _, text in turns for marker in RESERVED
    )


@pytest.mark.parametrize("part_turns", [1_024, 4])
def test_turns_and_training_targets_round_trip(spark, configure, part_turns):
    configure({budgets.PART_TURNS.setting: part_turns})
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>[INST] ok [/INST]",
        " spaces at the ends ",
        "<",
        "\\/s>",
    ]
    conversations = {
        1: [
            (n, role, text)
            for n, text in enumerate(texts)
            for role in ("assistant", "user")
        ],
        2: [
            (0, None, "who?"),
            (1, "tool", "x"),
            *[(2, "assistant", "b")] * 2,
            (None, "user", "z"),
        ],
        None: [(0, "system", "rules"), (1, "assistant", "yes")],
    }
    rows = [
        (conv_id, *turn, *PLACEHOLDER_VALUES)
        for conv_id, turns in conversations.items()
        for turn in turns[::-1]
    ]
    parts = (
        format_conversations(create_df(spark, rows, SCHEMA)).orderBy("part").collect()
    )

    encoder = Encoder(broadcast_tokenizer(spark, None, CONTROL_STRINGS).value)
    for conv_id, turns in conversations.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [part.part for part in conv_parts] == list(
            range(-(-len(turns) // part_turns))
        )
        assert {part.is_whole for part in conv_parts} == {len(conv_parts) == 1}
        formatted = "".join(part.text for part in conv_parts)
        ids, mask = (
            np.concatenate([part[name] for part in conv_parts])
            for name in ("token_ids", "loss_mask")
        )
        expected_turns = [(role or "", text or "") for _, role, text in turns]
        assert list(TEMPLATE.parse(formatted)) == expected_turns
        assert encoder.tokenizer.token_to_id("<|endoftext|>") not in ids
        assert (
            ids.tolist()
            == encoder.tokenizer.encode(formatted, add_special_tokens=False).ids
        )
        assistant_texts = [
            text for _, role, text in turns if role == "assistant" and text
        ]
        assert list(TEMPLATE.masked_texts(encoder, ids, mask)) == assistant_texts


def test_audit_digests_match_input(spark, configure):
    configure({budgets.PART_TURNS.setting: 4})
    conversations = {
        1: [
            (role, text or "")
            for text in EDGE_CASE_TEXTS
            for role in ("user", "assistant")
        ],
        2: [("user", "no answer")],
        3: [("assistant", "longer than a chunk " * 30_000)],
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, assistant_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_hash, len(assistant_text), assistant_hash)
        )
    digests = to_sorted_rows(
        audit_conversations(format_conversations(create_df(spark, rows[::-1], SCHEMA)))
    )
    assert [row[:5] for row in digests] == expected


def test_train_on_closing_includes_closing_token_in_loss_mask(spark):
    turns = create_df(
        spark,
        [
            (1, 0, "user", "Hi", *PLACEHOLDER_VALUES),
            (1, 1, "assistant", "Yes", *PLACEHOLDER_VALUES),
        ],
        SCHEMA,
    )
    (row,) = format_conversations(turns, train_on_closing=True).collect()
    assert row.text == "[INST]Hi[/INST]<s>Yes</s>"
    assert list(compress(range(6), row.loss_mask)) == [4, 5]


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_rows(format_conversations(create_df(spark, [], SCHEMA))) == []
