"""Test that arbitrary conversations round-trip through the chat template. All turns and attachments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from headline_signals.llm.chat import (
    PART_TYPE,
    escape,
    format_and_digest,
    format_conversations,
    digest_conversations,
    unescape,
)
from headline_signals.llm.queries import BYTE_VOCABULARY, chat_digests
from headline_signals.llm.tokenizing import vocabulary_path
from headline_signals.sources.tables import create_dataframe
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    generate_text,
    sha256,
    with_conflicting_columns,
)

CONTROL_STRINGS = [
    "<|turn|>",
    "<|content|>",
    "<|end|>",
    "<|image:1|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
]
PLAIN_TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TYPED_TURNS_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<{PART_TYPE}>"
)


@pytest.fixture
def vocabulary():
    return vocabulary_path(BYTE_VOCABULARY)


def digest(conv_id, turns):
    turns = [(role or "", text or "") for role, text in turns]
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256(transcript),
        len(assistant_text),
        sha256(assistant_text),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([*CONTROL_STRINGS, *"\\<|>[/s\n"])).map("".join))
def test_escaping_leaves_no_control_string_and_is_reversible(text):
    assert unescape(escape(text)) == text
    assert not any(control in escape(text) for control in CONTROL_STRINGS)


def test_edge_case_turns_round_trip_in_order(spark):
    texts = [*EDGE_CASE_TEXTS, *CONTROL_STRINGS, "\\", "<"]
    messages = [(role, text) for text in texts for role in ("user", "assistant")]
    messages += [("<|content|>\n", "|>"), ("assistant", generate_text(0, 30_000))]
    tied_rows = [
        (2, None, "user", "A"),
        (2, 1, "user", "b"),
        (2, 1, "user", "a"),
        (2, 1, "user", "a"),
        (2, -5, None, "z"),
    ]
    rows = [
        *((1, n, *turn) for n, turn in enumerate(messages)),
        *tied_rows,
        (None, 0, "assistant", "stray"),
    ]
    digests = chat_digests(
        with_conflicting_columns(
            create_dataframe(spark, rows[::-1], PLAIN_TURNS_SCHEMA)
        )
    )
    ordered_messages = [
        (None, "z"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "A"),
    ]
    expected = [
        digest(1, messages),
        digest(2, ordered_messages),
        digest(None, [("assistant", "stray")]),
    ]
    assert_rows_equal(digests.select(digests.columns[:5]), expected)
    assert chat_digests(create_dataframe(spark, [], PLAIN_TURNS_SCHEMA)).isEmpty()


def test_parts_become_ordered_placeholders_with_references_and_token_counts(
    spark, vocabulary
):
    user_parts = [
        {"type": "text", "text": "see"},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 2.01},
        {"type": "document", "uri": "vet.pdf", "pages": 2},
    ]
    assistant_parts = [
        {"text": "a<"},
        {"text": "|b"},
        {"type": "image"},
        {"type": "video", "uri": "v"},
        {"text": "c"},
    ]
    turns = create_dataframe(
        spark,
        [
            (1, 0, "user", user_parts),
            (1, 1, "assistant", assistant_parts),
            (1, 2, "user", None),
        ],
        TYPED_TURNS_SCHEMA,
    )
    (row,) = format_conversations(turns, vocabulary).collect()
    assert row.text == (
        "<|turn|>user<|content|>see<|image:1|><|audio:2|><|document:3|><|end|>"
        "<|turn|>assistant<|content|>a<\\|b<|image:4|><|other:5|>c<|end|><|turn|>user<|content|><|end|>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["a<\\|b", "c"]
    expected_token_counts = [
        ("cat.png", 3),
        ("purr.wav", 51),
        ("vet.pdf", 512),
        (None, 256),
        ("v", 1),
    ]
    assert [
        (attachment.uri, attachment.n_tokens) for attachment in row.attachments
    ] == expected_token_counts
    assert all(
        row.text.startswith(f"<|{attachment.type}:{n}|>", attachment.start)
        for n, attachment in enumerate(row.attachments, 1)
    )
    tokenizer = Tokenizer.from_file(vocabulary.removeprefix("file://"))
    n_text_tokens = sum(
        len(tokenizer.encode(text))
        for text in ("user", "see", "assistant", "a<\\|b", "c", "user")
    )
    assert row.n_tokens == n_text_tokens + 9 + 823


def test_long_conversation_is_split_into_bounded_segments_without_data_loss(
    spark, vocabulary
):
    messages = [("assistant", f"turn {n}") for n in range(3000)]
    turns = create_dataframe(
        spark,
        [(1, n, role, [{"text": text}]) for n, (role, text) in enumerate(messages)],
        TYPED_TURNS_SCHEMA,
    )
    formatted = format_conversations(turns, vocabulary, segment_chars=10_000)
    segments = formatted.collect()
    assert {row.turn_block for row in segments} == {0, 1, 2} and max(
        len(row.text) for row in segments
    ) < 10_100
    assert digest_conversations(formatted).first()[:6] == (
        *digest(1, messages),
        sum(len(row.text) for row in segments),
    )


def test_format_and_digest_reshuffles_only_multi_block_conversations(spark, vocabulary):
    turns_by_conv_id = {
        1: [0, 1, 1023],
        2: [None, None],
        3: [1023, 1024],
        4: [0, None],
        None: [-1, 0, 5000],
    }
    rows = [
        (conv_id, n, "assistant", [{"text": f"turn {n}"}])
        for conv_id, turn_numbers in turns_by_conv_id.items()
        for n in turn_numbers
    ]
    turns = create_dataframe(spark, rows[::-1], TYPED_TURNS_SCHEMA)
    expected = digest_conversations(
        format_conversations(turns, vocabulary, segment_chars=10)
    ).collect()
    assert_rows_equal(format_and_digest(turns, vocabulary, segment_chars=10), expected)
    assert (
        get_executed_plan(
            format_and_digest(turns.filter("conv_id < 3"), vocabulary)
        ).count("ShuffleQueryStage")
        == 1
    )
