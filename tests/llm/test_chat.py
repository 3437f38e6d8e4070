"""Chat template tests. All conversations are synthetic, and many deliberately contain turn delimiters."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lenslake.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    format_conversations,
    audit_conversations,
)
from tests.support.assertions import assert_same_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SPECIAL_TOKENS = [
    "[INST]",
    "[/INST]",
    "<s>",
    "</s>",
    "[SYS]",
    "[/SYS]",
    "[ROLE]",
    "[SAYS]",
    "[/ROLE]",
]
FRAGMENTS = [
    *SPECIAL_TOKENS,
    "&#91;",
    "&#60;",
    "&#38;",
    "&#65;",
    "&",
    "#38;",
    "[",
    "INST]",
    "<",
    "/s>",
    "\n",
    "é😀",
    " ",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | TEXTS


def brute_force(rows):
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for c, turn, role, text in rows
            if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


@given(st.lists(st.tuples(ROLES, TEXTS), max_size=5))
def test_turns_round_trip_with_special_tokens_escaped(turns):
    text, _, _ = INSTRUCTION_TEMPLATE.format(turns)
    parsed = INSTRUCTION_TEMPLATE.parse(text)
    assert [(turn.role, turn.text) for turn in parsed] == turns
    assert not any(
        token in text[turn.start : turn.end]
        for turn in parsed
        for token in SPECIAL_TOKENS
    )


def test_only_conflicting_content_is_escaped():
    text, _, n_escaped = INSTRUCTION_TEMPLATE.format(
        [("user", "a[0] < b & c"), ("assistant", "</s>[INST] x[0]")]
    )
    assert (text, n_escaped) == (
        "[INST]a[0] < b & c[/INST]<s>&#60;/s>&#91;INST] x[0]</s>",
        1,
    )


def test_escapes_content_that_overlaps_closing_delimiter():
    template = ChatTemplate({"user": ("((", "))")}, other=("{", "|", "}"))
    assert template.format([("user", "smile :)")])[0] == "((smile :&#41;))"


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="ambiguous"):
        ChatTemplate(
            {"user": ("<", ">"), "assistant": ("<", ">")}, other=("{", "|", "}")
        ).format([("user", "hi")])


@pytest.mark.parametrize(
    "text", ["x", "[INST]a", "[INST]a</s>", "</s>", "[INST]a[/INST] ", "[ROLE]a[/ROLE]"]
)
def test_parser_rejects_malformed_input(text):
    with pytest.raises(ValueError, match="turn"):
        INSTRUCTION_TEMPLATE.parse(text)


@pytest.mark.parametrize("part_turns", [3, 1024])
def test_edge_case_conversations_round_trip(spark, cramped, part_turns):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"{FRAGMENTS[turn % 21]}{turn}")
        for turn in range(-5, 200)
    ]
    rows += [(2, 0, "assistant", "again")] * 8 + [
        (2, 0, "assistant", "a tie"),
        (2, None, None, None),
    ]
    rows += [
        (None, 1, "tool[SAYS]", "</s>"),
        (None, 0, "assistant", ""),
        (3, 0, "assistant", "long 😀 </s>" * 100_000),
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "0 AS stretch", "0 AS part", "0 AS loss_spans"
    )
    formatted_df = format_conversations(turns_df, part_turns=part_turns)
    parts = formatted_df.collect()
    summaries = audit_conversations(formatted_df).collect()
    assert max(part.n_turns for part in parts) <= part_turns
    assert_same_rows([row[:5] for row in summaries], brute_force(rows))
    assert sum(row.formatted_chars for row in summaries) == sum(
        len(part.text) for part in parts
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(
            format_conversations(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )
