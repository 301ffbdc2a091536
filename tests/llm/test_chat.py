"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest

from buyerscope.llm.chat import digest_conversations, format_conversations
from buyerscope.llm.chat_templates import BRACKETS, CHATML, ESCAPE, ChatTemplate
from tests.llm.corpus import make_df_with_extra_columns

SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    *BRACKETS.controls,
    *CHATML.controls,
    ESCAPE,
    "1",
    "0",
    "<",
    "/s>",
    "[",
    "\n",
    "é😀",
    " ok ",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_text_and_computes_loss_spans(spark):
    rows = [
        (1, 1, "assistant", "😀 </s>"),
        (1, 0, "user", "[INST]é"),
        (1, 2, "assistant", None),
    ]
    (row,) = format_conversations(
        make_df_with_extra_columns(spark, rows, SCHEMA)
    ).collect()
    assert (
        row.text
        == "[INST]user[/INST]␛2␛é</s>[INST]assistant[/INST]😀 ␛1␛</s>[INST]assistant[/INST]</s>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["😀 ␛1␛", ""]
    assert (row.part, row.whole) == (0, True)


@pytest.mark.parametrize("template", [BRACKETS, CHATML], ids=["brackets", "chatml"])
def test_turns_round_trip_including_multipart_conversations(cluster, template):
    rng = random.Random(0)
    conv_ids = [None, None, *[7] * 20, *range(40)]
    turn_numbers = [None, *range(30)]
    roles = ["user", "assistant", "assistant", None, "a\n[/INST]</s>"]
    rows = [
        (
            *map(rng.choice, (conv_ids, turn_numbers, roles)),
            "".join(rng.choices(TEXT_FRAGMENTS, k=size)),
        )
        for size in rng.choices(range(8), k=900)
    ]
    rows += [
        rows[0],
        (3, 5, "assistant", None),
        (99, 0, "assistant", "long " * 300_000),
    ]
    formatted_df = format_conversations(
        make_df_with_extra_columns(cluster, rows, SCHEMA), template, part_bytes=1_500
    )
    parts = sorted(
        formatted_df.collect(), key=lambda row: (repr(row.conv_id), row.part)
    )
    texts = {
        conv_id: [row.text for row in conv_parts]
        for conv_id, conv_parts in groupby(parts, lambda row: row.conv_id)
    }
    digests = {
        row.conv_id: row[1:]
        for row in digest_conversations(formatted_df, template).collect()
    }
    assert len(texts[7]) > 10 and set(texts) == set(digests) == {row[0] for row in rows}

    for conv_id, part_texts in texts.items():
        conv_rows = [row[1:] for row in rows if row[0] == conv_id]
        sorted_turns = sorted(
            (turn is None, turn, role or "", text or "")
            for turn, role, text in conv_rows
        )
        turns = [turn[2:] for turn in sorted_turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert template.parse("".join(part_texts)) == turns
        assert digests[conv_id] == (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            len("".join(part_texts)),
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        digest_conversations(
            format_conversations(make_df_with_extra_columns(spark, [], SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "markers",
    [("<t>", ":", "\n", ("<t>",)), ("<t>", ":", "##", ("##",)), ("", ":", "1", ("1",))],
)
def test_rejects_templates_that_cannot_round_trip(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
