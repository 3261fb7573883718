"""Round-trip tests for the chat template. All conversation turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetledger.llm.__main__ import main
from fleetledger.llm.chat_format import audit_formatted, format_conversations
from fleetledger.llm.chat_template import ChatSyntaxError, parse, render, unescape
from tests.llm.corpus import (
    collect_sorted_by_id,
    collect_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    "\\",
    "### ",
    "#",
    " ",
    "</turn>",
    "</turn>\n",
    "<",
    "\n",
    "Assistant: ",
    "]",
    "[",
    "é😀",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def create_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def build_expected_audit_row(conv_id, turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    return {
        "conv_id": conv_id,
        "n_turns": len(turns),
        "turns_sha256": hashlib.sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest(),
        "loss_chars": len(assistant_text),
        "loss_sha256": hashlib.sha256(assistant_text.encode()).hexdigest(),
        "formatted_chars": len(render(turns)[0]),
    }


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "User"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
def test_render_and_parse_round_trip(turns):
    rendered, rendered_turns = render(turns)
    assert parse(rendered) == rendered_turns
    assert [(turn.role, turn.text) for turn in rendered_turns] == turns
    assert [unescape(rendered[turn.start : turn.end]) for turn in rendered_turns] == [
        text for _, text in turns
    ]


@pytest.mark.parametrize(
    ("text", "written"),
    [
        (r"C:\dir # <b>", r"C:\dir # <b>"),
        ("a</turn>\n### Assistant: b\\c", "a\\</turn>\n\\### Assistant: b\\c"),
        (r"\### Assistant: </turn> ok", r"\\\### Assistant: \</turn> ok"),
        ("end\\", "end\\\\"),
    ],
)
def test_only_conflicting_content_is_escaped(text, written):
    assert render([("user", text)])[0] == f"### User: {written}</turn>\n"


@pytest.mark.parametrize(
    "text",
    ["hello", "### User: open", "### User: a ### b</turn>\n", "### Robot: a</turn>\n"],
)
def test_parse_rejects_malformed_input(text):
    with pytest.raises(ChatSyntaxError):
        parse(text)


def test_loss_mask_covers_assistant_text(spark):
    (row,) = collect_rows(
        format_conversations(
            create_turns_df(
                spark, [(1, 1, "assistant", "Hi 😀"), (1, 0, "user", "Olá")]
            )
        )
    )
    assert row["text"] == "### User: Olá</turn>\n### Assistant: Hi 😀</turn>\n"
    assert row["loss_spans"] == [{"start": 36, "end": 40}]


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, -300, None, "first"),
    ]
    rows += [(1, 5, "assistant", "### x")] * 2 + [
        (1, 6, "assistant", None),
        (None, 0, "critic", "alone"),
    ]
    leading_turns = [
        ("", "first"),
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "### x")] * 2,
        ("assistant", ""),
    ]
    actual = collect_sorted_by_id(
        audit_formatted(
            format_conversations(with_conflicting_columns(create_turns_df(spark, rows)))
        ),
        "conv_id",
    )
    assert actual == [
        build_expected_audit_row(1, [*leading_turns, ("user", "last")]),
        build_expected_audit_row(None, [("critic", "alone")]),
    ]


def test_large_conversation_is_split_without_data_loss(spark):
    turns = [(("user", "assistant")[i % 2], f"turn {i} </turn>") for i in range(3_000)]
    turns[77] = "assistant", "long ### " * 300_000
    formatted = format_conversations(
        create_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    )
    assert formatted.count() == 13
    assert collect_rows(audit_formatted(formatted)) == [
        build_expected_audit_row(1, turns)
    ]


def test_whole_flag_is_set_only_for_unsplit_conversations(spark):
    unsplit = [
        (1, 0, "user", "a"),
        (1, 1, "assistant", "b"),
        (2, 900, "user", "late start"),
        (3, None, "user", "c"),
    ]
    split_by_turn = [
        (conv_id, turn, "assistant", "d") for conv_id in (4, None) for turn in (0, None)
    ]
    split_by_size = [(5, turn, "assistant", "e" * 500) for turn in range(2)]
    formatted = format_conversations(
        create_turns_df(spark, unsplit + split_by_turn + split_by_size), part_chars=400
    )
    actual = [
        (row["conv_id"], row["whole"])
        for row in collect_sorted_by_id(formatted, "conv_id")
    ]
    assert actual == [
        (1, True),
        (2, True),
        (3, True),
        *[(4, False)] * 2,
        *[(5, False)] * 2,
        *[(None, False)] * 2,
    ]
    assert [
        row["n_turns"]
        for row in collect_sorted_by_id(audit_formatted(formatted), "conv_id")
    ] == [2, 1, 1, 2, 2, 2]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(audit_formatted(format_conversations(create_turns_df(spark, []))))
        == []
    )


def test_cli_output_can_be_audited(spark, tmp_path):
    create_turns_df(spark, [(1, 0, "assistant", "</turn>")]).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    main(
        [
            "formatted_conversations",
            "--input",
            str(tmp_path),
            "--output",
            f"{tmp_path}/chat",
        ]
    )
    assert collect_rows(audit_formatted(spark.read.parquet(f"{tmp_path}/chat"))) == [
        build_expected_audit_row(1, [("assistant", "</turn>")])
    ]
