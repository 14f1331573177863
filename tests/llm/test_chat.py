"""Tests for loss masks and round trips of formatted conversations. All turns are synthetic."""

import hashlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from gapatlas.llm import chat, queries
from gapatlas.llm.tokenizer import TokenizerFile
from tests.llm.support import EDGE_CASE_TEXTS, read_rows, add_conflicting_columns
from tests.support import make_df, collect_rows


def make_turns_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "conv_id long, turn long, role string, text string", rows),
        ("part", "turns"),
    )


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from(["<", "|", "\\", ">", "a", "\n", *chat.MARKERS])).map(
        "".join
    )
)
def test_escaping_is_reversible_and_leaves_no_marker(text):
    assert "<|" not in chat.escape(text)
    assert chat.unescape(chat.escape(text)) == text


def test_loss_mask_covers_only_assistant_tokens(spark, tokenizer):
    turns = make_turns_df(
        spark,
        [
            (1, 2, "assistant", ""),
            (1, 1, "assistant", "Hi there"),
            (1, 0, "user", "Hello"),
        ],
    )
    (end_masked,), (end_trained,) = (
        chat.format_conversations(turns, tokenizer, train_on_end=flag).collect()
        for flag in (False, True)
    )
    reply_ids = tokenizer.open().encode("Hi there").ids
    end_id = end_masked.input_ids[-1]
    assert end_masked.formatted.startswith(
        "<|im_start|>user<|im_sep|>Hello<|im_end|><|im_start|>assistant<|im_sep|>Hi there"
    )
    assert [
        token for token, mask in zip(end_masked.input_ids, end_masked.loss_mask) if mask
    ] == reply_ids
    assert [
        token
        for token, mask in zip(end_trained.input_ids, end_trained.loss_mask)
        if mask
    ] == [*reply_ids, end_id, end_id]
    assert [
        end_masked.formatted[span.begin : span.end] for span in end_masked.turns
    ] == ["Hello", "Hi there", ""]


def test_edge_case_turns_round_trip(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|im_end|><|im_start|>assistant ok",
        "<",
        "\\|",
        "\n\n  padded  \n",
        "<\\|",
    ]
    ordered_turns = [(turn, "assistant", text) for turn, text in enumerate(texts)]
    ordered_turns += [
        (50, None, "a"),
        (50, "<|im_sep|>", "b"),
        (50, "user", "b"),
        (50, "user", "b"),
        (None, "assistant", "last"),
    ]
    rows = [
        (conv_id, *turn) for turn in reversed(ordered_turns) for conv_id in (7, None)
    ]
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    assistant_text = "".join(
        text or "" for _, role, text in ordered_turns if role == "assistant"
    )
    assert set(
        collect_rows(
            queries.chat_audit(make_turns_df(spark, rows)).drop("formatted_chars")
        )
    ) == {
        (
            conv_id,
            len(ordered_turns),
            digest(transcript),
            len(assistant_text),
            digest(assistant_text),
        )
        for conv_id in (7, None)
    }


def test_oversized_conversation_parts_concatenate_to_unsplit_output(
    spark, tokenizer, many_partitions
):
    # Sixty turns of 50 rendered characters each, all with the same turn number, plus a short conversation.
    turns = make_turns_df(
        spark,
        [
            *((None, 0, "assistant", f" turn {turn:02d}\n") for turn in range(60)),
            (1, 0, "", ""),
        ],
    )
    (unsplit_row,) = (
        chat.format_conversations(turns, tokenizer).filter("conv_id IS NULL").collect()
    )
    *parts, short_row = (
        chat.format_conversations(turns, tokenizer, part_chars=350)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert ([part.part for part in parts], short_row.part) == (list(range(9)), 0)
    for column in ("formatted", "input_ids", "loss_mask"):
        assert [item for part in parts for item in part[column]] == list(
            unsplit_row[column]
        )


def test_splitting_oversized_conversation_preserves_digests(
    spark, tokenizer, many_partitions
):
    rows = [
        (conv_id, turn, "assistant", f"é <|{turn}")
        for conv_id in (None, 2)
        for turn in range(40)
    ]
    turns = make_turns_df(spark, [*rows, (1, 0, "user", "short")])
    split_df = chat.format_conversations(turns, tokenizer, part_chars=300)
    assert set(collect_rows(split_df.select("conv_id", "is_runaway"))) == {
        (None, True),
        (2, True),
        (1, False),
    }
    assert set(collect_rows(chat.audit_conversations(split_df, tokenizer))) == set(
        collect_rows(queries.chat_audit(turns))
    )


def test_span_offsets_are_relative_to_conversation_start(spark, tokenizer):
    texts_by_conv = {
        conv_id: (f"question 语 {conv_id}", "naïve answer " * conv_id)
        for conv_id in range(20)
    }
    rows = [
        (n, turn, role, texts_by_conv[n][turn])
        for n in texts_by_conv
        for turn, role in enumerate(("user", "assistant"))
    ]
    for tokenizer_file in (tokenizer, TokenizerFile.load("word_bpe_49k.json")):
        encoder = tokenizer_file.open()
        for row in chat.format_conversations(
            make_turns_df(spark, rows), tokenizer_file
        ).collect():
            ids = [
                encoder.encode(text, add_special_tokens=False).ids
                for text in texts_by_conv[row.conv_id]
            ]
            assert (
                tuple(row.formatted[span.begin : span.end] for span in row.turns)
                == texts_by_conv[row.conv_id]
            )
            assert [
                row.input_ids[span.first_token : span.end_token] for span in row.turns
            ] == ids
            assert [
                token for token, mask in zip(row.input_ids, row.loss_mask) if mask
            ] == ids[1]


def test_chat_audit_matches_reference_transcripts(spark, corpus, tokenizer):
    turns_by_conv, expected = defaultdict(list), []
    rows = read_rows(corpus, "conversations", "conv_id", "turn", "role", "text")
    for conv_id, _, role, text in sorted(rows, key=lambda row: row[:2]):
        turns_by_conv[conv_id].append((role, text or ""))
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                digest(transcript),
                len(assistant_text),
                digest(assistant_text),
            )
        )
    audit = queries.chat_audit(queries.read_table(spark, corpus, "conversations"))
    assert sorted(collect_rows(audit.drop("formatted_chars")).elements()) == expected


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert queries.chat_audit(make_turns_df(spark, [])).isEmpty()
