"""Tests that the batch encoders match the tokenizer libraries' output for each text."""

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from gapatlas.errors import GapAtlasError
from gapatlas.llm.chat import MARKERS
from gapatlas.llm.tokenizer import ID_TYPE, TokenizerFile, _word_offsets
from tests.llm.support import EDGE_CASE_TEXTS

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000.,!#'<|>aZ7éà语𝔘",
    "'s",
    "'ll",
    "<|endoftext|>",
]
FRAGMENTS += ["语。", "的，", "䷀、", "！"]


def decode_token_ids(column: pa.Array) -> list[list[int]]:
    return [np.frombuffer(ids, ID_TYPE).tolist() for ids in column.to_pylist()]


def test_per_word_encoding_matches_library_ids(tokenizer):
    reference = tokenizer.open()
    encoder = tokenizer.encoder()
    encoder.MEMO_WORDS, encoder.CHARS_PER_CALL = 50, 7

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
                "".join
            ),
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert decode_token_ids(encoder(pa.array(["skipped", *texts])[1:])) == expected

    assert_ids_match()


def test_text_without_spaces_splits_on_cjk_punctuation():
    data = "今天天气很好，我们去公园。".encode() * 1000
    assert np.diff(_word_offsets(data, np.array([0, len(data)]))).max() == 21


def test_spans_match_library_offsets(tokenizer):
    reference = tokenizer.open(MARKERS)
    encoder = tokenizer.span_encoder(MARKERS)
    fragments = (
        st.sampled_from(FRAGMENTS) | st.sampled_from(MARKERS) | st.text(max_size=2)
    )

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(st.lists(fragments, max_size=25).map("".join), min_size=1, max_size=4)
    )
    def assert_spans_match(texts):
        spans, char_offset = encoder(pa.array(texts)), 0
        for text, start, end in zip(texts, spans.offsets, spans.offsets[1:]):
            expected = reference.encode(text, add_special_tokens=False)
            tokens = slice(start, end)
            assert spans.ids[tokens].tolist() == expected.ids
            assert (
                list(
                    zip(
                        spans.begins[tokens] - char_offset,
                        spans.ends[tokens] - char_offset,
                    )
                )
                == expected.offsets
            )
            char_offset += len(text)

    assert_spans_match()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizer_types_match_library_ids(tokenizer, name):
    other = TokenizerFile.load(name)
    texts = [(text or "")[:2000] for text in EDGE_CASE_TEXTS]
    if other.library == "sentencepiece":
        expected = sentencepiece.SentencePieceProcessor(
            model_proto=other.content
        ).encode(texts)
    else:
        expected = [
            encoding.ids
            for encoding in other.open().encode_batch(texts, add_special_tokens=False)
        ]
    assert decode_token_ids(other.encoder()(pa.array(texts))) == expected
    assert other.digest != tokenizer.digest


def test_unsupported_file_type_raises():
    with pytest.raises(GapAtlasError):
        TokenizerFile.load("vocabulary.txt")
