"""Test that packed sequences exactly reproduce the concatenated token ids of all documents."""

import zlib

import numpy as np
import pytest

from gapatlas.llm import queries
from gapatlas.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import documents, make_edge_case_rows, read_rows
from tests.support import get_final_plan, collect_rows


def test_packs_concatenated_documents_into_fixed_length_sequences(spark, tokenizer):
    encoder = tokenizer.open()
    rows = make_edge_case_rows()
    expected_tokens = [
        token for _, text in rows for token in (*encoder.encode(text or "").ids, 7)
    ]
    segments_df = pack_documents(
        documents(spark, rows), tokenizer, sequence_length=100, separator_id=7
    )
    sequences = (
        assemble_sequences(segments_df, 100, padding_id=-1)
        .toArrow()
        .sort_by("sequence_id")
        .to_pylist()
    )

    assert [sequence["sequence_id"] for sequence in sequences] == list(
        range(-(-len(expected_tokens) // 100))
    )
    assert [
        token
        for sequence in sequences
        for token in sequence["input_ids"]
        if token != -1
    ] == expected_tokens
    assert {sequence["n_tokens"] for sequence in sequences[:-1]} == {100}
    packed_doc_ids = [
        segment["doc_id"]
        for sequence in sequences
        for segment in sequence["boundaries"]
        if segment["start"] == 0
    ]
    assert packed_doc_ids == [doc_id for doc_id, _ in rows]
    assert "hashpartitioning(doc" not in get_final_plan(segments_df.drop("ids"))


@pytest.mark.parametrize(
    ("n_documents", "padded_lengths"),
    [(0, []), (10, [10]), (13, [10, 10]), (14, [10, 4])],
)
def test_last_sequence_is_padded_only_if_length_is_not_a_power_of_two(
    spark, tokenizer, n_documents, padded_lengths
):
    segments_df = pack_documents(
        documents(spark, [(1, None)] * n_documents), tokenizer, sequence_length=10
    )
    sequences = assemble_sequences(segments_df, 10).selectExpr(
        "sequence_id", "size(input_ids)"
    )
    assert sorted(collect_rows(sequences)) == list(enumerate(padded_lengths))


def test_query_covers_every_token_exactly_once(spark, tokenizer, corpus):
    encoder = tokenizer.open()
    expected = {
        doc_id: [*encoder.encode(text).ids, 0]
        for doc_id, text in read_rows(corpus, "documents", "doc_id", "text")
    }
    doc_offsets = dict.fromkeys(expected, 0)
    global_offset = 0
    for segment in (
        queries.packed_pieces(spark, corpus).orderBy("sequence_id", "offset").collect()
    ):
        ids = expected[segment.doc_id]
        assert (segment.sequence_id, segment.offset) == divmod(global_offset, 1024)
        assert (segment.start, segment.doc_tokens) == (
            doc_offsets[segment.doc_id],
            len(ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            np.array(ids[segment.start : segment.start + segment.length], "<u4")
        )
        doc_offsets[segment.doc_id] += segment.length
        global_offset += segment.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}
