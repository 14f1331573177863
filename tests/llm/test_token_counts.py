"""Tests for token counts against the tokenizer library, and for cache reads and writes."""

import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lower

from gapatlas.llm import queries
from gapatlas.llm.bloom_cascade import bloom_prefilter
from gapatlas.llm.token_counts import count_tokens
from gapatlas.llm.tokenizer import TokenizerFile
from tests.llm.support import documents, make_edge_case_rows
from tests.support import collect_rows


def test_counts_every_row_and_encodes_each_distinct_text_once(
    spark, tokenizer, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    reference = tokenizer.open()
    rows = make_edge_case_rows()
    expected = Counter(
        (key, len((text or "").encode()), len(reference.encode(text or "")))
        for key, text in rows
    )
    assert (
        collect_rows(count_tokens(documents(spark, rows), tokenizer, tmp_path))
        == expected
    )
    assert len(pq.read_table(tmp_path)) == len({text or "" for _, text in rows})


def test_cache_hits_are_scoped_to_tokenizer(spark, tokenizer, tmp_path):
    # A fake count identifies cache hits. It is stored twice to simulate two concurrent runs.
    cached = pa.table(
        {"digest": [hashlib.sha256(b"hello").digest()] * 2, "n_tokens": [999] * 2}
    )
    partition_dir = tmp_path / f"tokenizer={tokenizer.digest}"
    partition_dir.mkdir()
    pq.write_table(cached, partition_dir / "earlier.parquet")

    docs = documents(spark, [(1, "HELLO"), (2, "world")])
    for _ in range(2):
        assert set(
            collect_rows(count_tokens(docs, tokenizer, tmp_path, normalise=lower))
        ) == {(1, 5, 999), (2, 5, 1)}
        assert len(pq.read_table(partition_dir)) == 3
    other_counts = count_tokens(
        docs, TokenizerFile.load("word_bpe_49k.json"), tmp_path, normalise=lower
    )
    assert collect_rows(other_counts, "n_tokens") == {1: 2}


def test_empty_input_returns_no_rows(spark, tokenizer, tmp_path):
    assert count_tokens(documents(spark, []), tokenizer, tmp_path).isEmpty()


def test_text_at_exact_sequence_length_is_not_over_limit(spark, tokenizer, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": [" a" * 1024, " a" * 1025]}),
        tmp_path / "documents.parquet",
    )
    assert set(collect_rows(queries.token_counts(spark, tmp_path))) == {
        (1, 2048, 1024, False),
        (2, 2050, 1025, True),
    }


def test_counts_all_texts_when_most_are_cached(spark, tokenizer, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "repeat('ab ', id % 7) || id AS text"
    )
    reference = tokenizer.open()
    count_tokens(docs.filter("doc_id >= 20"), tokenizer, str(tmp_path))
    counts = dict(
        count_tokens(docs, tokenizer, str(tmp_path))
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert counts == {
        doc_id: len(reference.encode(text, add_special_tokens=False))
        for doc_id, text in docs.collect()
    }
    assert spark.read.parquet(str(tmp_path)).count() == 600


def test_bloom_prefilter_drops_most_cache_hits_and_keeps_all_misses(spark):
    df = spark.range(20_000).selectExpr("id", "unhex(sha2(string(id), 256)) AS key")
    misses = df.filter("id < 100").select("key")
    large_filter_ids, small_filter_ids = (
        {row.id for row in bloom_prefilter(df, misses, 20_000, max_bytes).collect()}
        for max_bytes in (2**20, 40)
    )
    assert large_filter_ids & small_filter_ids >= set(range(100))
    assert len(large_filter_ids) < 500 < len(small_filter_ids) < 10_000
