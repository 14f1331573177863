"""Pack documents into fixed-length training sequences by concatenating and chunking their tokens.

The first pass tokenizes each partition and stores every document with its token offset in that
partition. A prefix sum over the partition totals converts these to offsets in one global token stream,
and the second pass splits each document at sequence boundaries. Neither pass shuffles token data.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, expr, transform

from gapatlas.llm.batches import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
    iter_text_chunks,
)
from gapatlas.llm.documents import select_id_and_text
from gapatlas.llm.tokenizer import ID_TYPE, TokenizerFile
from gapatlas.sources.scratch import materialize


def _encode_partitions(
    docs: DataFrame, tokenizer: TokenizerFile, separator_id: int
) -> DataFrame:
    get_encoder = tokenizer.per_worker(docs.sparkSession, TokenizerFile.encoder)
    separator = np.array([separator_id], ID_TYPE).tobytes()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        total_tokens = 0
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                token_ids = pc.binary_join_element_wise(
                    get_encoder()(texts), separator, b""
                )
                offsets = total_tokens + lengths_to_offsets(
                    pc.binary_length(token_ids).to_numpy() // ID_TYPE.itemsize
                )
                total_tokens = offsets[-1]
                yield pa.record_batch(
                    {
                        "part": np.full(len(texts), partition_id),
                        "before_in_part": offsets[:-1],
                        "doc_id": batch["doc_id"][rows],
                        "doc_tokens": np.diff(offsets),
                        "ids": token_ids,
                    }
                )

    schema = "part long, before_in_part long, doc_id long, doc_tokens long, ids binary"
    return select_id_and_text(docs).mapInArrow(encode_partition, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    sequence_length: int = 1024,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per segment.

    A document is encoded as the token ids of its ``text`` followed by ``separator_id``, ``doc_tokens``
    in total. A segment holds ``length`` tokens from position ``start``, as little-endian 32-bit ``ids``,
    and begins at ``offset`` in sequence ``sequence_id``. Input order is preserved, and all sequences
    except the last are full.

    Null or empty text produces only the separator, and long texts span as many sequences as needed.
    Every row is packed, even with a null or duplicate ``doc_id``; ``doc_offset``, the document's global
    token offset, distinguishes duplicates. Other columns are ignored, and empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("A sequence holds at least one token.")
    # Materialize so that totals and segments use the same partitions, even after an executor is lost.
    encoded = materialize(_encode_partitions(docs, tokenizer, separator_id))
    # Only one row per partition, regardless of the document count.
    partition_offsets = (
        encoded.groupBy("part")
        .agg(F.sum("doc_tokens").alias("total"))
        .selectExpr("part", "sum(total) OVER (ORDER BY part) - total AS before_part")
    )
    seq_len = f"{sequence_length:d}"
    bytes_per_token = ID_TYPE.itemsize
    sequence_ids = f"explode(sequence(doc_offset div {seq_len}, (doc_offset + doc_tokens - 1) div {seq_len}))"
    return (
        encoded.join(broadcast(partition_offsets), "part")
        .withColumn("doc_offset", expr("before_part + before_in_part"))
        .withColumn("sequence_id", expr(sequence_ids))
        .withColumn("start", expr(f"greatest(sequence_id * {seq_len} - doc_offset, 0)"))
        .withColumn(
            "length",
            expr(
                f"least((sequence_id + 1) * {seq_len} - doc_offset, doc_tokens) - start"
            ),
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            f"substring(ids, int(start * {bytes_per_token} + 1), int(length * {bytes_per_token})) AS ids",
            "doc_tokens",
            "sequence_id",
            f"(doc_offset + start) % {seq_len} AS offset",
            "doc_offset",
        )
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Build one training row per ``sequence_id`` with ``input_ids``, unpadded ``n_tokens`` and document ``boundaries``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """

    @arrow_udf("array<int>")
    def pad_sequences(token_bytes: pa.Array) -> pa.Array:
        data, byte_offsets = raw_bytes(token_bytes)
        lengths = np.diff(byte_offsets) // ID_TYPE.itemsize
        offsets = lengths_to_offsets(
            np.where(lengths & (lengths - 1), sequence_length, lengths)
        )
        token_ids = np.full(offsets[-1], padding_id, dtype=np.int32)
        token_ids[concat_ranges(offsets[:-1], lengths)] = data.view(ID_TYPE)
        return list_array(token_ids, offsets)

    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr(
            "sort_array(collect_list(struct(offset, doc_id, start, length, ids))) AS pieces"
        ),
    )
    return sequences.select(
        "sequence_id",
        pad_sequences(
            expr("aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids))")
        ).alias("input_ids"),
        "n_tokens",
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )
