"""Count tokens with a persistent cache, so that each text is encoded only once per tokenizer version.

The cache is an append-only Parquet directory of (``digest``, ``n_tokens``), partitioned by tokenizer digest.
A count is determined by the text and tokenizer digests, so an interrupted, repeated or concurrent run
leaves duplicate rows at worst.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, sha2, unhex

from gapatlas.llm.batches import iter_text_chunks
from gapatlas.llm.bloom_cascade import bloom_prefilter
from gapatlas.llm.documents import select_id_and_text
from gapatlas.llm.tokenizer import ID_TYPE, TokenizerFile
from gapatlas.operators.joins import salted_lookup
from gapatlas.sources import files
from gapatlas.sources.scratch import materialize

CACHE_SCHEMA = "digest binary, n_tokens long"


def _read_cached_counts(spark: SparkSession, partition_dir: str) -> DataFrame:
    files.make_folder(spark, partition_dir)
    return spark.read.schema(CACHE_SCHEMA).parquet(partition_dir)


def _get_uncached_texts(
    texts: DataFrame, doc_digests: DataFrame, cache_misses: DataFrame
) -> DataFrame:
    """Return one text per uncached digest. Most cache hits and local duplicates are dropped before the shuffle."""
    (n_digests,) = doc_digests.agg(approx_count_distinct("digest")).first()
    candidates = bloom_prefilter(
        texts.selectExpr("digest AS key", "text"), cache_misses.toDF("key"), n_digests
    )
    return (
        candidates.toDF("digest", "text")
        .dropDuplicates(["digest"])
        .join(cache_misses, "digest", "left_semi")
    )


def _encode(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    get_encoder = tokenizer.per_worker(texts.sparkSession, TokenizerFile.encoder)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"]):
                counts = pc.divide(
                    pc.binary_length(get_encoder()(chunk)).cast(pa.int64()),
                    ID_TYPE.itemsize,
                )
                yield pa.record_batch(
                    {"digest": batch["digest"][rows], "n_tokens": counts}
                )

    return texts.mapInArrow(count_batch_tokens, CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` (UTF-8) and ``n_tokens`` of its normalised ``text``.

    By default, normalisation only replaces null with an empty string, since any other change would affect
    the count. ``normalise`` applies custom steps before both hashing and counting. Texts missing from
    ``cache_dir`` are encoded once each, and their counts are appended before this function returns.

    Each input row produces one output row, even with a null or duplicate ``doc_id``. Empty texts have no
    tokens and long texts are not truncated. Other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    partition_dir = f"{cache_dir}/tokenizer={tokenizer.digest}"
    texts = select_id_and_text(docs)
    if normalise:
        texts = select_id_and_text(texts.withColumn("text", normalise(col("text"))))
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))

    doc_digests = materialize(
        texts.selectExpr("doc_id", "digest", "bigint(octet_length(text)) AS n_bytes")
    )
    cache_misses = materialize(
        doc_digests.select("digest")
        .distinct()
        .join(_read_cached_counts(spark, partition_dir), "digest", "left_anti")
    )
    if not cache_misses.isEmpty():
        _encode(
            _get_uncached_texts(texts, doc_digests, cache_misses), tokenizer
        ).write.mode("append").parquet(partition_dir)

    counts = (
        _read_cached_counts(spark, partition_dir)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return salted_lookup(doc_digests, counts, "digest", spread_by="doc_id").select(
        "doc_id", "n_bytes", "n_tokens"
    )
