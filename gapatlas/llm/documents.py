"""Shared conventions and helpers for operators on document tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from gapatlas.sources.scratch import materialize

# A word is a sequence of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid name collisions with an operator's own columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and keep the row with the greatest text per id. Texts are shuffled only if ids are duplicated."""
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if (
        docs_with_id.groupBy("doc_id")
        .agg(count("*").alias("n"))
        .filter("n > 1")
        .isEmpty()
    ):
        return docs_with_id
    row = struct("*")
    max_row = max_by(row, struct(text_or_empty(), to_json(row)))
    return docs_with_id.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def deduplicate_by_component(
    docs: DataFrame, find_components: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate by id, then keep rows whose id is null or equals their ``component_id`` from ``find_components``."""
    unique_docs = deduplicate_by_id(docs)
    duplicates = materialize(
        find_components(unique_docs).filter("doc_id != component_id").select("doc_id")
    )
    deduplicated = unique_docs.join(
        duplicates, unique_docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 20% holdout set used for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by id hash and return their distinct (``text``, ``label``).

    Labels that are null or have no matching document are skipped. Only the sampled ids are broadcast, so the
    corpus is scanned once and never shuffled.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col(label_col).cast("int").alias("label"),
    ).dropna()
    sample = valid_labels.orderBy(xxhash64("doc_id"), "label").limit(max_examples)
    return materialize(
        select_id_and_text(docs)
        .join(broadcast(sample), "doc_id")
        .select("text", "label")
        .distinct()
    )
