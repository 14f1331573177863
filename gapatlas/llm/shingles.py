"""Word shingles of a corpus, and which of them its documents have in common.

A shingle is represented by a 64-bit fingerprint. There are hundreds of shingles per document, so they
travel between tasks in packed arrays, a row per chunk of texts and bucket, rather than a row each.

A large corpus has more buckets than a chunk has shingles, which would leave one shingle to a pack. Packs
then go in two hops: a chunk makes one per block of buckets, and a relay that has gathered many chunks'
packs for a block parts them by bucket. Either hop fans out by the square root of the number of buckets.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from gapatlas.llm.batches import (
    binary_array,
    hash_strings,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
    run_offsets,
    mix64,
    split_words,
    iter_text_chunks,
)
from gapatlas.sources.scratch import materialize

_PRIME = 2**31 - 1
_MULTIPLIER = 1_583_458_089

# A shingle seen this often in one chunk of texts may be hot. At most so many hot ones are broadcast: 8 MB.
_MIN_CHUNK_OCCURRENCES = 3
_MAX_HOT_SHINGLES = 500_000

# At most so many sets with exact copies are broadcast: 12 MB.
_MAX_COPIED_SETS = 500_000
_DIGEST_TYPE = np.dtype("S16")

# With more buckets than this, a chunk's packs hold under ten shingles each, and their rows outweigh a second hop.
DIRECT_BUCKETS = 32_768

_ENTRY_TYPES = {"shingle": np.int64, "owner": np.int64, "count": np.int32}


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of all texts, one text after the other, and where each text's begin.

    A-Z is lower-cased. A text with fewer than ``width`` words has one shingle, and without words none.
    """
    vocabulary, codes, word_offsets = split_words(pc.ascii_lower(texts))
    n_words = np.diff(word_offsets)
    # Zeros after each text keep windows from reaching into the next, and fill up those of short texts.
    starts = lengths_to_offsets(n_words + width)
    words = np.zeros(starts[-1] + width, dtype=np.uint64)
    words[concat_ranges(starts[:-1], n_words)] = hash_strings(vocabulary)[codes]
    windows = words[: starts[-1]]
    for step in range(1, width):
        windows = mix64(windows) + words[step : starts[-1] + step]

    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    shingles = windows[concat_ranges(starts[:-1], n_windows)].view(np.int64)
    offsets = lengths_to_offsets(n_windows)
    for first, last in pairwise(offsets.tolist()):
        shingles[first:last].sort()
    is_new = shingles != np.roll(shingles, 1)
    is_new[offsets[:-1][n_windows > 0]] = True
    return shingles[is_new], lengths_to_offsets(is_new)[offsets]


def _compute_digests(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(shingles[first:last])
        for first, last in pairwise(offsets.tolist())
    ]


@dataclass(frozen=True)
class CorpusProfile:
    """A first look at the ``texts`` (``doc_id``, ``text``), whose ids are distinct.

    ``documents`` has each one's ``n_shingles`` and the ``digest`` of its set. ``sets`` has each
    distinct digest with its ``size``, its number of ``copies`` and their smallest id as ``set_id``.
    ``sightings`` counts the shingles that turned up several times within a chunk of texts.
    """

    texts: DataFrame
    width: int
    documents: DataFrame
    sets: DataFrame
    sightings: DataFrame


def profile_corpus(texts: DataFrame, width: int) -> CorpusProfile:
    """Scan the texts once, keeping a few numbers per document."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"]):
                shingles, offsets = shingle_sets(chunk, width)
                distinct, counts = np.unique(shingles, return_counts=True)
                columns = {
                    "doc_id": batch["doc_id"][rows],
                    "n_shingles": np.diff(offsets),
                    "digest": _compute_digests(shingles, offsets),
                    "shingle": distinct[counts >= _MIN_CHUNK_OCCURRENCES],
                    "count": counts[counts >= _MIN_CHUNK_OCCURRENCES],
                }
                yield pa.record_batch(
                    {
                        name: list_array(values, [0, len(values)])
                        for name, values in columns.items()
                    }
                )

    schema = "doc_id array<long>, n_shingles array<long>, digest array<binary>, shingle array<long>, count array<long>"
    chunks = materialize(texts.mapInArrow(summarize, schema))
    documents = chunks.selectExpr("inline(arrays_zip(doc_id, n_shingles, digest))")
    sets = documents.groupBy("digest").agg(
        F.min("doc_id").alias("set_id"),
        F.min("n_shingles").alias("size"),
        F.count("*").alias("copies"),
    )
    sightings = chunks.selectExpr("inline(arrays_zip(shingle, count))").groupBy(
        "shingle"
    )
    return CorpusProfile(
        texts,
        width,
        documents,
        materialize(sets),
        sightings.agg(F.sum("count").alias("count")),
    )


def _pack(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket, with that bucket's entries of each column as bytes."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(bucket[order])
    packed = {
        name: binary_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket[order[offsets[:-1]]], **packed})


def _unpack(packs: pa.Table, name: str) -> np.ndarray:
    return raw_bytes(packs[name].combine_chunks())[0].view(_ENTRY_TYPES[name])


@dataclass(frozen=True)
class _ShuffleRouter:
    """Takes entries to the ``bucket_of`` their shingle and owner, through a relay if a ``block`` is several buckets."""

    bucket_of: Callable[[np.ndarray, np.ndarray], np.ndarray]
    block: int

    def send(self, **entries: np.ndarray) -> pa.RecordBatch:
        """Pack entries inside a task. A block has a relay per bucket, and a task uses the same one in every attempt."""
        bucket = self.bucket_of(entries["shingle"], entries["owner"])
        if self.block > 1:
            bucket += TaskContext.get().partitionId() % self.block - bucket % self.block
        return _pack(bucket, **entries)

    def delivered(self, sent: DataFrame) -> DataFrame:
        """The entries that were sent, in packs that name their own bucket."""

        def relay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                packs = pa.table(batch).drop_columns("bucket")
                entries = {name: _unpack(packs, name) for name in packs.column_names}
                yield _pack(
                    self.bucket_of(entries["shingle"], entries["owner"]), **entries
                )

        if self.block == 1:
            return sent
        return (
            sent.repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(relay, sent.schema)
        )


def _document_bucket(doc_id, n_buckets: int):
    """Works alike on a column and on an array, whatever sign their remainders take."""
    return (doc_id % _PRIME + _PRIME) % _PRIME * _MULTIPLIER % _PRIME % n_buckets


def _find_indices(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where each value stands in ``among``, or -1."""
    return pc.index_in(pa.array(values), pa.array(among)).fill_null(-1).to_numpy()


def _find_most_duplicated_sets(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The sorted digests and the ids of the sets whose exact copies hold the most shingles."""
    copied = sets.filter("copies > 1").orderBy(
        expr("(copies - 1) * size").desc(), "digest"
    )
    listed = (
        copied.limit(_MAX_COPIED_SETS)
        .select("digest", "set_id")
        .toArrow()
        .sort_by("digest")
    )
    return (
        np.array(listed["digest"].to_pylist(), _DIGEST_TYPE),
        listed["set_id"].to_numpy(),
    )


def _is_duplicate(
    doc_id: np.ndarray, digests: list[bytes], listed: np.ndarray, set_id: np.ndarray
) -> np.ndarray:
    """Which documents have one of the ``listed`` digests, but not the smallest id among those that do."""
    if not len(listed):
        return np.zeros(len(doc_id), dtype=bool)
    digest = np.array(digests, _DIGEST_TYPE)
    place = np.searchsorted(listed[:-1], digest)
    return (listed[place] == digest) & (set_id[place] != doc_id)


def _find_shared_shingles(
    census: CorpusProfile, n_buckets: int, block: int, hot_count: int
) -> DataFrame:
    """Packs, by bucket of document, of each shingle that its ``owner`` may share, with a corpus-wide ``count``.

    Shingles meet in the bucket of their fingerprint to be counted. One sighted ``hot_count`` times is
    known to be shared already, so it is salted by document instead and its sightings are its count.

    A much-copied set is sent once, and its copies stay where they are scanned. Copies of other sets
    travel along. That can only make a shingle look shared when it is not, which loses no link.
    """
    context = census.texts.sparkSession.sparkContext
    frequent = census.sightings.filter(col("count") >= hot_count).orderBy(
        desc("count"), "shingle"
    )
    listed = frequent.limit(_MAX_HOT_SHINGLES).toArrow()
    hot = context.broadcast(
        {name: listed[name].to_numpy() for name in listed.schema.names}
    )
    copied = context.broadcast(_find_most_duplicated_sets(census.sets))
    width = census.width

    def counting_bucket(shingle: np.ndarray, owner: np.ndarray) -> np.ndarray:
        bucket = shingle % n_buckets
        is_hot = _find_indices(shingle, hot.value["shingle"]) >= 0
        bucket[is_hot] = _document_bucket(owner[is_hot], n_buckets)
        return bucket

    outward = _ShuffleRouter(counting_bucket, block)
    homeward = _ShuffleRouter(
        lambda _, owner: _document_bucket(owner, n_buckets), block
    )

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"]):
                shingle, offsets = shingle_sets(chunk, width)
                doc_id = batch["doc_id"][rows].to_numpy()
                sizes = np.diff(offsets)
                is_sent = ~_is_duplicate(
                    doc_id, _compute_digests(shingle, offsets), *copied.value
                )
                yield outward.send(
                    shingle=shingle[np.repeat(is_sent, sizes)],
                    owner=np.repeat(doc_id, sizes * is_sent),
                )

    def tally(packs: pa.Table) -> pa.Table:
        shingle = _unpack(packs, "shingle")
        owner = _unpack(packs, "owner")
        distinct, which, count = np.unique(
            shingle, return_inverse=True, return_counts=True
        )
        hot_place = _find_indices(distinct, hot.value["shingle"])
        count[hot_place >= 0] = hot.value["count"][hot_place[hot_place >= 0]]
        count = np.minimum(count, _PRIME).astype(np.int32)[which]
        return pa.table(
            homeward.send(
                shingle=shingle[count > 1],
                owner=owner[count > 1],
                count=count[count > 1],
            )
        )

    schema = "bucket long, shingle binary, owner binary"
    scattered = outward.delivered(census.texts.mapInArrow(scatter, schema))
    return homeward.delivered(
        scattered.groupBy("bucket").applyInArrow(tally, f"{schema}, count binary")
    )


def find_candidate_sets(
    census: CorpusProfile,
    threshold: Fraction,
    shingles_per_bucket: int,
    hot_count: int,
    direct_buckets: int = DIRECT_BUCKETS,
) -> DataFrame:
    """The distinct sets that can reach ``threshold`` with another: ``set_id``, ``size``, ``copies`` and ``shingles``.

    Such a set shares at least that part of its shingles with the rest of the corpus. ``shingles``
    holds only the shared ones, which is all that an intersection needs. With shingles ordered by
    count, the first one that two similar sets have in common is among the ``rarest`` of both.
    """
    (total,) = census.documents.agg(F.sum("n_shingles")).first()
    n_buckets = max(math.ceil((total or 0) / shingles_per_bucket), 1)
    block = math.isqrt(n_buckets) if n_buckets > direct_buckets else 1

    def gather(packs: pa.Table, sets: pa.Table) -> pa.Table:
        shingle = _unpack(packs, "shingle")
        count = _unpack(packs, "count")
        member = _find_indices(_unpack(packs, "owner"), sets["set_id"].to_numpy())
        n_shared = np.bincount(member[member >= 0], minlength=len(sets))
        needed = -(
            -sets["size"].to_numpy() * threshold.numerator // threshold.denominator
        )
        linkable = n_shared >= needed

        kept = np.flatnonzero(np.append(linkable, False)[member])
        ordered = shingle[kept[np.lexsort((shingle[kept], count[kept], member[kept]))]]
        offsets = lengths_to_offsets(n_shared[linkable])
        n_rarest = (n_shared - needed + 1)[linkable]
        return (
            sets.select(["set_id", "size", "copies"])
            .filter(pa.array(linkable))
            .append_column("shingles", list_array(ordered, offsets))
            .append_column(
                "rarest",
                list_array(
                    ordered[concat_ranges(offsets[:-1], n_rarest)],
                    lengths_to_offsets(n_rarest),
                ),
            )
        )

    sets = census.sets.filter("size > 0").select(
        _document_bucket(col("set_id"), n_buckets).alias("bucket"),
        "set_id",
        "size",
        "copies",
    )
    return (
        _find_shared_shingles(census, n_buckets, block, hot_count)
        .groupBy("bucket")
        .cogroup(sets.groupBy("bucket"))
        .applyInArrow(
            gather,
            "set_id long, size long, copies long, shingles array<long>, rarest array<long>",
        )
    )
