"""Tokenize conversations and build a loss mask over the assistant's messages.

Each conversation is rendered in full and encoded once, with character offsets for every token. Turns and
tokens are both sorted spans of the same text, so two binary searches find a turn's token range.

A turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. The three markers are single
tokens, so no token crosses a text boundary. Roles and texts are escaped by inserting a backslash
between any ``<`` and ``|`` separated by zero or more backslashes. This prevents injection of markers or
other special tokens of that form, and removing the backslash restores the original text.
"""

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    length,
    lit,
    sort_array,
    struct,
)

from gapatlas.errors import GapAtlasError
from gapatlas.llm.batches import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_row_chunks,
)
from gapatlas.llm.tokenizer import SpanEncoder, TokenizerFile
from gapatlas.operators.joins import salted_lookup, union_all
from gapatlas.operators.ordering import with_running_total
from gapatlas.sources.scratch import materialize

TURN_START, ROLE_END, TURN_END = MARKERS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")

_TURN_PATTERN = re.compile("(.*?)".join(map(re.escape, MARKERS)), re.DOTALL)
_TURN_ORDER = ("turn", "role", "text")
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "trained"}


def escape(text: str) -> str:
    """Escape ``text`` so that it contains no ``<|``."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    """Restore the original text. Inverse of ``escape``."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def _with_parts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Add ``chars``, ``part`` and ``is_runaway`` to each turn. Only oversized conversations need a distributed sort."""
    chars = length("role") + length("text") + len("".join(MARKERS))
    sized = turns.withColumns(
        {"conversation": struct("conv_id"), "chars": chars, "part": lit(0).cast("long")}
    )
    oversized = materialize(
        sized.groupBy("conversation")
        .agg(F.sum("chars").alias("total"))
        .filter(col("total") > part_chars)
    )
    if oversized.isEmpty():
        return sized.withColumn("is_runaway", lit(False))
    flagged = salted_lookup(sized, oversized, "conversation").withColumn(
        "is_runaway", col("total").isNotNull()
    )
    running_totals = with_running_total(
        flagged.filter("is_runaway"), "conversation", _TURN_ORDER, "chars", "reached"
    )
    oversized_turns = running_totals.withColumn(
        "part", expr(f"(reached - chars) div {part_chars:d}")
    )
    return union_all([flagged.filter("NOT is_runaway"), oversized_turns])


def _encode_parts(
    parts: pa.RecordBatch, encode: SpanEncoder, trained_role: str, train_on_end: bool
) -> pa.RecordBatch:
    """Render, encode and mask a batch of parts. Offsets are batch-relative until the result is split by part."""
    turns = parts["turns"].flatten()
    n_turns = parts["turns"].value_lengths().to_numpy()
    turn_offsets = lengths_to_offsets(n_turns)
    role, text = (
        pa.array(map(escape, turns.field(name).to_pylist()), pa.string())
        for name in ("role", "text")
    )
    rendered = pc.binary_join_element_wise(
        TURN_START, role, ROLE_END, text, TURN_END, ""
    )
    formatted = pc.binary_join(list_array(rendered, turn_offsets), "")
    char_offsets = lengths_to_offsets(pc.utf8_length(rendered).to_numpy())
    end = char_offsets[1:] - len(TURN_END)
    begin = end - pc.utf8_length(text).to_numpy()

    tokens = encode(formatted)
    first_token = np.searchsorted(tokens.ends, begin, "right")
    end_token = np.searchsorted(tokens.begins, end, "left")
    is_trained = pc.equal(turns.field("role"), trained_role).to_numpy(
        zero_copy_only=False
    )
    mask = np.zeros(len(tokens.ids), dtype=bool)
    mask[
        concat_ranges(
            first_token[is_trained],
            (end_token + train_on_end - first_token)[is_trained],
        )
    ] = True

    char_base = np.repeat(char_offsets[turn_offsets[:-1]], n_turns)
    token_base = np.repeat(tokens.offsets[:-1], n_turns)
    spans = {
        "role": turns.field("role"),
        "begin": begin - char_base,
        "end": end - char_base,
        "first_token": first_token - token_base,
        "end_token": end_token - token_base,
    }
    return pa.record_batch(
        {
            "conv_id": parts["conv_id"],
            "part": parts["part"],
            "formatted": formatted,
            "input_ids": list_array(tokens.ids.astype(np.int32), tokens.offsets),
            "loss_mask": list_array(mask, tokens.offsets),
            "turns": list_array(pa.record_batch(spans).to_struct_array(), turn_offsets),
            "is_runaway": parts["is_runaway"],
        }
    )


def format_conversations(
    turns: DataFrame,
    tokenizer: TokenizerFile,
    trained_role: str = "assistant",
    train_on_end: bool = False,
    part_chars: int = 500_000,
) -> DataFrame:
    """Return the ``formatted`` text, ``input_ids``, ``loss_mask`` and ``turns`` spans per ``conv_id`` and ``part``.

    The input has one row per ``conv_id`` and ``turn``, with ``role`` and ``text`` columns. The mask covers
    the texts of ``trained_role``, plus their end markers if ``train_on_end`` is set. Markers missing from
    the vocabulary are assigned the first unused ids.

    Part 0 holds the turns that begin within the first ``part_chars`` characters, normally the whole
    conversation. Longer conversations are flagged ``is_runaway`` and split into parts that separate tasks
    process; concatenating them in order gives exactly the same result as a single rendering. Turns are
    never split or truncated.

    A null role or text is treated as empty. Rows with duplicate turn numbers are all kept, ordered by role
    and text, and null turn numbers sort last. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input gives empty output.
    """
    if tokenizer.library != "tokenizers":
        raise GapAtlasError(
            "Loss masks need token offsets, which take a .json tokenizer."
        )
    get_encoder = tokenizer.per_worker(
        turns.sparkSession, lambda file: file.span_encoder(MARKERS)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_row_chunks(batch["chars"].to_numpy()):
                yield _encode_parts(
                    batch[rows], get_encoder(), trained_role, train_on_end
                )

    normalized_turns = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"coalesce(bigint(turn), {2**63 - 1}) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER)))
    parts = _with_parts(normalized_turns, part_chars).groupBy(
        "conv_id", "part", "is_runaway"
    )
    return parts.agg(
        sorted_turns.alias("turns"), F.sum("chars").alias("chars")
    ).mapInArrow(
        encode_batches,
        "conv_id long, part long, formatted string, input_ids array<int>, loss_mask array<boolean>,"
        " turns array<struct<role string, begin long, end long, first_token long, end_token long>>, is_runaway boolean",
    )


def _decode_part(
    decoder: tokenizers.Tokenizer, ids: list[int], mask: np.ndarray
) -> dict:
    decoded = decoder.decode(ids, skip_special_tokens=False)
    turns = _TURN_PATTERN.findall(decoded)
    loss_spans = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    loss_text = "".join(
        unescape(decoder.decode(ids[start:end], skip_special_tokens=True))
        for start, end in loss_spans
    )
    return {
        "n_turns": len(turns),
        "loss_chars": len(loss_text),
        "formatted_chars": len(decoded),
        "transcript": "".join(
            f"{unescape(role)}\n{unescape(text)}\n" for role, text in turns
        ),
        "trained": loss_text,
    }


def decode_conversations(formatted: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Decode each ``format_conversations`` row from only its token ids and loss mask, as a trainer would see it.

    ``transcript`` contains role, newline, text, newline for each of the ``n_turns`` turns. ``trained`` contains
    the ``loss_chars`` code points covered by the mask. Both are unescaped. ``formatted_chars`` is the length of
    the full decoded text. ``conv_id``, ``part`` and ``is_runaway`` are passed through.
    """
    get_decoder = tokenizer.per_worker(
        formatted.sparkSession, lambda file: file.open(MARKERS)
    )
    passthrough_columns = ("conv_id", "part", "is_runaway")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_row_chunks(batch["input_ids"].value_lengths().to_numpy()):
                parts = zip(
                    *(
                        batch[name][rows].to_numpy(zero_copy_only=False)
                        for name in ("input_ids", "loss_mask")
                    )
                )
                decoded = [
                    _decode_part(get_decoder(), ids.tolist(), mask)
                    for ids, mask in parts
                ]
                columns = {
                    name: [part[name] for part in decoded] for name in decoded[0]
                }
                yield pa.record_batch(
                    {name: batch[name][rows] for name in passthrough_columns} | columns
                )

    return formatted.select(*passthrough_columns, "input_ids", "loss_mask").mapInArrow(
        decode_batches,
        "conv_id long, part long, is_runaway boolean, n_turns long, loss_chars long, formatted_chars long,"
        " transcript string, trained string",
    )


def _digest_oversized_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
    for conv_id, conv_parts in groupby(parts, key=itemgetter("conv_id")):
        counts, digests = dict.fromkeys(_COUNT_COLUMNS, 0), {
            name: hashlib.sha256() for name in _DIGEST_SOURCE_COLUMNS
        }
        for part in conv_parts:
            counts = {name: count + part[name] for name, count in counts.items()}
            for name, source in _DIGEST_SOURCE_COLUMNS.items():
                digests[name].update(part[source].encode())
        summary = counts | {
            name: digest.hexdigest() for name, digest in digests.items()
        }
        yield pa.RecordBatch.from_pylist([summary]).add_column(
            0, "conv_id", pa.array([conv_id], pa.int64())
        )


def audit_conversations(formatted: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Compute per-conversation counts and checksums from the output of ``decode_conversations``.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` of the transcript; ``loss_chars`` and ``loss_sha256``
    of the text covered by the mask; and ``formatted_chars``. Normal conversations are hashed without a shuffle.
    The parts of an oversized conversation are also decoded in parallel, but SHA-256 must consume their text in
    order, so it is streamed through a single task one batch at a time.
    """
    parts = materialize(
        decode_conversations(formatted, tokenizer)
        .withColumns(
            {
                name: expr(f"if(is_runaway, NULL, sha2({source}, 256))")
                for name, source in _DIGEST_SOURCE_COLUMNS.items()
            }
        )
        .withColumns(
            {
                source: expr(f"if(is_runaway, {source}, NULL)")
                for source in _DIGEST_SOURCE_COLUMNS.values()
            }
        )
    )
    sorted_parts = (
        parts.filter("is_runaway")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    oversized_summaries = sorted_parts.mapInArrow(
        _digest_oversized_conversations,
        "conv_id long, n_turns long, loss_chars long, formatted_chars long, turns_sha256 string, loss_sha256 string",
    )
    return union_all([parts.filter("NOT is_runaway"), oversized_summaries]).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
