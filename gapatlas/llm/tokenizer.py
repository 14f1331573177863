"""Broadcast pretrained tokenizers to the executors and apply them to Arrow columns."""

import hashlib
import json
import os
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from importlib.metadata import version
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from gapatlas.errors import GapAtlasError
from gapatlas.llm.batches import (
    binary_array,
    lengths_to_offsets,
    raw_bytes,
    run_offsets,
)

ID_TYPE = np.dtype("<u4")

# Encodes non-null texts as a binary column of token ids, packed as little-endian uint32.
Encoder = Callable[[pa.Array], pa.Array]
Built = TypeVar("Built")

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}


class TokenSpans(NamedTuple):
    """The concatenated tokens of a batch of texts: text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``.

    ``begins`` (inclusive) and ``ends`` (exclusive) are each token's code point offsets in the concatenated texts.
    """

    ids: np.ndarray
    offsets: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


SpanEncoder = Callable[[pa.Array], TokenSpans]


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

    Texts are encoded with the library's defaults, but without added special tokens, truncation
    or padding. The file only needs to exist on the driver.
    """

    library: str
    content: bytes

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Load a tokenizer file, resolving a relative ``name`` against ``directory`` (default ``$TOKENIZER_DIR``)."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in _LIBRARIES:
            raise GapAtlasError(
                f"A tokenizer file ends in {' or '.join(_LIBRARIES)}, unlike {path}."
            )
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """A hash of everything that can affect token ids: the library, its version and the file content."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def per_worker(
        self, spark: SparkSession, factory: Callable[["TokenizerFile"], Built]
    ) -> Callable[[], Built]:
        """Broadcast the file and return a getter for ``factory(file)``, cached across tasks in each Python worker."""
        library = self.library
        broadcast = spark.sparkContext.broadcast({"content": self.content})

        def get_or_create() -> Built:
            worker_cache = broadcast.value
            if "built" not in worker_cache:
                worker_cache["built"] = factory(
                    TokenizerFile(library, worker_cache["content"])
                )
            return worker_cache["built"]

        return get_or_create

    def encoder(self) -> Encoder:
        """Create an encoder for the current process."""
        if self.library == "sentencepiece":
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: _id_column(
                model.encode(texts.to_pylist(), num_threads=1)
            )
        tokenizer = self.open()
        if _supports_per_word_encoding(json.loads(self.content)):
            return _MemoizingEncoder(tokenizer)
        return lambda texts: _id_column(
            [
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
        )

    def span_encoder(self, special_tokens: Sequence[str] = ()) -> SpanEncoder:
        """Create an encoder for the current process that also returns token spans. Requires a .json file."""
        tokenizer = self.open(special_tokens)
        if _supports_per_word_encoding(json.loads(tokenizer.to_str())):
            return _MemoizingEncoder(tokenizer).spans
        return partial(_encode_with_spans, tokenizer)

    def open(self, special_tokens: Sequence[str] = ()) -> tokenizers.Tokenizer:
        """Build a ``Tokenizer`` from a .json file, single-threaded by default since Spark already uses every core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens(list(special_tokens))
        return tokenizer


def _id_column(id_lists: list[list[int]]) -> pa.Array:
    lengths = np.fromiter(map(len, id_lists), np.int64)
    return binary_array(
        np.fromiter(chain.from_iterable(id_lists), ID_TYPE), lengths_to_offsets(lengths)
    )


def _encode_with_spans(tokenizer: tokenizers.Tokenizer, texts: pa.Array) -> TokenSpans:
    ids, spans, position = [], [], 0
    for text in texts.to_pylist():
        encoding = tokenizer.encode(text, add_special_tokens=False)
        ids.append(np.array(encoding.ids, ID_TYPE))
        spans.append(position + np.array(encoding.offsets, np.int64).reshape(-1, 2))
        position += len(text)
    return TokenSpans(
        np.concatenate(ids),
        lengths_to_offsets(list(map(len, ids))),
        *np.concatenate(spans).T,
    )


# Byte-level BPE never merges a visible character with following whitespace, or a letter or digit
# with following punctuation. These byte sets are used to detect such boundaries.
_SPACES = b" \n"
_PUNCTUATION = b".,!?;:#$%&*"
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# The second-to-last byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"
# Text without spaces also has boundaries: three-byte Chinese and Japanese punctuation after an ideograph.
_CJK_PUNCTUATION = "、。，！？；："
_IDEOGRAPH_FIRST_BYTES = range(0xE5, 0xE9)


def _byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def _find_punctuation_after_ideographs(data: np.ndarray) -> np.ndarray:
    ends = (
        np.flatnonzero(
            (data[:-5] >= _IDEOGRAPH_FIRST_BYTES.start)
            & (data[:-5] < _IDEOGRAPH_FIRST_BYTES.stop)
        )
        + 3
    )
    punctuation_codes = [int.from_bytes(char.encode()) for char in _CJK_PUNCTUATION]
    return ends[
        np.isin(
            sum(data[ends + i].astype(np.int32) << 16 - 8 * i for i in range(3)),
            punctuation_codes,
        )
    ]


def _word_offsets(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where texts can be split without changing their byte-level BPE token ids."""
    is_visible_end = _byte_mask(data, _VISIBLE_ASCII).copy()
    is_visible_end[1:] |= (
        _byte_mask(data, _UTF8_CONTINUATION_BYTES)[1:]
        & ~_byte_mask(data, _WIDE_SPACE_BYTES)[:-1]
    )
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = is_visible_end[:-1] & _byte_mask(data, _SPACES)[1:]
    is_boundary[1:-1] |= (
        _byte_mask(data, _ALPHANUMERIC)[:-1] & _byte_mask(data, _PUNCTUATION)[1:]
    )
    is_boundary[_find_punctuation_after_ideographs(np.frombuffer(data, np.uint8))] = (
        True
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether this is plain byte-level BPE, with no added token affected by splitting at ``_word_offsets``."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            byte in model["vocab"]
            for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or set(token["content"])
            & set((_SPACES + _PUNCTUATION).decode() + _CJK_PUNCTUATION)
            for token in config.get("added_tokens", ())
        )
    )


class _MemoizingEncoder:
    """An encoder that caches token ids per word, producing the same ids as the library several times faster."""

    MEMO_WORDS = 600_000
    LONGEST_MEMO_WORD = 40
    # The library uses over 100 bytes of memory per token, so limit each call to roughly this many characters.
    CHARS_PER_CALL = 100_000

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._tokenizer = tokenizer
        self._memo: dict[str, bytes] = {}
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = raw_bytes(texts)
        word_offsets = _word_offsets(data.tobytes(), text_offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.cast(pa.string()).to_numpy(
            zero_copy_only=False
        )
        ids, id_offsets = raw_bytes(
            pa.array(self._look_up(distinct_words), pa.large_binary()).take(
                words.indices
            )
        )
        return binary_array(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def spans(self, texts: pa.Array) -> TokenSpans:
        """Return token ids with their spans, derived from each token's byte length."""
        packed, id_offsets = raw_bytes(self(texts))
        ids = packed.view(ID_TYPE)
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        char_offsets = lengths_to_offsets(
            ~_byte_mask(raw_bytes(texts)[0].tobytes(), _UTF8_CONTINUATION_BYTES)
        )
        return TokenSpans(
            ids,
            id_offsets // ID_TYPE.itemsize,
            char_offsets[byte_offsets[:-1] + 1] - 1,
            char_offsets[byte_offsets[1:]],
        )

    def _look_up(self, words: np.ndarray) -> list[bytes]:
        if len(self._memo) > self.MEMO_WORDS:
            # Evict the newest entries first, since frequent words tend to be cached early.
            while len(self._memo) > 0.75 * self.MEMO_WORDS:
                self._memo.popitem()
        ids_per_word = list(map(self._memo.get, words))
        miss_indices = [index for index, ids in enumerate(ids_per_word) if ids is None]
        batch_offsets = run_offsets(
            np.cumsum(list(map(len, words[miss_indices]))) // self.CHARS_PER_CALL
        )
        encoded = (
            self._encode(words[miss_indices[start:end]].tolist())
            for start, end in pairwise(batch_offsets.tolist())
        )
        for index, ids in zip(miss_indices, chain.from_iterable(encoded)):
            ids_per_word[index] = ids
            if len(words[index]) <= self.LONGEST_MEMO_WORD:
                self._memo[words[index]] = ids
        return ids_per_word

    def _encode(self, words: list[str]) -> list[bytes]:
        """Encode all words in one call, then split the ids by word using each token's byte length."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        _, word_offsets = raw_bytes(pa.array(words, pa.large_string()))
        id_offsets = (
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets)
            * ID_TYPE.itemsize
        )
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise(id_offsets.tolist())]
