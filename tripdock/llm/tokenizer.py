"""Encode full texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

import os
import re
import string
import struct
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripdock.llm.words import lengths_to_offsets

# Token ids are serialized to binary as packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Large enough that most words occur more than once per chunk.
ENCODING_CHUNK_BYTES = 1 << 21

# About 150 MB per worker.
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def default_tokenizer_file() -> str:
    """Return the path to the byte-level BPE vocabulary in ``$TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


class TextEncoder:
    """Encodes texts inside Spark tasks and appends ``end_id`` to each.

    No other special tokens are added, and special token strings in the input are treated as plain
    text. The tokenizer file is broadcast, so executors don't need a local copy.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        self._definition = spark.sparkContext.broadcast(
            Path(tokenizer_file).read_text("utf-8")
        )
        self._end = np.array([end_id], ID_TYPE).tobytes()

    def __call__(self, texts: Sequence[bytes]) -> list[bytes]:
        return [
            ids + self._end
            for ids in _get_encoder(self._definition.value).encode(texts)
        ]


class _WordCachingEncoder:
    """Caches token ids per word when the tokenizer guarantees that no token spans two words."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = (
            _build_split_boundary_table()
            if _splits_at_word_boundaries(self._tokenizer)
            else None
        )
        self._model = self._tokenizer.model
        self._stand_ins = _stand_ins()
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        if self._cuts is None:
            return [self._encode_whole(text) for text in texts]
        data = b"".join([*texts, b" "])
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_word_start = np.empty(len(data), bool)
        is_word_start[1:] = self._cuts[
            np.ndarray(len(data) - 1, "<u2", data, strides=(1,))
        ]
        is_word_start[text_offsets] = True
        offsets = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary.to_numpy(zero_copy_only=False)).take(
            dict_encoded.indices
        )
        ids_by_text = pa.LargeListArray.from_arrays(
            np.searchsorted(offsets, text_offsets), ids
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _ids_of(self, words: Sequence[bytes]) -> pa.Array:
        get_cached = self._known.get
        return pa.array(
            [get_cached(word) or self._learn(word) for word in words], pa.large_binary()
        )

    def _learn(self, word: bytes) -> bytes:
        """Encode a word and cache it if short. Latin words never split, so skip pre-tokenizing."""
        if _LATIN_WORD.fullmatch(word.decode(errors="replace")):
            tokens = self._model.tokenize(
                word.decode("latin-1").translate(self._stand_ins)
            )
            ids = _pack_token_ids([token.id for token in tokens])
        else:
            ids = self._encode_whole(word)
        if len(self._known) >= _MAX_CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries.
            for _ in range(_MAX_CACHED_WORDS // 4):
                self._known.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known[word] = ids
        return ids

    def _encode_whole(self, text: bytes) -> bytes:
        decoded = [text.decode(errors="replace")]
        return _pack_token_ids(
            self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)[0].ids
        )


_get_encoder = lru_cache(maxsize=1)(_WordCachingEncoder)


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _stand_ins() -> str:
    """Build the byte-to-Unicode table for byte-level BPE. Printable bytes map to themselves."""
    alphabet = ByteLevel.alphabet()
    placeholders = iter(sorted(char for char in alphabet if ord(char) > 255))
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(placeholders)
        for byte in range(256)
    )


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _build_split_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that the byte-level pre-tokenizer always splits.

    It splits between a non-whitespace character and following whitespace, and between a letter
    and following punctuation.
    """
    letters = list(string.ascii_letters.encode())
    punctuation = list(string.punctuation.encode())
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[
        np.ix_(list(string.whitespace.encode()), _non_whitespace_final_bytes())
    ] = True
    is_boundary[np.ix_(punctuation, letters)] = True
    return is_boundary.ravel()


def _non_whitespace_final_bytes() -> list[int]:
    """Return the byte values that never end a whitespace character in UTF-8."""
    spaces = (char for char in map(chr, range(0x3001)) if char.isspace())
    return sorted(set(range(256)) - {space.encode()[-1] for space in spaces})
