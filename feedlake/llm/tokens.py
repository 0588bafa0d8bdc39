"""Tokenization of documents into chunks of token ids, using a byte-level BPE tokenizer."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlake.llm import arrays
from feedlake.llm.words import text_batches

CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
BATCH_BYTES = 1 << 21
CACHED_WORDS = 1_000_000
WORDS_PER_CALL = 64


def tokenize_into_chunks(
    documents: DataFrame, tokenizer_file: str, max_length: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize ``documents(doc_id, text)`` into chunks of up to ``max_length`` ids, with no shuffle.

    Each document is encoded in full and followed by ``end_id``; a null or empty text yields only
    ``end_id``. Longer documents are split so that only the first chunk can be short. Each output
    row has the chunk index ``piece``, its token offset ``start`` in the document, its ``length``,
    and its ``ids`` as little-endian 32-bit integers. Duplicate rows are tokenized independently,
    and other columns are ignored. ``tokenizer_file`` is a ``tokenizers`` file that is broadcast
    from the driver, so it need not exist on the executors.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_byte_level_tokenizer(json.loads(definition))
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(definition)
    text = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    tokenize_partition = partial(
        _tokenize_batches, broadcast_definition, max_length, end_id
    )
    return documents.select(F.col("doc_id").cast("long"), text).mapInArrow(
        tokenize_partition, CHUNK_SCHEMA
    )


def _validate_byte_level_tokenizer(definition: dict) -> None:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_standard_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        not is_standard_byte_level
        or pre_tokenizer["add_prefix_space"]
        or definition.get("normalizer")
    ):
        raise ValueError(
            "Need a byte-level BPE tokenizer without normalizer or prefix space"
        )
    for token in definition["added_tokens"]:
        if (
            set(token["content"]) & set(" \n.,")
            or token["rstrip"]
            or token["single_word"]
        ):
            raise ValueError(
                f"The added token {token['content']!r} can span several words"
            )


class _WordEncoder:
    """Encodes texts by tokenizing each distinct word once and caching its token ids.

    A byte-level tokenizer never merges a visible character with the whitespace after it, or a
    letter with punctuation. Splitting a text at these boundaries and encoding the parts therefore
    gives the same ids as encoding the whole text.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        utf8_bytes, text_offsets = arrays.from_binary(texts, np.uint8)
        is_boundary = _is_token_boundary(utf8_bytes)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary(utf8_bytes, boundaries).dictionary_encode()
        cache_indices = self._remember(words.dictionary)[words.indices.to_numpy()]
        encoded = self._ids.take(cache_indices)
        offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        return encoded.values.to_numpy(), offsets

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching misses."""
        if len(self._words) > CACHED_WORDS or self._ids.nbytes > 32 * CACHED_WORDS:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._tokenize(uncached_words)])
        return cache_indices

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, batching adjacent words that meet at a token boundary."""
        utf8_bytes, offsets = arrays.from_binary(words, np.uint8)
        needs_split = ~_is_token_boundary(utf8_bytes)[offsets]
        needs_split[::WORDS_PER_CALL] = True
        id_arrays = [np.empty(0, np.uint32)]
        for batch_text in (
            arrays.to_binary(utf8_bytes, offsets[needs_split])
            .view(pa.string())
            .to_pylist()
        ):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch_text], add_special_tokens=False
            )
            id_arrays.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(id_arrays)
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, offsets), ids
        )


def _is_token_boundary(utf8_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where UTF-8 bytes can be split without changing their tokens."""
    is_boundary = np.zeros(len(utf8_bytes) + 1, bool)
    spaces = (
        np.flatnonzero((utf8_bytes[3:] == ord(" ")) | (utf8_bytes[3:] == ord("\n"))) + 3
    )
    # Non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    may_follow_space = (utf8_bytes[spaces - 2] == 0xC2) | (
        (utf8_bytes[spaces - 3] >= 0xE1) & (utf8_bytes[spaces - 3] <= 0xE3)
    )
    is_boundary[spaces] = (utf8_bytes[spaces - 1] > ord(" ")) & ~may_follow_space
    punctuation = (
        np.flatnonzero((utf8_bytes[1:] == ord(".")) | (utf8_bytes[1:] == ord(","))) + 1
    )
    is_boundary[punctuation] = (utf8_bytes[punctuation - 1] >= ord("a")) & (
        utf8_bytes[punctuation - 1] <= ord("z")
    )
    return is_boundary


def _tokenize_batches(
    definition: Broadcast,
    max_length: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or _WordEncoder(definition.value)
        for row_slice in text_batches(batch["text"], BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            n_chunks = -(-doc_lengths // max_length)
            doc_index = np.repeat(np.arange(len(doc_lengths)), n_chunks)
            chunk_index = arrays.concat_ranges(0, n_chunks)
            ends = (
                doc_lengths[doc_index]
                - (n_chunks[doc_index] - 1 - chunk_index) * max_length
            )
            starts = np.maximum(ends - max_length, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": arrays.to_binary(
                        ids, arrays.lengths_to_offsets(ends - starts)
                    ),
                }
            )
