"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starcast.llm.batches import (
    BATCH_BYTES,
    Batches,
    flatten_lists,
    limit_arrow_batch_size,
    list_array,
    concat_ranges,
    split_words,
    iter_text_chunks,
)
from starcast.llm.rows import doc_id, doc_text

TOKEN_DTYPE = np.dtype("<u4")

_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PLAIN_WORD = f"^(?P<stem>[{_LETTERS}]+)(?P<marks>[!-&(-/:;?]*)$"
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result if it exceeds ``max_length``.

    Returns ``doc_id``, a zero-based ``piece``, ``start`` and ``length`` in tokens, and ``ids`` as
    little-endian unsigned 32-bit integers. Null or empty text yields only the EOS token. Rows with
    a null or duplicate ``doc_id`` are processed normally. ``tokenizer_file`` is a ``tokenizers``
    JSON file and is read only on the driver.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )

    def tokenize(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = None
        # Larger chunks have a higher share of duplicate words, which are encoded only once.
        for chunk in iter_text_chunks(batches, BATCH_BYTES):
            encoder = encoder or _Encoder(tokenizer_broadcast.value)
            ids, offsets = encoder.encode(chunk["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id)
            yield _split_into_pieces(
                chunk["doc_id"], ids_with_eos, np.diff(offsets) + 1, max_length
            )

    return (
        limit_arrow_batch_size(docs)
        .select(doc_id(), doc_text())
        .mapInArrow(tokenize, _PIECE_SCHEMA)
    )


class _Encoder:
    """Tokenizer wrapper with two fast paths, enabled only if they give the same ids on a probe text.

    Each distinct word in a chunk is encoded only once. Words of plain Latin letters go directly to
    the tokenizer's model, bypassing the normalizer and pre-tokenizer, which dominate the runtime.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_by_word = False
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None and pre_tokenizer is not None:
            self._spelling = {
                ord(letter): pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(letter)
                )[0][0]
                for letter in _LETTERS
            }
            added_tokens = [
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ]
            probe = " ".join(
                [" It's  one,\tTwo...\r\n\v34\f! ", _LETTERS, *_LETTERS, *added_tokens]
            )
            self._is_by_word = self._by_word(pa.array([probe]))[
                0
            ].tolist() == self._ids(probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        return (
            self._by_word(texts)
            if self._is_by_word
            else flatten_lists(self._in_full(texts))
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, codes, text_offsets = split_words(texts)
        stems, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        normalized = " ".join(stems.fill_null("").to_numpy(False)).translate(
            self._spelling
        )
        stems = pc.split_pattern(normalized, " ").values.dictionary_encode()
        suffixes = pc.coalesce(punctuation, words).dictionary_encode()

        # Each word is a stem followed by a suffix, either of which may be empty.
        encoded_parts = [
            self._by_model(stems.dictionary),
            self._in_full(suffixes.dictionary),
        ]
        part_indexes = np.column_stack(
            [stems.indices, len(stems.dictionary) + suffixes.indices.to_numpy()]
        )
        ids, offsets = flatten_lists(
            pa.concat_arrays(encoded_parts).take(part_indexes.ravel())
        )
        ids, offsets = flatten_lists(list_array(ids, offsets[::2]).take(codes))
        return ids, offsets[text_offsets]

    def _by_model(self, stems: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        ids, offsets = [], [0]
        for stem in stems.to_numpy(False):
            ids += [token.id for token in tokenize(stem)]
            offsets.append(len(ids))
        return list_array(np.array(ids, TOKEN_DTYPE), np.array(offsets))

    def _in_full(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-sizes // max_length)
    doc_indexes = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_indexes = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(sizes[doc_indexes] - piece_indexes * max_length, max_length)
    pieces = np.split(ids, np.cumsum(lengths)[:-1])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indexes),
            "piece": piece_indexes.astype(np.int32),
            "start": piece_indexes * max_length,
            "length": lengths,
            "ids": pa.array([piece.tobytes() for piece in pieces], pa.binary()),
        }
    )
