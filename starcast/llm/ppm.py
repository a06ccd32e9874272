"""Byte-level prediction by partial matching (PPM) with static counts (Moffat's method C, 1990).

A byte is encoded in the longest context in which it was observed. Each longer context adds an
escape cost, weighted by its number of distinct bytes, and excludes those from shorter contexts.

An n-gram is a byte and its context, packed into an integer with the latest byte least significant.
Counts never change, so a byte's code length depends only on its n-gram and is computed once for it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starcast.llm.batches import CHUNK_BYTES, sizes_to_offsets

MAX_ORDER = 7
# Pads the start of each text. This byte never occurs in UTF-8.
PADDING = 0xFF

# One context tree level. ``shadow`` is the total count of a context's bytes in its parent context.
NGRAM_DTYPE = np.dtype([("key", "u8"), ("count", "f8")])
CONTEXT_DTYPE = np.dtype(
    [("key", "u8"), ("total", "f8"), ("distinct", "f8"), ("shadow", "f8")]
)

ContextTree = list[tuple[np.ndarray, np.ndarray]]


def iter_ngrams(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Yield bounded chunks as (n-grams, slice of texts covered, text start offsets in the chunk).

    Each text is followed by padding n-grams, which :func:`is_padding` identifies.
    """
    padding = bytes([PADDING]) * MAX_ORDER
    joined = padding.join([b"", *texts, b""])
    windows = np.ndarray(len(joined) - MAX_ORDER, ">u8", joined, strides=(1,))
    offsets = sizes_to_offsets([len(text) + MAX_ORDER for text in texts])
    for start in range(0, len(windows), CHUNK_BYTES):
        ngrams = _last_bytes(windows[start : start + CHUNK_BYTES], order + 1)
        first_text = np.searchsorted(offsets, start, "right") - 1
        text_slice = slice(first_text, np.searchsorted(offsets, start + len(ngrams)))
        yield ngrams, text_slice, np.maximum(offsets[text_slice] - start, 0)


def is_padding(ngrams: np.ndarray) -> np.ndarray:
    return _last_bytes(ngrams, 1) == PADDING


def build_context_tree(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> ContextTree:
    """Aggregate full-order counts into sorted n-gram and context arrays for each depth from 0."""
    tree: ContextTree = []
    for depth in range(order + 1):
        keys, key_indexes = np.unique(
            _last_bytes(ngrams, depth + 1), return_inverse=True
        )
        level = np.empty(len(keys), NGRAM_DTYPE)
        level["key"], level["count"] = keys, np.bincount(key_indexes, counts)
        context_keys, context_indexes = np.unique(
            keys >> np.uint64(8), return_inverse=True
        )
        contexts = np.zeros(len(context_keys), CONTEXT_DTYPE)
        contexts["key"] = context_keys
        contexts["total"] = np.bincount(context_indexes, level["count"])
        contexts["distinct"] = np.bincount(context_indexes)
        if tree:
            parent_ngrams, _ = _lookup_records(tree[-1][0], _last_bytes(keys, depth))
            contexts["shadow"] = np.bincount(context_indexes, parent_ngrams["count"])
        tree.append((level, contexts))
    return tree


def ngram_code_lengths(tree: ContextTree, ngrams: np.ndarray) -> np.ndarray:
    """Return the exact code length, in bits, of each n-gram's last byte."""
    bits = np.zeros(len(ngrams))
    pending = np.flatnonzero(~is_padding(ngrams))
    excluded = np.zeros(len(pending))
    for depth, (level, contexts) in reversed(list(enumerate(tree))):
        keys = _last_bytes(ngrams[pending], depth + 1)
        ngram, has_ngram = _lookup_records(level, keys)
        context, has_context = _lookup_records(contexts, keys >> np.uint64(8))
        weight = np.where(has_ngram, ngram["count"], context["distinct"])
        total_weight = context["total"] - excluded + context["distinct"]
        bits[pending] += has_context * np.log2(total_weight / weight)
        pending = pending[~has_ngram]
        excluded = (has_context * context["shadow"])[~has_ngram]
    bits[pending] += np.log2(256 - len(tree[0][0]))
    return bits


def text_code_lengths(trees: list[ContextTree], texts: list[bytes]) -> np.ndarray:
    """Return code lengths by text (rows) and tree (columns). All trees must have the same order."""
    bits = np.zeros((len(texts), len(trees)))
    for ngrams, text_slice, starts in iter_ngrams(texts, len(trees[0]) - 1):
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        # Lookups in a tree level are several times faster when the keys are sorted.
        sort_order = np.argsort(distinct)
        lengths = np.empty(len(distinct))
        for tree_index, tree in enumerate(trees):
            lengths[sort_order] = ngram_code_lengths(tree, distinct[sort_order])
            bits[text_slice, tree_index] += np.add.reduceat(lengths[codes], starts)
    return bits


def _last_bytes(ngrams: np.ndarray, size: int) -> np.ndarray:
    return ngrams & np.uint64(256**size - 1)


def _lookup_records(
    records: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a candidate record for each key and a mask of the exact matches."""
    candidates = records.take(np.searchsorted(records["key"], keys), mode="clip")
    return candidates, candidates["key"] == keys
