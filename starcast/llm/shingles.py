"""Compute word shingle sets and MinHash signatures for documents."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil

from starcast.llm.batches import (
    Batches,
    limit_arrow_batch_size,
    list_array,
    mix_hashes,
    sizes_to_offsets,
    run_starts,
    iter_text_chunks,
    window_hashes,
    word_hashes,
)
from starcast.llm.rows import DOC_KEY_DDL

MINHASHES = 128
# Sets with more shingles than this count as multiple sets when sizing a task.
TYPICAL_SHINGLE_COUNT = 8192

_PERMUTATIONS = (
    mix_hashes(np.arange(1, MINHASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)[:, None]
_SHINGLES_PER_CHUNK = 1024


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and search settings for near-duplicate detection.

    ``words`` is the shingle size, and ``percent`` is the minimum Jaccard similarity for a link.
    ``recall`` is the minimum probability of finding a link exactly at that threshold. Up to
    ``node_size`` sets are compared exhaustively at a time.
    """

    words: int = 5
    percent: int = 75
    recall: float = 0.9999
    node_size: int = 256

    def __post_init__(self):
        if not (60 <= self.percent <= 100 and 0 < self.recall < 1 and self.words > 0):
            raise ValueError(
                "Needed are words above 0, percent from 60 to 100, recall below 1"
            )


def weight(size: Column) -> Column:
    """Return the set size in multiples of ``TYPICAL_SHINGLE_COUNT``, rounded up."""
    return ceil(size / TYPICAL_SHINGLE_COUNT).cast("int")


def compute_signatures(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Compute shingle set ``size``, 128-bit ``fingerprint`` and ``minhashes`` per ``(doc_key, text)``."""

    def compute_batch_signatures(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = list(_iter_shingle_sets(chunk["text"], shingle_size))
            digests = [
                xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
                for shingle_set in sets
            ]
            minhashes = np.concatenate(
                [_compute_minhashes(shingle_set) for shingle_set in sets]
            ).view(np.int32)
            yield pa.record_batch(
                {
                    "doc_key": chunk["doc_key"],
                    "size": pa.array(map(len, sets), pa.int64()),
                    "fingerprint": pa.array(digests, pa.binary()),
                    "minhashes": list_array(
                        minhashes, np.arange(len(sets) + 1) * MINHASHES
                    ),
                }
            )

    schema = f"{DOC_KEY_DDL}, size bigint, fingerprint binary, minhashes array<int>"
    return limit_arrow_batch_size(texts).mapInArrow(compute_batch_signatures, schema)


def compute_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Replace ``text`` with ``shingles``, the 64-bit hashes of its distinct shingles."""

    def compute_batch_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = list(_iter_shingle_sets(chunk["text"], shingle_size))
            offsets = sizes_to_offsets([len(shingle_set) for shingle_set in sets])
            shingles = list_array(np.concatenate(sets).view(np.int64), offsets)
            yield chunk.drop_columns("text").append_column("shingles", shingles)

    schema = f"{texts.drop('text').schema.toDDL()}, shingles array<bigint>"
    return limit_arrow_batch_size(texts).mapInArrow(compute_batch_shingles, schema)


def find_component_roots(
    n_sets: int, get_neighbor_mask: Callable[[int], np.ndarray]
) -> np.ndarray:
    """Return the lowest index in each set's connected component, for a small number of sets.

    ``get_neighbor_mask`` returns a mask of the sets linked to a given set. It is only called while
    unvisited sets remain, so a clique costs a single row of comparisons.
    """
    roots = np.full(n_sets, -1)
    n_unvisited = n_sets
    for root in range(n_sets):
        if roots[root] >= 0:
            continue
        roots[root], n_unvisited, frontier = root, n_unvisited - 1, [root]
        while frontier and n_unvisited:
            neighbors = np.flatnonzero(get_neighbor_mask(frontier.pop()) & (roots < 0))
            roots[neighbors], n_unvisited = root, n_unvisited - len(neighbors)
            frontier += neighbors.tolist()
    return roots


def _iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    hashes, offsets = word_hashes(texts, pc.ascii_lower)
    windows = mix_hashes(window_hashes(hashes, range(shingle_size)))
    for start, stop in pairwise(offsets.tolist()):
        if stop - start >= shingle_size:
            shingles = np.sort(windows[start : stop - shingle_size + 1])
            yield shingles[run_starts(shingles)]
        else:
            yield mix_hashes(
                window_hashes(hashes[start:stop], range(max(stop - start, 1)))
            )


def _compute_minhashes(shingles: np.ndarray) -> np.ndarray:
    values = shingles.astype(np.uint32) | 1
    minhashes = np.full(MINHASHES, 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_CHUNK):
        permuted = _PERMUTATIONS * values[start : start + _SHINGLES_PER_CHUNK]
        np.minimum(minhashes, permuted.min(axis=1), out=minhashes)
    return minhashes
