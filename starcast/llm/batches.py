"""Utilities for processing Arrow batches in bounded chunks within Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

Batches = Iterable[pa.RecordBatch]
Kernel = Callable[[pa.Array], pa.Array]

# Intermediate arrays use roughly 20 times as much memory as the input text.
CHUNK_BYTES = 2**20
# Each batch is held in both the executor's native memory and its Python worker.
BATCH_BYTES = 2**22

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at ``BATCH_BYTES`` and return ``df`` unchanged.

    Spark's default suits narrow rows, not documents. An explicitly configured size is preserved.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, BATCH_BYTES)
    return df


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    is_start = np.ones(len(columns[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def iter_run_slices(*columns: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal rows."""
    boundaries = [*np.flatnonzero(run_starts(*columns)).tolist(), len(columns[0])]
    return (slice(*bounds) for bounds in pairwise(boundaries))


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        yield from (
            batch[row_slice]
            for row_slice in iter_run_slices(end_offsets // chunk_bytes)
        )
        pa.default_memory_pool().release_unused()


def iter_groups(batches: Batches, *keys: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. The input must be sorted by the integer ``keys`` columns.

    For many small groups this is far cheaper than a grouped UDF, which transfers each separately.
    """
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        *complete_groups, last_group = iter_run_slices(
            *(combined[key].to_numpy() for key in keys)
        )
        yield from (combined[group] for group in complete_groups)
        pending = [combined[last_group]]
    yield from pending


def coalesce_batches(
    parts: Iterable[dict], parts_per_batch: int = 256
) -> Iterator[pa.RecordBatch]:
    """Merge many small dictionaries of NumPy columns into batches."""
    buffer = []
    for part in parts:
        buffer.append(part)
        if len(buffer) == parts_per_batch:
            yield _concat_parts(buffer)
            buffer = []
    if buffer:
        yield _concat_parts(buffer)


def _concat_parts(parts: list[dict]) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and each list's zero-based offset into them."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def split_words(
    texts: pa.Array, tokenize: Kernel = pc.ascii_split_whitespace
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts into a vocabulary, word indices, and each text's offset into the indices.

    Leading or trailing whitespace produces an empty word.
    """
    words = tokenize(texts)
    encoded = words.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(words.value_lengths()),
    )


def word_hashes(
    texts: pa.Array, normalize: Kernel, tokenize: Kernel = pc.ascii_split_whitespace
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each non-empty normalized word, and each text's offset."""
    vocabulary, indices, offsets = split_words(texts, tokenize)
    normalized = normalize(vocabulary).cast(pa.large_binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, normalized.to_numpy(False)), np.uint64
    )
    is_nonempty = (pc.binary_length(normalized).to_numpy() > 0)[indices]
    return hashes[indices[is_nonempty]], sizes_to_offsets(is_nonempty)[offsets]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def window_hashes(hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """For each sliding window, combine the word hashes at the given ascending ``offsets``."""
    offsets = list(offsets)
    combined = np.zeros(max(len(hashes) - offsets[-1], 0), dtype=np.uint64)
    for offset in offsets:
        combined += hashes[offset : offset + len(combined)]
        combined *= np.uint64(0x9E3779B97F4A7C15)
    return combined
