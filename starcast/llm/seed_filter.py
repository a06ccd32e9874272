"""A Bloom filter of 64-bit seeds, built by Spark and probed with NumPy inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starcast.llm.batches import Batches, mix_hashes

NUM_PROBES = 4
BITS_PER_SEED = 128
# Caps the filter at 64 MiB. More seeds raise the false positive rate but cause no false negatives.
MAX_BITS = 2**29


def build(seeds: DataFrame) -> np.ndarray:
    """Build a bit-packed Bloom filter from the ``seed`` column of a materialized DataFrame."""
    n_bits = min(
        1 << (BITS_PER_SEED * max(seeds.count(), 1) - 1).bit_length(), MAX_BITS
    )

    def compute_bit_indexes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["seed"].to_numpy().view(np.uint64)
            for _ in range(NUM_PROBES):
                yield pa.record_batch([_bit_index(hashes, n_bits)], ["bit"])
                hashes = mix_hashes(hashes)

    nonzero_words = (
        seeds.select("seed")
        .mapInArrow(compute_bit_indexes, "bit bigint")
        .groupBy(expr("bit DIV 64 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS value"))
        .toArrow()
    )
    words = np.zeros(n_bits // 64, dtype="<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["value"].to_numpy()
    return words.view(np.uint8)


def probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indexes of the seeds that may be in the filter."""
    indexes = np.arange(len(seeds))
    for _ in range(NUM_PROBES):
        bit = _bit_index(seeds, 8 * len(bloom))
        hits = np.flatnonzero(
            ((bloom[bit >> 3] >> (bit.astype(np.uint8) & 7)) & 1).view(bool)
        )
        indexes = indexes[hits]
        seeds = mix_hashes(seeds[hits])
    return indexes


def _bit_index(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(65 - n_bits.bit_length())).view(np.int64)
