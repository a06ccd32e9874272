"""Detect benchmark contamination in training text, using spaced seeds to tolerate substitutions.

A seed is the hash of the words at a mask's 1 positions, so substituting a word at a 0 position does
not change it (Ma, Tromp and Li, 2002). The corpus is scanned once, and a Bloom filter of benchmark
seeds reduces it to short excerpts. Identical excerpts are deduplicated into one *passage*, so
repeated leaks are verified only once. Passage seeds are then joined to benchmark seeds. Each match
aligns a passage with a benchmark item, and that alignment is verified word by word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from starcast.llm import seed_filter
from starcast.llm.batches import (
    Batches,
    flatten_lists,
    limit_arrow_batch_size,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    iter_text_chunks,
    window_hashes,
    word_hashes,
)
from starcast.llm.rows import DOC_KEY_DDL, doc_key, doc_text, unwrap_rows, wrap_rows
from starcast.operators.joins import left_join_sparse, lookup_join, tiled_join
from starcast.scratch import materialize

_DIGEST_COLUMNS = ["high", "low"]
_ALIGNMENT_TYPE = pa.struct(
    [("start", pa.int64()), ("stop", pa.int64()), ("matched", pa.int64())]
)


@dataclass(frozen=True)
class OverlapRule:
    """A text overlaps an item if at least ``matches`` of ``window`` aligned words are equal.

    Items with fewer than ``matches`` words must match in full. Items with fewer than
    ``shortest_item`` words are skipped because they could match by chance. The default masks are
    lossless for the default rule: for any 4 mismatches in 16 words, some mask avoids them all.
    """

    window: int = 16
    matches: int = 12
    shortest_item: int = 8
    masks: tuple[str, ...] = (
        "111111",
        "11010111",
        "1010100111",
        "1110011001",
        "110010100011",
        "110100001101",
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each overlap's ``doc_key``, ``item_id``, ``start``, ``stop`` and ``matched`` count.

    Offsets and counts are in words. Words are split on whitespace, NFKC-normalized, lowercased and
    stripped of punctuation and symbols. Null or empty text on either side never matches. Ids may be
    null or duplicated; identical overlaps are deduplicated. Returns no rows if either input is empty.
    """
    items = benchmark.select(col("item_id").cast("long"), doc_text())
    items = items.mapInArrow(_hash_item_words, "item_id bigint, words array<bigint>")
    items = _add_row_ids(items.filter(size("words") >= rule.shortest_item))
    item_seeds = materialize(_seeds(items, rule).toDF("item", "item_position", "seed"))

    bloom = docs.sparkSession.sparkContext.broadcast(seed_filter.build(item_seeds))
    texts = limit_arrow_batch_size(docs).select(doc_key(), doc_text())
    excerpts = texts.mapInArrow(
        lambda batches: _extract_candidate_excerpts(batches, bloom.value, rule),
        f"{DOC_KEY_DDL}, first_word bigint, words array<bigint>",
    )
    digest = {name: xxhash64(lit(name), "words") for name in _DIGEST_COLUMNS}
    excerpts = materialize(excerpts.withColumns(digest))
    passages = _add_row_ids(excerpts.select(*_DIGEST_COLUMNS, "words").distinct())

    alignments = materialize(
        tiled_join(_seeds(passages, rule), item_seeds, "seed")
        .groupBy("number", "item")
        .agg(collect_set(col("position") - col("item_position")).alias("shifts"))
    )
    pairs = lookup_join(
        alignments, items.toDF("item", "item_id", "item_words"), "item", "inner"
    )
    verified = materialize(
        pairs.join(passages, "number").select(
            *_DIGEST_COLUMNS, "item_id", inline(_verify_overlaps(rule))
        )
    )
    overlaps = tiled_join(excerpts.drop("words"), verified, _DIGEST_COLUMNS).drop(
        *_DIGEST_COLUMNS
    )
    doc_offsets = {name: col(name) + col("first_word") for name in ("start", "stop")}
    return overlaps.withColumns(doc_offsets).drop("first_word").distinct()


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the number of overlapping items for each row.

    ``matched_words`` is the best overlap's match count. See :func:`find_overlaps` for edge cases.
    """
    summary = (
        find_overlaps(docs, benchmark, rule)
        .groupBy("doc_key", "item_id")
        .agg(F.max("matched").alias("matched"))
        .groupBy("doc_key")
        .agg(count("*").alias("n_items"), F.max("matched").alias("matched_words"))
    )
    return left_join_sparse(
        docs.select(doc_key()), materialize(summary), "doc_key"
    ).selectExpr(
        "doc_key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(matched_words, 0) AS matched_words",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_overlaps` finds no match."""
    overlap_counts = materialize(
        find_overlaps(docs, benchmark, rule).groupBy("doc_key").count()
    )
    return unwrap_rows(
        left_join_sparse(wrap_rows(docs, doc_key()), overlap_counts, "doc_key").filter(
            "count IS NULL"
        )
    )


def _add_row_ids(rows: DataFrame) -> DataFrame:
    return materialize(rows.select(monotonically_increasing_id().alias("number"), "*"))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    def normalize(words: pa.Array) -> pa.Array:
        lowercased = pc.utf8_lower(pc.utf8_normalize(words, "NFKC"))
        return pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", "")

    return word_hashes(texts, normalize, pc.utf8_split_whitespace)


def _hash_item_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        hashes, offsets = _hash_words(chunk["text"])
        words = list_array(hashes.view(np.int64), offsets)
        yield pa.record_batch([chunk["item_id"], words], ["item_id", "words"])


def _hash_spaced_seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed at each position. Different masks give different seeds for the same words."""
    offsets = [offset for offset, bit in enumerate(mask) if bit == "1"]
    return window_hashes(hashes, offsets) * np.uint64(2 * int(mask, 2) + 1)


def _seeds(texts: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return ``(number, position, seed)`` for each position where a mask fits within ``words``."""

    def generate_seeds(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = flatten_lists(batch["words"])
            row_idx = np.repeat(np.arange(len(batch)), np.diff(offsets))
            for mask in rule.masks:
                seeds = _hash_spaced_seeds(words.view(np.uint64), mask).view(np.int64)
                starts = np.flatnonzero(
                    row_idx[: len(seeds)] == row_idx[len(row_idx) - len(seeds) :]
                )
                columns = [
                    batch["number"].take(row_idx[starts]),
                    starts - offsets[row_idx[starts]],
                    seeds[starts],
                ]
                yield pa.record_batch(columns, ["number", "position", "seed"])

    schema = "number bigint, position bigint, seed bigint"
    return texts.select("number", "words").mapInArrow(generate_seeds, schema)


def _extract_candidate_excerpts(
    batches: Batches, bloom: np.ndarray, rule: OverlapRule
) -> Iterator[pa.RecordBatch]:
    """Yield the merged spans within ``rule.window`` words of a Bloom filter hit."""
    for chunk in iter_text_chunks(batches):
        hashes, offsets = _hash_words(chunk["text"])
        hits_per_mask = [
            seed_filter.probe_bloom_filter(bloom, _hash_spaced_seeds(hashes, mask))
            for mask in rule.masks
        ]
        hits = np.unique(np.concatenate(hits_per_mask))
        if not len(hits):
            continue
        doc_idx = np.searchsorted(offsets, hits, "right") - 1
        starts = np.maximum(hits - rule.window, offsets[doc_idx])
        stops = np.minimum(hits + rule.window, offsets[doc_idx + 1])
        is_boundary = (starts[1:] > stops[:-1]) | (doc_idx[1:] != doc_idx[:-1])
        is_first = np.append(True, is_boundary)
        is_last = np.append(is_boundary, True)
        doc_idx, starts, sizes = (
            doc_idx[is_first],
            starts[is_first],
            stops[is_last] - starts[is_first],
        )
        words = list_array(
            hashes[concat_ranges(starts, sizes)].view(np.int64), sizes_to_offsets(sizes)
        )
        columns = [chunk["doc_key"].take(doc_idx), starts - offsets[doc_idx], words]
        yield pa.record_batch(columns, ["doc_key", "first_word", "words"])


def _verify_overlaps(rule: OverlapRule) -> Column:
    """Return the overlaps between a row's ``words`` and ``item_words`` at each of its ``shifts``."""

    @arrow_udf("array<struct<start: bigint, stop: bigint, matched: bigint>>")
    def verify(excerpts: pa.Array, items: pa.Array, shifts: pa.Array) -> pa.Array:
        results = []
        for excerpt, item, row_shifts in zip(excerpts, items, shifts.to_pylist()):
            words, item_words = excerpt.values.to_numpy(), item.values.to_numpy()
            overlaps = (
                _find_overlap_at_shift(words, item_words, shift, rule)
                for shift in row_shifts
            )
            results.append(list(filter(None, overlaps)))
        return pa.array(results, pa.list_(_ALIGNMENT_TYPE))

    return verify("words", "item_words", "shifts")


def _find_overlap_at_shift(
    words: np.ndarray, item_words: np.ndarray, shift: int, rule: OverlapRule
) -> tuple | None:
    """Return ``(start, stop, matched)`` spanning the matching windows at ``shift``, or None."""
    start = max(shift, 0)
    stop = min(shift + len(item_words), len(words))
    match_idx = start + np.flatnonzero(
        words[start:stop] == item_words[start - shift : stop - shift]
    )
    min_matches = min(rule.matches, len(item_words))
    if len(match_idx) < min_matches:
        return None
    valid_windows = np.flatnonzero(
        match_idx[min_matches - 1 :] - match_idx[: len(match_idx) - min_matches + 1]
        < rule.window
    )
    if not len(valid_windows):
        return None
    first = valid_windows[0]
    last = valid_windows[-1] + min_matches - 1
    return match_idx[first], match_idx[last] + 1, last - first + 1
