"""Deduplicate lines across documents using a range sort of line hashes.

The hashes are range-partitioned and sorted, with document and position as secondary keys, so the
document that retains a line sorts first and very common lines spread over many tasks, avoiding
skew. One streaming pass then finds the lines to drop. These steps shuffle no text: the output is a
small bitmap for each affected document.
"""

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_except,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    desc,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from starcast.llm.batches import Batches, run_starts
from starcast.llm.rows import DOC_KEY_DDL, doc_key, let, unwrap_rows, wrap_rows
from starcast.operators.joins import left_join_sparse, lookup_join
from starcast.scratch import materialize

_HASH_COLUMNS = ["high", "low"]
_CANDIDATE_SCHEMA = f"high bigint, low bigint, {DOC_KEY_DDL}, position int, undecided boolean, witness boolean"


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Return ``(doc_key, keep)`` for each document that has lines to drop.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z. A
    line of at least ``min_chars`` code points that appears in at least ``min_docs`` documents is
    retained only in the one with the largest ``doc_id``, which keeps all of its occurrences.

    ``keep`` is a run-length encoded bitmap over the lines: it starts in the "keep" state and lists
    the positions at which the state flips. Rows that share a ``doc_id`` count as one document. Rows
    with a null ID or text are ignored and have no lines dropped.
    """
    sort_keys = [*_HASH_COLUMNS, desc("doc_key.doc_id"), "position"]
    hashes = materialize(_hash_lines(docs, min_chars))
    sorted_hashes = hashes.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    candidates = materialize(
        sorted_hashes.mapInArrow(
            partial(_find_duplicate_candidates, min_docs=min_docs), _CANDIDATE_SCHEMA
        )
    )
    duplicates = candidates.filter("NOT undecided").unionByName(
        _resolve_cross_batch_duplicates(candidates, min_docs)
    )
    positions = duplicates.groupBy("doc_key").agg(
        collect_set("position").alias("dropped")
    )
    return materialize(
        positions.select("doc_key", _run_boundaries(col("dropped")).alias("keep"))
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Filter the lines of ``text`` by each document's bitmap, leaving other columns unchanged.

    Null text stays null, and text with all lines dropped becomes empty. ``count_as`` names an
    optional output column for the number of lines dropped.
    """
    text = col("row.text").cast("string")
    bitmap = col("keep")
    output_columns = {
        "text": when(bitmap.isNull(), text).otherwise(_filter_lines(text, bitmap))
    }
    if count_as:
        dropped_count = aggregate(bitmap, lit(0), lambda acc, boundary: boundary - acc)
        output_columns[count_as] = coalesce(dropped_count, lit(0)).cast("long")
    return unwrap_rows(
        left_join_sparse(wrap_rows(docs, doc_key()), bitmaps, "doc_key"),
        **output_columns,
    )


def drop_duplicate_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Return all rows with the duplicate lines found by :func:`build_keep_bitmaps` removed."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars, min_docs))


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.filter("doc_id IS NOT NULL").select(
        doc_key(), split("text", "\n").alias("lines")
    )
    lines = lines.select("doc_key", posexplode("lines").alias("position", "line"))
    lines = lines.withColumn("line", btrim("line", lit(whitespace)))
    # lower() is much faster than translate() and gives the same result for ASCII lines.
    is_ascii = octet_length("line") == length("line")
    ascii_lowered = translate("line", ascii_uppercase, ascii_lowercase)
    normalized = lines.filter(length("line") >= min_chars).withColumn(
        "key", when(is_ascii, lower("line")).otherwise(ascii_lowered)
    )
    hash_columns = (xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS)
    return normalized.select(*hash_columns, "doc_key", "position")


def _find_duplicate_candidates(
    batches: Batches, min_docs: int
) -> Iterator[pa.RecordBatch]:
    """Yield the occurrences to drop, plus ``undecided`` ones whose hash may span multiple batches.

    ``witness`` flags one row for each of a line's first ``min_docs`` documents in the batch.
    """
    for batch in filter(len, batches):
        hashes = [batch[name].to_numpy() for name in _HASH_COLUMNS]
        is_new_line = run_starts(*hashes)
        is_new_doc = run_starts(*hashes, batch["doc_key"].field("doc_id").to_numpy())
        line_index = np.cumsum(is_new_line) - 1
        doc_index = np.cumsum(is_new_doc)
        doc_rank = doc_index - doc_index[is_new_line][line_index]
        is_shared = np.bincount(line_index[is_new_doc])[line_index] >= min_docs
        is_undecided = (line_index == 0) | (line_index == line_index[-1])
        flagged = batch.append_column("undecided", pa.array(is_undecided))
        flagged = flagged.append_column(
            "witness", pa.array(is_new_doc & (doc_rank < min_docs))
        )
        yield flagged.filter(is_undecided | (is_shared & (doc_rank > 0)))


def _resolve_cross_batch_duplicates(candidates: DataFrame, min_docs: int) -> DataFrame:
    """Return the undecided occurrences to drop, based on the ``witness`` rows of all batches."""
    undecided = candidates.filter("undecided")
    owners = (
        undecided.filter("witness")
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.max("doc_key.doc_id").alias("owner"),
            count_distinct("doc_key.doc_id").alias("n"),
        )
        .filter(col("n") >= min_docs)
    )
    shared_lines = lookup_join(undecided, materialize(owners), _HASH_COLUMNS, "inner")
    return shared_lines.filter("doc_key.doc_id != owner").select(*candidates.columns)


def _run_boundaries(positions: Column) -> Column:
    shifted = transform(positions, lambda position: position + 1)
    return sort_array(
        concat(array_except(positions, shifted), array_except(shifted, positions))
    )


def _filter_lines(text: Column, bitmap: Column) -> Column:
    def select_kept_runs(lines: Column) -> Column:
        starts = array_prepend(bitmap, 0)
        stops = array_append(bitmap, size(lines))
        runs = zip_with(
            starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
        )
        return F.filter(runs, lambda _, index: index % 2 == 0)

    return array_join(flatten(let(split(text, "\n"), select_kept_runs)), "\n")
