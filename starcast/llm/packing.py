"""Bin-pack document pieces into training sequences without splitting them further.

Pieces of equal length are interchangeable, so the whole corpus reduces to one bin packing problem
over a length histogram of at most ``capacity`` rows, solved by :mod:`starcast.llm.packing_plan`.
Spark builds the histogram, ranks the pieces of each length with a range sort, and uses the rank to
assign each piece a unique position in the plan.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from starcast.llm.batches import sizes_to_offsets
from starcast.llm.packing_plan import Slot, plan_slots
from starcast.llm.rows import unwrap_rows, wrap_rows
from starcast.operators.ranking import row_number_by_group
from starcast.scratch import materialize


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises an error. Pieces of equal length are placed in ``doc_id`` and ``piece`` order,
    nulls first, and duplicate rows each get their own position. Other columns pass through the sort
    and are overwritten if they share an output column's name. Empty input returns no rows.
    """
    materialized = materialize(
        wrap_rows(pieces, coalesce("length", lit(0)).alias("length"))
    )
    slots = plan_slots(_build_length_histogram(materialized, capacity))
    ranked = row_number_by_group(materialized, "length", ["row.doc_id", "row.piece"])
    packed = ranked.withColumn(
        "place", _locate_piece(slots, col("length"), col("rank") - 1)
    )
    return unwrap_rows(
        packed, sequence_id=col("place.sequence"), offset=col("place.offset")
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _build_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    valid_length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in pieces.groupBy(valid_length).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _locate_piece(slots: list[Slot], length: Column, index: Column) -> Column:
    """Return a piece's sequence and offset, given its index among pieces of the same length."""
    slot_table = np.array(sorted(slots), dtype=np.int64).reshape(-1, len(Slot._fields))
    slot_length, first_sequence, num_sequences, pieces_per_sequence, first_offset = (
        slot_table.T
    )
    slot_starts = sizes_to_offsets(num_sequences * pieces_per_sequence)

    @arrow_udf("sequence bigint, offset bigint")
    def locate(lengths: pa.Array, indexes: pa.Array) -> pa.Array:
        lengths = lengths.to_numpy()
        global_index = (
            slot_starts[np.searchsorted(slot_length, lengths)] + indexes.to_numpy()
        )
        slot = np.searchsorted(slot_starts, global_index, "right") - 1
        sequence_index, piece_index = np.divmod(
            global_index - slot_starts[slot], pieces_per_sequence[slot]
        )
        location = [
            first_sequence[slot] + sequence_index,
            first_offset[slot] + piece_index * lengths,
        ]
        return pa.StructArray.from_arrays(location, ["sequence", "offset"])

    return locate(length, index)
