"""Executor-side offset fitting: sum residuals per block of ratings and solve for each id's offset.

Rating matrix cells are partitioned into *blocks*, and user and business ids into *shards*. A *link*
lists the ids shared by a block and a shard. Both store it, so each iteration shuffles only values
in link order, without ids. Tables follow ``BLOCK_SCHEMA``, with a serialized array in ``data``.
"""

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

BLOCK_SCHEMA = "block int, shard int, kind string, data binary"
SIDES = ("user", "business")
# A cell references its user and business by their local indices in the block's links.
CELL_DTYPE = np.dtype([("user", "i4"), ("business", "i4"), ("stars", "f8")])
LINK_DTYPE = np.dtype([("id", "i8"), ("cells", "i4")])

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_block(cells: pa.Table, num_shards: int) -> pa.Table:
    """Serialize a block as one row of kind 'cells' and one row per link, with its side as kind."""
    packed = np.empty(len(cells), CELL_DTYPE)
    link_rows = []
    packed["stars"] = cells["stars"].to_numpy()
    for side in SIDES:
        codes, ids = pd.factorize(cells[side].to_numpy(), sort=True)
        shard = (pd.util.hash_array(ids) % np.uint64(num_shards)).astype(int)
        order = np.argsort(shard, kind="stable")
        shard_sizes = np.bincount(shard)
        packed[side] = np.argsort(order)[codes]
        links = np.split(
            np.rec.fromarrays([ids, np.bincount(codes)], LINK_DTYPE)[order],
            shard_sizes.cumsum(),
        )
        link_rows += [
            (shard_id, side, link.tobytes())
            for shard_id, link in enumerate(links)
            if len(link)
        ]
    shard, kind, data = zip((-1, "cells", packed.tobytes()), *link_rows)
    block = pa.repeat(cells["block"][0], len(kind))
    shard = pa.array(shard, pa.int32())
    return pa.table({"block": block, "shard": shard, "kind": kind, "data": data})


def residuals(
    block: pa.Table, offsets: pa.Table | None, side: str, mean: float
) -> pa.Table:
    """Sum the residuals per id for each link of ``side``.

    A residual is the rating minus the global ``mean`` and the other side's offset.
    """
    kind = block["kind"].to_numpy()
    cells = _concat_payloads(block.filter(kind == "cells"), CELL_DTYPE)
    cell_residuals = cells["stars"] - mean
    if offsets is not None:
        cell_residuals -= _concat_payloads(offsets, float)[
            cells[offsets["kind"][0].as_py()]
        ]
    return _replace_link_ids(
        block.filter(kind == side), np.bincount(cells[side], cell_residuals)
    )


def offsets_by_link(links: pa.Table, sums: pa.Table, damping: float) -> pa.Table:
    """Compute the offsets for each of a shard's links from its partial residual ``sums``."""
    codes, _, offsets = _compute_damped_offsets(links, sums, damping)
    return _replace_link_ids(links, offsets[codes])


def offsets_by_id(links: pa.Table, sums: pa.Table, damping: float) -> pa.Table:
    _, ids, offsets = _compute_damped_offsets(links, sums, damping)
    return pa.table({"id": ids, "offset": offsets})


def _compute_damped_offsets(links: pa.Table, sums: pa.Table, damping: float) -> tuple:
    entries = _concat_payloads(links, LINK_DTYPE)
    codes, ids = pd.factorize(np.ascontiguousarray(entries["id"]))
    totals = np.bincount(codes, _concat_payloads(sums, float))
    counts = np.bincount(codes, entries["cells"])
    return codes, ids, totals / (counts + damping)


def _sort_by_block_and_shard(table: pa.Table) -> pa.Table:
    return table.sort_by([("block", "ascending"), ("shard", "ascending")])


def _concat_payloads(table: pa.Table, dtype: np.dtype | type) -> np.ndarray:
    return np.frombuffer(
        b"".join(_sort_by_block_and_shard(table)["data"].to_pylist()), dtype
    )


def _replace_link_ids(links: pa.Table, values: np.ndarray) -> pa.Table:
    """Replace each id entry in the links with the corresponding element of ``values``."""
    links = _sort_by_block_and_shard(links)
    end_indices = np.cumsum(
        [link.as_buffer().size // LINK_DTYPE.itemsize for link in links["data"]]
    )
    data = pa.array(
        [chunk.tobytes() for chunk in np.split(values, end_indices[:-1])], pa.binary()
    )
    return links.drop_columns("data").append_column("data", data)
