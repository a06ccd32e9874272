"""Executor-side Eclat mining of prefix classes: frequent itemsets differing only in the last item.

A class's rater lists are enough to compute the support of every larger itemset with that prefix.
Raters are encoded as bitmasks, which are intersected to extend itemsets depth first (Zaki, 2000).
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

ITEMSETS_PER_BATCH = 50_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def mine_itemset_extensions(
    batches: Iterable[pa.RecordBatch], min_support: int, min_output_support: int
) -> Iterator[pa.RecordBatch]:
    """Extend sorted ``(prefix, last, users)`` itemsets, yielding ``(members, support)`` batches.

    Itemsets whose support reaches ``min_output_support`` are emitted, but only those that reach
    ``min_support`` are extended further.
    """
    extensions = (
        extension
        for prefix, prefix_class in groupby(_iter_itemsets(batches), itemgetter(0))
        for extension in _extend_prefix(
            tuple(prefix),
            _build_rater_bitmasks(prefix_class),
            min_support,
            min_output_support,
        )
    )
    while chunk := list(islice(extensions, ITEMSETS_PER_BATCH)):
        members, support = zip(*chunk)
        columns = [
            pa.array(members, pa.list_(pa.int64())),
            pa.array(support, pa.int64()),
        ]
        yield pa.record_batch(columns, ["members", "support"])


def _iter_itemsets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        users = (user_list.values.to_numpy() for user_list in batch["users"])
        yield from zip(batch["prefix"].to_pylist(), batch["last"].to_pylist(), users)


def _build_rater_bitmasks(prefix_class: Iterable[tuple]) -> list[tuple[int, int]]:
    """Return each itemset's last item and rater bitmask, with one bit per rater in the class."""
    _, items, rater_lists = zip(*prefix_class)
    if len(items) < 2:
        return []
    all_raters = np.unique(np.concatenate(rater_lists))
    masks = []
    for raters in rater_lists:
        bits = np.zeros(len(all_raters), bool)
        bits[all_raters.searchsorted(raters)] = True
        masks.append(int.from_bytes(np.packbits(bits).tobytes(), "little"))
    return list(zip(items, masks))


def _extend_prefix(
    prefix: tuple, item_masks: list[tuple], min_support: int, min_output_support: int
) -> Iterator[tuple]:
    for next_idx, (item, mask) in enumerate(item_masks, 1):
        itemset, frequent = (*prefix, item), []
        for other_item, other_mask in item_masks[next_idx:]:
            intersection = mask & other_mask
            if (support := intersection.bit_count()) >= min_support:
                frequent.append((other_item, intersection))
            if support >= min_output_support:
                yield (*itemset, other_item), support
        if len(frequent) > 1:
            yield from _extend_prefix(
                itemset, frequent, min_support, min_output_support
            )
