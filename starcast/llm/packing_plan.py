"""Bin packing over a length histogram, whose size depends on the capacity rather than the corpus.

The reduction procedure of Martello and Toth (1990) first fixes sequences that are guaranteed to be
part of some optimal packing. Best-fit decreasing then places the remaining pieces. Both process all
pieces of the same length, and all sequences of the same layout, in a single step.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Slot(NamedTuple):
    """Consecutive sequences holding ``each`` equal-length pieces per sequence from ``offset``."""

    length: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


def plan_slots(histogram: np.ndarray) -> list[Slot]:
    """Plan slots for all pieces. ``histogram[n]`` counts pieces of length n, up to the capacity."""
    remaining = histogram.copy()
    slots, next_sequence_id = [], 0
    for lengths, num_sequences in take_dominant_sets(remaining):
        slots += [
            Slot(n, next_sequence_id, num_sequences, 1, sum(lengths[:i]))
            for i, n in enumerate(lengths)
        ]
        next_sequence_id += num_sequences
    return [*slots, *pack_best_fit_decreasing(remaining, next_sequence_id)]


def take_dominant_sets(remaining: np.ndarray) -> Iterator[tuple[tuple[int, ...], int]]:
    """Remove dominant sets from the histogram in place, yielding each with its multiplicity.

    Removing pieces only eliminates alternatives, so a set stays dominant while its pieces remain.
    """
    for length in range(len(remaining) - 1, 0, -1):
        while remaining[length] and (lengths := _dominant_set(remaining, length)):
            length_counts = Counter(lengths)
            multiplicity = int(
                min(
                    remaining[member] // count
                    for member, count in length_counts.items()
                )
            )
            for member, count in length_counts.items():
                remaining[member] -= count * multiplicity
            yield lengths, multiplicity


def _dominant_set(remaining: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Return a dominant set of one piece of this length and up to two others, if one exists.

    A set dominates an alternative if the alternative can be partitioned into subsets that each fit
    in the space of one of the set's pieces. Swapping them then never requires an extra sequence.
    """
    free_space = len(remaining) - 1 - length
    candidate_lengths = np.arange(free_space + 1)
    available_counts = remaining[: free_space + 1] - (candidate_lengths == length)
    feasible = np.repeat(candidate_lengths, np.minimum(available_counts, 3))
    if not len(feasible):
        return (length,)
    longest = int(feasible[-1])
    max_extra_pieces = np.searchsorted(np.cumsum(feasible[:3]), free_space, "right")
    if max_extra_pieces == 1 or longest == free_space:
        return length, longest
    if max_extra_pieces > 2:
        return None

    # For each piece, find the longest preceding piece that fits with it, or 0 if there is none.
    pair_indexes = np.minimum(
        np.searchsorted(feasible, free_space - feasible, "right"),
        np.arange(len(feasible)),
    )
    pair_lengths = np.concatenate([[0], feasible])[pair_indexes]
    if np.all(
        (pair_lengths <= pair_lengths[-1]) | (feasible + pair_lengths <= longest)
    ):
        return (
            (length, longest, int(pair_lengths[-1]))
            if pair_lengths[-1]
            else (length, longest)
        )
    return None


def pack_best_fit_decreasing(
    histogram: np.ndarray, next_sequence_id: int = 0
) -> Iterator[Slot]:
    """Place pieces, longest first, in the best-fit sequence. IDs start at ``next_sequence_id``."""
    capacity = len(histogram) - 1
    open_runs: list[tuple[int, int, int]] = []
    for length in range(capacity, 0, -1):
        num_pieces = int(histogram[length])
        while num_pieces:
            best_fit_index = bisect_left(open_runs, (length,))
            if best_fit_index < len(open_runs):
                free_space, first_id, num_sequences = open_runs.pop(best_fit_index)
            else:
                free_space = capacity
                first_id = next_sequence_id
                num_sequences = -(-num_pieces // (capacity // length))
                next_sequence_id += num_sequences
            pieces_per_sequence = min(free_space // length, num_pieces)
            num_used = min(num_sequences, num_pieces // pieces_per_sequence)
            yield Slot(
                length, first_id, num_used, pieces_per_sequence, capacity - free_space
            )
            num_pieces -= num_used * pieces_per_sequence
            insort(
                open_runs,
                (free_space - pieces_per_sequence * length, first_id, num_used),
            )
            if num_used < num_sequences:
                insort(
                    open_runs,
                    (free_space, first_id + num_used, num_sequences - num_used),
                )
