"""Executor-side tree growth: build histograms by leaf, feature and bin, and find the best splits.

Leaves that may still split are indexed from 0 in each level, and *open rows* are the arrays
``(leaf, bins, counts, residual sums)`` of the aggregated rows in them. Leaves are processed in
fixed-size *bands*, so histogram size does not grow with tree width. A band's histogram is sparse:
it stores the indices of the non-empty cells, with their counts and residual sums.
"""

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

LEAVES_PER_BAND = 256

# Rows whose bin is below the threshold go left. Counts and residuals are (left, right) pairs.
SPLIT_DTYPE = np.dtype(
    [
        ("leaf", "i8"),
        ("feature", "i4"),
        ("threshold", "i4"),
        ("gain", "f8"),
        ("counts", "f8", 2),
        ("residuals", "f8", 2),
    ]
)

Histogram = tuple[np.ndarray, np.ndarray]

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_band_histograms(
    rows: tuple, bin_count: int
) -> Iterator[tuple[int, Histogram]]:
    """Yield ``(band, histogram)`` for each band present in the given open rows."""
    for band, (leaf_ids, bins, *stats) in _group_by_band(rows):
        leaf_offsets = (leaf_ids - band * LEAVES_PER_BAND) * bin_count
        size = leaf_offsets.max() + bin_count
        dense_hist = np.empty((2, size // bin_count, bins.shape[1], bin_count))
        for feature, feature_bins in enumerate(bins.T):
            indices = leaf_offsets + feature_bins
            for stat_hist, weights in zip(dense_hist, stats):
                stat_hist[:, feature] = np.bincount(indices, weights, size).reshape(
                    -1, bin_count
                )
        yield band, _to_sparse(dense_hist.reshape(2, -1))


def add(first: Histogram, second: Histogram) -> Histogram:
    indices, stats = (np.concatenate(arrays, axis=-1) for arrays in zip(first, second))
    return _to_sparse(np.stack([np.bincount(indices, weights) for weights in stats]))


def find_best_splits(
    band: int, histogram: Histogram, num_features: int, bin_count: int
) -> np.ndarray:
    """Return the highest-gain split for each leaf in a band, as ``SPLIT_DTYPE`` records."""
    indices, stats = histogram
    leaves = np.arange(indices[-1] // (num_features * bin_count) + 1)
    dense_hist = np.zeros((2, len(leaves), num_features, bin_count))
    dense_hist.reshape(2, -1)[:, indices] = stats

    # Compute the left and right totals for a split after each bin, per leaf and feature.
    left = dense_hist.cumsum(axis=-1)
    right = left[..., -1:] - left
    left, right = (side.reshape(2, len(leaves), -1) for side in (left, right))
    gains = _compute_split_gains(left, right)
    best_idx = gains.argmax(axis=1)

    splits = np.empty(len(leaves), SPLIT_DTYPE)
    splits["leaf"], splits["gain"] = (
        band * LEAVES_PER_BAND + leaves,
        gains[leaves, best_idx],
    )
    splits["feature"], splits["threshold"] = (
        best_idx // bin_count,
        best_idx % bin_count + 1,
    )
    child_stats = np.stack(
        [left[:, leaves, best_idx], right[:, leaves, best_idx]], axis=-1
    )
    splits["counts"], splits["residuals"] = child_stats
    return splits


def route_to_children(
    rows: tuple, leaves: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> tuple:
    """Route open rows to the children of the split ``leaves`` (sorted ascending); drop the rest."""
    leaf_to_split = np.full(leaves[-1] + 2, -1)
    leaf_to_split[leaves] = np.arange(len(leaves))
    split_idx = leaf_to_split.take(rows[0], mode="clip")
    active_rows = np.flatnonzero(split_idx >= 0)
    split_idx, bins, counts, residuals = (
        column.take(active_rows, axis=0) for column in (split_idx, *rows[1:])
    )
    feature_bins = bins.take(
        np.arange(len(split_idx)) * bins.shape[1] + features[split_idx]
    )
    return (
        2 * split_idx + (feature_bins >= thresholds[split_idx]),
        bins,
        counts,
        residuals,
    )


def _group_by_band(rows: tuple) -> Iterator[tuple[int, tuple]]:
    """Group open rows by band, preserving their order within each band."""
    band_ids = rows[0] // LEAVES_PER_BAND
    band_sizes = np.bincount(band_ids)
    if len(band_sizes) == 1:
        yield 0, rows
        return
    # Downcast to a narrow integer type so NumPy uses a linear-time radix sort.
    order = np.argsort(
        band_ids.astype(np.min_scalar_type(len(band_sizes))), kind="stable"
    )
    for band, row_indices in enumerate(np.split(order, band_sizes.cumsum())):
        if len(row_indices):
            yield band, tuple(column.take(row_indices, axis=0) for column in rows)


def _to_sparse(dense_hist: np.ndarray) -> Histogram:
    nonzero_indices = np.flatnonzero(dense_hist[0])
    return nonzero_indices.astype(np.int32), dense_hist[:, nonzero_indices]


def _compute_split_gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the reduction in summed squared error when each child predicts its own mean."""
    (left_count, left_sum), (right_count, right_sum) = left, right
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = left_sum / left_count - right_sum / right_count
        gains = mean_diff**2 * left_count * right_count / (left_count + right_count)
    return np.where((left_count > 0) & (right_count > 0), gains, 0.0)
