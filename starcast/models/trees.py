"""Executor-side traversal and scoring of regression trees.

A tree is an array of ``NODE_DTYPE`` records with the root first. A row goes to node ``left`` if its
value of ``feature`` is below ``threshold``, and to ``left + 1`` otherwise. Every node stores the
``value`` it would predict as a leaf.
"""

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

LEAF = -1
NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("value", "f8"),
        ("gain", "f8"),
    ]
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def traverse_levels(tree: np.ndarray, rows: np.ndarray) -> Iterator[tuple]:
    """Yield ``(row indices, parent nodes, child nodes)`` per level for rows not yet at a leaf."""
    feature = tree["feature"]
    left = tree["left"]
    threshold = tree["threshold"]
    values, num_features = rows.ravel(), rows.shape[1]
    active_rows = np.arange(len(rows) if feature[0] != LEAF else 0)
    parent = np.zeros_like(active_rows)
    while len(active_rows):
        child = left[parent] + (
            values[active_rows * num_features + feature[parent]] >= threshold[parent]
        )
        yield active_rows, parent, child
        is_internal = feature[child] != LEAF
        active_rows = active_rows[is_internal]
        parent = child[is_internal]


def find_leaves(tree: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the leaf node index for each row."""
    node_indices = np.zeros(len(rows), dtype=np.intp)
    for active_rows, _, child in traverse_levels(tree, rows):
        node_indices[active_rows] = child
    return node_indices


def staged_scores(
    base: float, trees: list, rows: np.ndarray, stages: list[int]
) -> np.ndarray:
    """Return each row's score at each tree count in ``stages``, which must be sorted ascending."""
    score = np.full(len(rows), base)
    scores_by_stage = np.empty((len(rows), len(stages)))
    for stage_idx, (start, stop) in enumerate(zip([0, *stages], stages)):
        for tree in trees[start:stop]:
            score += tree["value"][find_leaves(tree, rows)]
        scores_by_stage[:, stage_idx] = score
    return scores_by_stage


def contributions(trees: list, rows: np.ndarray) -> np.ndarray:
    """Attribute each change in node value along a row's decision paths to the split feature."""
    attributions = np.zeros(rows.shape)
    for tree in trees:
        for active_rows, parent, child in traverse_levels(tree, rows):
            attributions[active_rows, tree["feature"][parent]] += (
                tree["value"][child] - tree["value"][parent]
            )
    return attributions


def memory_map_trees(path: str, tree_sizes: list[int]) -> list[np.ndarray]:
    """Memory-map a file of nodes as trees of the given sizes, so nodes are loaded on demand."""
    return np.split(np.memmap(path, NODE_DTYPE, "r"), np.cumsum(tree_sizes)[:-1])
