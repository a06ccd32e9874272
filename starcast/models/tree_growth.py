"""Level-wise construction of boosted trees from the best splits of their open leaves."""

from dataclasses import dataclass

import numpy as np

from starcast.models.trees import LEAF, NODE_DTYPE


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting.

    ``min_gain`` is the minimum reduction in summed squared error required to split. It and
    ``max_depth`` are a tree's only stopping criteria. Each feature has at most ``bins`` bins.
    """

    trees: int = 150
    learning_rate: float = 0.3
    max_depth: int = 25
    min_gain: float = 20.0
    bins: int = 64

    def __post_init__(self):
        if not 2 <= self.bins <= 256:
            raise ValueError("bins must lie between 2 and 256")
        if min(self.trees, self.max_depth) < 1:
            raise ValueError("trees and max_depth must be at least 1")


class Ensemble:
    """Training state for one model. Leaves in the current tree's deepest level may still split.

    Thresholds are bin indices until :meth:`finished_trees` converts them to feature values.
    """

    def __init__(self, settings: BoostingSettings):
        self.settings = settings
        self.base: float | None = None
        self.trees: list[np.ndarray] = []
        self.is_growing = False
        self._first_open = 0
        self._depth = 0

    @property
    def pending_base(self) -> float:
        """The base score not yet subtracted from the residuals; 0 after the first tree."""
        return (self.base or 0.0) if len(self.trees) == 1 else 0.0

    def start_tree(self) -> bool:
        """Start a new tree, or return False at the tree limit or if the last tree had no split."""
        has_converged = bool(self.trees) and len(self.trees[-1]) == 1
        if has_converged or len(self.trees) == self.settings.trees:
            return False
        self.trees.append(_new_leaves(np.zeros(1)))
        self.is_growing, self._first_open, self._depth = True, 0, 0
        return True

    def split_open_leaves(self, candidates: np.ndarray) -> np.ndarray:
        """Apply the candidate splits with sufficient gain to the current tree and return them."""
        settings, tree = self.settings, self.trees[-1]
        if self._depth == 0 and len(candidates):
            count = candidates["counts"].sum()
            residual_sum = candidates["residuals"].sum()
            if self.base is None:
                self.base = float(residual_sum / count)
            tree["value"][0] = self._value(count, residual_sum)

        splits = candidates[
            (candidates["gain"] >= settings.min_gain) & (candidates["gain"] > 0)
        ]
        node_indices = self._first_open + splits["leaf"]
        for field in ("feature", "threshold", "gain"):
            tree[field][node_indices] = splits[field]
        tree["left"][node_indices] = len(tree) + 2 * np.arange(len(splits))
        leaf_values = self._value(splits["counts"], splits["residuals"]).ravel()
        self.trees[-1] = np.concatenate([tree, _new_leaves(leaf_values)])
        self._first_open, self._depth = len(tree), self._depth + 1
        self.is_growing = len(splits) > 0 and self._depth < settings.max_depth
        return splits

    def finished_trees(self, bin_edges: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Return the trees that have a split, mapping each threshold to its bin's lower edge."""
        trees = tuple(tree.copy() for tree in self.trees if len(tree) > 1)
        for tree in trees:
            for feature, feature_edges in enumerate(bin_edges):
                mask = tree["feature"] == feature
                tree["threshold"][mask] = feature_edges[
                    tree["threshold"][mask].astype(int) - 1
                ]
        return trees

    def _value(self, count: np.ndarray, residual_sum: np.ndarray) -> np.ndarray:
        return self.settings.learning_rate * (residual_sum / count - self.pending_base)


def _new_leaves(values: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(values), NODE_DTYPE)
    nodes["feature"], nodes["value"] = LEAF, values
    return nodes
