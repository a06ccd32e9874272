"""Scoring, feature attribution and persistence for a fitted ensemble of regression trees."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pandas_udf, struct

from starcast.filesystem import Folder
from starcast.functions.numeric import clamp
from starcast.models.trees import (
    LEAF,
    NODE_DTYPE,
    contributions,
    memory_map_trees,
    staged_scores,
)
from starcast.scratch import get_shared_dir
from starcast.sources.outputs import VersionedOutput

# Larger models are not broadcast. They are distributed as a file that tasks memory-map.
MAX_BROADCAST_BYTES = 2**26
# Saved trees are chunked into rows of at most this many nodes.
NODES_PER_ROW = 2**16

MODEL_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.string()),
        "base": pa.float64(),
        "tree": pa.int32(),
        "first_node": pa.int32(),
        **{
            name: pa.list_(pa.from_numpy_dtype(NODE_DTYPE[name]))
            for name in NODE_DTYPE.names
        },
    }
)


@dataclass(frozen=True, eq=False)
class BoostedModel:
    """An ensemble that predicts ``base`` plus one leaf value per tree; null if fit on no rows."""

    features: tuple[str, ...]
    base: float | None
    trees: tuple[np.ndarray, ...]

    def score(self) -> Column:
        """Return the clamped score computed from the feature columns, or null if any is null."""
        return clamp(self.raw_scores([len(self.trees)])[f"after_{len(self.trees)}"])

    def raw_scores(self, stages: Sequence[int]) -> Column:
        """Return a struct of unclamped scores, where ``after_<n>`` uses only the first n trees."""
        base, stages = self.base, sorted(stages)
        return self._per_row(
            lambda trees, rows: staged_scores(base, trees, rows, stages),
            [f"after_{stage}" for stage in stages],
        )

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add a ``base_value`` and one contribution per feature, which sum to ``raw_score``.

        A feature's contribution is the change in expected score caused by its splits along the
        row's decision paths.
        """
        contribution_cols = [f"{feature}_contribution" for feature in self.features]
        root_value_sum = sum(float(tree["value"][0]) for tree in self.trees)
        base_value = lit(self.base).cast("double") + root_value_sum
        return (
            rows.withColumn("credit", self._per_row(contributions, contribution_cols))
            .select(*rows.columns, base_value.alias("base_value"), "credit.*")
            .withColumn(
                "raw_score", sum(map(col, contribution_cols), col("base_value"))
            )
            .withColumn("prediction", clamp("raw_score"))
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of the total split gain, or all 0 if there are no splits."""
        gains = np.zeros(len(self.features))
        for tree in self.trees:
            splits = tree[tree["feature"] != LEAF]
            gains += np.bincount(splits["feature"], splits["gain"], len(gains))
        importance_data = {
            "feature": list(self.features),
            "feature_index": np.arange(1, len(gains) + 1, dtype=np.int32),
            "importance": gains / (gains.sum() or 1.0),
        }
        return spark.createDataFrame(pa.table(importance_data))

    def save(self, spark: SparkSession, path: str) -> str:
        """Publish the model, with its feature order, as the latest version under ``path``."""
        rows = [{"features": list(self.features), "base": self.base}] + [
            {"tree": tree_index, "first_node": start}
            | {
                name: tree[name][start : start + NODES_PER_ROW]
                for name in NODE_DTYPE.names
            }
            for tree_index, tree in enumerate(self.trees)
            for start in range(0, len(tree), NODES_PER_ROW)
        ]
        model_df = spark.createDataFrame(pa.Table.from_pylist(rows, MODEL_SCHEMA))
        return VersionedOutput(spark, path).publish(model_df.write.parquet)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedModel":
        table = spark.read.parquet(VersionedOutput(spark, path).current()).toArrow()
        [metadata] = table.filter(table["tree"].is_null()).to_pylist()
        trees = (
            np.rec.fromarrays(
                [np.concatenate(list(chunks[name])) for name in NODE_DTYPE.names],
                NODE_DTYPE,
            )
            for _, chunks in table.to_pandas().sort_values("first_node").groupby("tree")
        )
        return cls(
            tuple(metadata["features"]), metadata["base"], tuple(map(np.asarray, trees))
        )

    @cached_property
    def _shared_trees(self) -> Callable[[], list[np.ndarray]]:
        """Distribute the trees to executors and return a function that loads them in a task."""
        spark = SparkSession.active()
        tree_sizes = list(map(len, self.trees))
        if sum(tree_sizes) * NODE_DTYPE.itemsize <= MAX_BROADCAST_BYTES:
            broadcast_trees = spark.sparkContext.broadcast(list(self.trees))
            return lambda: broadcast_trees.value
        # Executors that start later also fetch the file, so it must outlive any scratch scope.
        folder = Folder(spark, get_shared_dir(spark))
        filename = f"starcast-{uuid.uuid4().hex}.trees"
        folder.write(filename, (tree.tobytes() for tree in self.trees))
        spark.sparkContext.addFile(f"{folder.path}/{filename}")
        return lambda: memory_map_trees(SparkFiles.get(filename), tree_sizes)

    def _per_row(self, func: Callable, fields: list[str]) -> Column:
        """Apply ``func(trees, rows)`` in a pandas UDF that returns a struct of doubles.

        The fields are null for rows with a null or non-finite feature.
        """
        schema = f"struct<{', '.join(f'{name}: double' for name in fields)}>"
        if self.base is None:
            return lit(None).cast(schema)
        load_trees = self._shared_trees

        @pandas_udf(schema)
        def apply_trees(features: pd.DataFrame) -> pd.DataFrame:
            feature_matrix = np.ascontiguousarray(features.to_numpy(np.float64))
            result = func(load_trees(), feature_matrix)
            result[~np.isfinite(feature_matrix).all(axis=1)] = np.nan
            return pd.DataFrame(result, columns=fields)

        return apply_trees(struct(*self.features))
