"""Distributed training of gradient-boosted regression trees under squared loss.

MLlib's trees cannot require a split to reduce the *summed* error by a given amount, and without
that rule deep trees overfit. Training here follows the histogram method (Chen and Guestrin, 2016):

1. Features are binned, and rows with identical bins are aggregated into a count and a sum of
   stars. These are sufficient statistics for squared loss, so duplicate rows add no cost.
2. Each tree level is one Spark job over the open rows, whose leaves may still split. Tasks
   aggregate counts and residuals into sparse histograms, which are reduced by band (a fixed-size
   range of leaves). Each band's reducer finds the best splits, and one per leaf is collected.

Multiple models can be trained in the same passes to support cross-validation.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    log2,
    posexplode,
    try_divide,
)

from starcast.filesystem import Folder
from starcast.models import histograms
from starcast.models.boosted_model import BoostedModel
from starcast.models.tree_growth import BoostingSettings, Ensemble
from starcast.models.trees import find_leaves
from starcast.schemas import FEATURES
from starcast.scratch import enable_checkpoints, materialize

# Number of trees between residual checkpoints, which limit recomputation after executor loss.
CHECKPOINT_INTERVAL = 10
# Approximate number of aggregated rows per cached block.
BLOCK_ROWS = 500_000
# Open rows are cached with their leaf assignments every this many levels to limit re-routing.
ROUTING_INTERVAL = 5
# Up to this many histograms are merged on the driver. More are shuffled, in two stages if needed.
FAN_IN = 32
# Candidate bin edges are quantized to this many significant bits.
EDGE_BITS = 9

DEFAULT_SETTINGS = BoostingSettings()

# (number of features, number of bins)
Shape = tuple[int, int]


@dataclass(frozen=True)
class Trial:
    """Configuration for one model, trained on all rows outside fold ``held_out``."""

    settings: BoostingSettings
    held_out: int | None = None


def train(
    rows: DataFrame,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    features: Sequence[str] = FEATURES,
) -> BoostedModel:
    """Fit ``stars`` from finite ``features``. Training stops early once a tree finds no split."""
    rows = materialize(rows.select(*features, "stars"))
    return train_models(rows, [Trial(settings)], features)[0]


def train_models(
    rows: DataFrame,
    trials: Sequence[Trial],
    features: Sequence[str] = FEATURES,
    fold: Column | None = None,
) -> list[BoostedModel]:
    """Fit one model per trial in shared passes over materialized ``rows``."""
    if len({trial.settings.bins for trial in trials}) != 1:
        raise ValueError(
            "models that are trained together must use the same number of bins"
        )
    bin_edges = _compute_bin_edges(rows, features, trials[0].settings.bins)
    if not bin_edges:
        return [BoostedModel(tuple(features), None, ()) for _ in trials]

    ensembles = [Ensemble(trial.settings) for trial in trials]
    held_out = [trial.held_out for trial in trials]
    blocks = _build_cached_blocks(
        rows, features, bin_edges, lit(0) if fold is None else fold, len(trials)
    )
    enable_checkpoints(rows.sparkSession)
    _grow_ensembles(
        blocks, ensembles, held_out, (len(features), trials[0].settings.bins)
    )
    return [
        BoostedModel(tuple(features), ensemble.base, ensemble.finished_trees(bin_edges))
        for ensemble in ensembles
    ]


def _grow_ensembles(
    blocks: RDD, ensembles: list[Ensemble], held_out: list[int | None], shape: Shape
) -> None:
    """Run shared boosting rounds until every ensemble is complete, then unpersist the blocks."""
    previous_blocks = None
    num_trees = 0
    checkpoints = []
    try:
        while active := {
            i: ensemble for i, ensemble in enumerate(ensembles) if ensemble.start_tree()
        }:
            _grow_newest_trees(
                _assign_rows_to_roots(blocks, {i: held_out[i] for i in active}),
                active,
                shape,
            )
            # The first pass cached the current blocks, so the previous ones can be unpersisted.
            if previous_blocks is not None:
                previous_blocks.unpersist()
            if blocks.isCheckpointed():
                checkpoints.append(
                    Folder(SparkSession.active(), blocks.getCheckpointFile())
                )
            # Recovery only needs the latest checkpoint written by this loop.
            if len(checkpoints) > 1:
                checkpoints.pop(0).remove()
            previous_blocks, blocks, num_trees = (
                blocks,
                _subtract(blocks, active),
                num_trees + 1,
            )
            if num_trees % CHECKPOINT_INTERVAL == 0:
                blocks.checkpoint()
    finally:
        for rdd in filter(None, (previous_blocks, blocks)):
            rdd.unpersist()
        for folder in checkpoints:
            folder.remove()


def _compute_bin_edges(
    rows: DataFrame, features: Sequence[str], bin_count: int
) -> list[np.ndarray]:
    """Return each feature's lower edges for all bins but the first, or ``[]`` for empty input.

    Values are quantized to ``EDGE_BITS`` bits before counting. This limits cardinality to 256 per
    power of two and, unlike a quantile sketch, gives the same edges regardless of partitioning.
    """
    value = col("value")
    step = F.pow(lit(2.0), floor(log2(F.abs(value))) - (EDGE_BITS - 1))
    quantized = coalesce(floor(try_divide(value, step)) * step, lit(0.0))
    values = array(*(col(name).cast("double") for name in features))
    value_counts = (
        rows.select(posexplode(values).alias("feature", "value"))
        .groupBy("feature", quantized.alias("value"))
        .count()
        .toArrow()
        .to_pandas()
    )
    bin_edges = []
    for _, group in value_counts.sort_values("value").groupby("feature"):
        candidates = group["value"].to_numpy()
        cum_counts = group["count"].cumsum().to_numpy()
        if len(candidates) >= bin_count:
            ranks = cum_counts[-1] * np.arange(1, bin_count) / bin_count
            edge_indices = np.minimum(
                np.searchsorted(cum_counts, ranks) + 1, len(candidates) - 1
            )
            candidates = candidates[np.unique(edge_indices)]
        bin_edges.append(candidates)
    return bin_edges


def _build_cached_blocks(
    rows: DataFrame,
    features: Sequence[str],
    bin_edges: list[np.ndarray],
    fold: Column,
    models: int,
) -> RDD:
    """Bin, aggregate and cache rows as ``(bins, folds, counts, residual sums per model)`` arrays.

    An RDD keeps the arrays ready for hundreds of short passes without query planning overhead.
    """
    bin_columns = [f"bin_{i}" for i in range(len(features))]
    bucketizer = Bucketizer(
        splitsArray=[[-math.inf, *map(float, edges), math.inf] for edges in bin_edges],
        inputCols=list(features),
        outputCols=bin_columns,
    )
    aggregated_df = (
        bucketizer.transform(rows)
        .groupBy(*bin_columns, fold.cast("double").alias("fold"))
        .agg(F.count("*").cast("double").alias("count"), F.sum("stars").alias("total"))
    )
    num_columns = len(aggregated_df.columns)

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"packed": [np.column_stack(batch.columns).tobytes()]}
            )

    def deserialize_block(buffer: bytearray) -> tuple:
        matrix = np.frombuffer(buffer).reshape(-1, num_columns)
        bins = matrix[:, :-3].astype(np.uint8)
        folds = matrix[:, -3].astype(np.int16)
        return bins, folds, matrix[:, -2].copy(), np.tile(matrix[:, -1], (models, 1))

    def build_blocks(chunks: Iterator) -> Iterator[tuple]:
        buffer = bytearray()
        for chunk in chunks:
            buffer += chunk.packed
            if len(buffer) >= BLOCK_ROWS * num_columns * 8:
                yield deserialize_block(buffer)
                buffer = bytearray()
        if buffer:
            yield deserialize_block(buffer)

    chunks = aggregated_df.mapInArrow(serialize_batches, "packed binary").rdd
    return chunks.mapPartitions(build_blocks).persist(StorageLevel.MEMORY_AND_DISK)


def _assign_rows_to_roots(blocks: RDD, held_out: dict[int, int | None]) -> RDD:
    """Emit ``(model, open rows)`` per block and model, with all training rows at the root."""

    def assign_block(block: tuple) -> Iterator[tuple]:
        bins, folds, counts, residuals = block
        for model, fold in held_out.items():
            train_mask = slice(None) if fold is None else folds != fold
            leaf_ids = np.zeros(len(counts[train_mask]), dtype=np.int64)
            yield model, (
                leaf_ids,
                bins[train_mask],
                counts[train_mask],
                residuals[model, train_mask],
            )

    return blocks.flatMap(assign_block)


def _grow_newest_trees(
    open_rows: RDD, ensembles: dict[int, Ensemble], shape: Shape
) -> None:
    cached_rdds, bands = [], len(ensembles)
    try:
        for depth in count(1):
            best_splits = _best_splits(open_rows, list(ensembles), bands, shape)
            splits = {
                i: ensemble.split_open_leaves(best_splits[i])
                for i, ensemble in ensembles.items()
            }
            if not (
                ensembles := {
                    i: ensemble
                    for i, ensemble in ensembles.items()
                    if ensemble.is_growing
                }
            ):
                return
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            open_rows = _route_to_children(open_rows, {i: splits[i] for i in ensembles})
            bands = sum(
                math.ceil(2 * len(splits[i]) / histograms.LEAVES_PER_BAND)
                for i in ensembles
            )
            if depth % ROUTING_INTERVAL == 0:
                cached_rdds.append(open_rows.persist(StorageLevel.MEMORY_AND_DISK))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _best_splits(open_rows: RDD, models: list[int], bands: int, shape: Shape) -> dict:
    """Find the best split of every open leaf in one pass, keyed by model and ordered by leaf."""

    def build_histograms(item: tuple) -> Iterator[tuple]:
        model, rows = item
        return (
            ((model, band), hist)
            for band, hist in histograms.build_band_histograms(rows, shape[1])
        )

    def find_band_splits(item: tuple) -> tuple:
        (model, band), hist = item
        return (model, band), histograms.find_best_splits(band, hist, *shape)

    partial_hists = open_rows.flatMap(build_histograms)
    if bands * partial_hists.getNumPartitions() <= FAN_IN:
        splits_by_band = dict(
            map(
                find_band_splits,
                partial_hists.reduceByKeyLocally(histograms.add).items(),
            )
        )
    else:
        splits_rdd = _merge_histograms_by_band(partial_hists, bands).map(
            find_band_splits
        )
        splits_by_band = splits_rdd.collectAsMap()
        # These shuffle files are never reused and would fill the disk over thousands of levels.
        splits_rdd.cleanShuffleDependencies()
    splits_by_model = {model: [np.empty(0, histograms.SPLIT_DTYPE)] for model in models}
    for model, band in sorted(splits_by_band):
        splits_by_model[model].append(splits_by_band[model, band])
    return {model: np.concatenate(splits) for model, splits in splits_by_model.items()}


def _merge_histograms_by_band(partial_hists: RDD, bands: int) -> RDD:
    """Reduce partial histograms by model and band.

    Near the root every partition emits the same few keys, so they are salted and pre-aggregated.
    """
    num_partitions = partial_hists.getNumPartitions()
    if num_partitions > FAN_IN * bands:
        num_salts = math.isqrt(num_partitions)
        salted = partial_hists.mapPartitionsWithIndex(
            lambda index, items: (
                ((*key, index % num_salts), hist) for key, hist in items
            )
        )
        merged = salted.reduceByKey(
            histograms.add, min(num_salts * bands, num_partitions), hash
        )
        partial_hists = merged.map(lambda item: (item[0][:-1], item[1]))
    return partial_hists.reduceByKey(histograms.add, min(bands, num_partitions), hash)


def _route_to_children(open_rows: RDD, splits: dict[int, np.ndarray]) -> RDD:
    split_rules = {
        model: [
            model_splits[field].copy() for field in ("leaf", "feature", "threshold")
        ]
        for model, model_splits in splits.items()
    }
    return open_rows.filter(lambda item: item[0] in split_rules).map(
        lambda item: (
            item[0],
            histograms.route_to_children(item[1], *split_rules[item[0]]),
        )
    )


def _subtract(blocks: RDD, ensembles: dict[int, Ensemble]) -> RDD:
    """Return new blocks with each ensemble's latest tree subtracted from its residuals."""
    latest_trees = {
        i: (ensemble.trees[-1], ensemble.pending_base)
        for i, ensemble in ensembles.items()
    }

    def update_residuals(block: tuple) -> tuple:
        bins, folds, counts, residuals = block
        residuals = residuals.copy()
        for i, (tree, base) in latest_trees.items():
            residuals[i] -= counts * (base + tree["value"][find_leaves(tree, bins)])
        return bins, folds, counts, residuals

    return blocks.map(update_residuals).persist(StorageLevel.MEMORY_AND_DISK)
