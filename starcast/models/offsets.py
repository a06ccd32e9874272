"""A baseline that needs no profiles: the global mean plus user and business offsets (biases)."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, expr, lit, pmod, when, xxhash64

from starcast.functions.numeric import clamp
from starcast.models import offset_blocks
from starcast.models.offset_blocks import BLOCK_SCHEMA, SIDES
from starcast.operators.cold_start import BOTH_NEW_SCORE
from starcast.operators.joins import lookup_join_computed
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import has_ids
from starcast.scratch import materialize, materialize_all
from starcast.session import hot_key_rows, shuffle_partitions, tasks_for, tile_rows

# Residual sums are materialized every this many iterations to keep query plans shallow.
SWEEPS_PER_PLAN = 4


@dataclass(frozen=True)
class OffsetModel:
    """``users`` and ``businesses`` map each id to its ``user_offset`` or ``business_offset``."""

    mean: float
    users: DataFrame
    businesses: DataFrame

    @classmethod
    def fit(
        cls, matrix: RatingMatrix, sweeps: int = 10, damping: float = 5.0
    ) -> "OffsetModel":
        """Alternately fit business offsets and then user offsets for ``sweeps`` iterations.

        ``damping`` is a pseudo-count that shrinks the offsets of ids with few ratings towards 0.
        """
        mean = matrix.cells.agg(coalesce(avg("stars"), lit(BOTH_NEW_SCORE))).first()[0]
        id_mappings = dict(zip(SIDES, (matrix.users, matrix.businesses)))
        offsets = {
            side: id_mappings[side].selectExpr(side, "0D AS offset") for side in SIDES
        }
        blocks, links = _build_partitioned_blocks(matrix)

        def solve_offsets(
            side: str, sums: DataFrame, func: Callable, schema: str
        ) -> DataFrame:
            return _apply_cogrouped(links[side], sums, "shard", schema, func, damping)

        def sum_residuals(
            side: str, other_side: str, other_sums: DataFrame
        ) -> DataFrame:
            other_offsets = solve_offsets(
                other_side, other_sums, offset_blocks.offsets_by_link, BLOCK_SCHEMA
            )
            return _apply_cogrouped(
                blocks,
                other_offsets,
                "block",
                BLOCK_SCHEMA,
                offset_blocks.residuals,
                side,
                mean,
            )

        business_sums = blocks.groupBy("block").applyInArrow(
            lambda block: offset_blocks.residuals(block, None, "business", mean),
            BLOCK_SCHEMA,
        )
        try:
            for remaining in reversed(range(sweeps)):
                if remaining % SWEEPS_PER_PLAN == 0:
                    business_sums = materialize(business_sums)
                user_sums = sum_residuals("user", "business", business_sums)
                if remaining:
                    business_sums = sum_residuals("business", "user", user_sums)
                    continue
                for side, sums in zip(SIDES, (user_sums, business_sums)):
                    final_offsets = solve_offsets(
                        side,
                        sums,
                        offset_blocks.offsets_by_id,
                        "id long, offset double",
                    )
                    offsets[side] = final_offsets.toDF(side, "offset")
            decoded_offsets = materialize_all(
                *(
                    _decode_offset_ids(offsets[side], id_mappings[side], side)
                    for side in SIDES
                )
            )
        finally:
            for cached_df in (blocks, *links.values()):
                cached_df.unpersist()
        return cls(mean, *decoded_offsets)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Return the rows that have both ids with a clamped ``prediction``.

        Unseen ids get an offset of 0.
        """
        lookups = {"user_id": self.users, "business_id": self.businesses}
        score = self.mean + expr(
            "coalesce(user_offset, 0) + coalesce(business_offset, 0)"
        )
        return lookup_join_computed(pairs.filter(has_ids()), lookups).select(
            *pairs.columns, clamp(score).alias("prediction")
        )


def _build_partitioned_blocks(
    matrix: RatingMatrix,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Build the blocks and each side's links, partitioned and cached to avoid repeated shuffles.

    A user's ratings stay in one block, except for hot keys, which are salted across all blocks.
    """
    spark = matrix.spark
    num_blocks = matrix.cell_count // tile_rows(spark) ** 2 + 1
    num_shards = min(num_blocks, tasks_for(spark, matrix.cell_count))
    salt = when(col("history") > hot_key_rows(spark), col("business"))
    block_id = pmod(xxhash64("user", salt), lit(num_blocks)).cast("int")
    blocks = materialize(
        matrix.cells.select(*SIDES, "stars", block_id.alias("block"))
        .groupBy("block")
        .applyInArrow(
            lambda cells: offset_blocks.build_block(cells, num_shards), BLOCK_SCHEMA
        ),
        compact=True,
    )
    # Spark would reshuffle the cached rows if they had fewer partitions than the shuffle default.
    num_partitions = max(num_shards, shuffle_partitions(spark))
    links = {
        side: blocks.filter(col("kind") == side)
        .repartition(num_partitions, "shard")
        .persist()
        for side in SIDES
    }
    return blocks.repartition(num_partitions, "block").persist(), links


def _apply_cogrouped(
    cached_df: DataFrame,
    updates_df: DataFrame,
    key: str,
    schema: str,
    func: Callable,
    *args: object,
) -> DataFrame:
    """Cogroup ``cached_df`` and ``updates_df`` by ``key`` and apply ``func`` to each cogroup."""
    cogrouped = cached_df.groupBy(key).cogroup(updates_df.groupBy(key))
    return cogrouped.applyInArrow(lambda left, right: func(left, right, *args), schema)


def _decode_offset_ids(
    offsets: DataFrame, id_mapping: DataFrame, side: str
) -> DataFrame:
    return offsets.join(id_mapping, side).selectExpr(
        f"{side}_id", f"offset AS {side}_offset"
    )
