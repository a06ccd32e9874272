"""Deduplicate and rank rows within groups without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from starcast.operators.joins import Keys, as_list, lookup_join
from starcast.scratch import materialize

Order = Sequence[Column | str]


def latest_per_key(df: DataFrame, keys: Keys) -> DataFrame:
    """Return the row with the highest ``seq`` for each key, preserving null values."""
    keys = as_list(keys)
    value_cols = [name for name in df.columns if name not in (*keys, "seq")]
    return df.groupBy(*keys).agg(
        *(max_by(name, "seq").alias(name) for name in value_cols),
        F.max("seq").alias("seq")
    )


def top_k(
    df: DataFrame, group_cols: Keys, order: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark limits each group to ``k`` rows per partition before the shuffle, provided that ``k`` is
    within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(
        Window.partitionBy(*as_list(group_cols)).orderBy(*order)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def row_number_by_group(
    df: DataFrame, group_col: str, order: Order, rank_col: str = "rank"
) -> DataFrame:
    """Assign 1-based row numbers within groups of any size.

    Range partitioning spreads a large group over several partitions. Only the per-partition row
    counts are shuffled to one task, to compute each partition's offset.
    """
    sorted_df = materialize(
        df.orderBy(group_col, *order).withColumns(
            {"run": spark_partition_id(), "position": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy(group_col, "run").agg(
        F.min("position").alias("start"), count("*").alias("size")
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy(group_col).orderBy("run")
    ) - col("size")
    offsets = materialize(
        partition_stats.select(
            group_col, "run", (preceding_rows - col("start") + 1).alias("shift")
        )
    )
    return lookup_join(sorted_df, offsets, [group_col, "run"], "inner").select(
        *df.columns, (col("position") + col("shift")).alias(rank_col)
    )
