"""Shard a corpus by proportional stratified interleaving, preserving its source mix in each shard.

Rows are ordered by a seeded hash and ranked within their source. The row with rank ``r`` of ``n``
gets the fractional rank ``(r - 1/2) / n``. Sorting by it spreads every source evenly, so any
contiguous range, including a shard or a shard prefix, has the overall source mix.

Both sorts are range-partitioned and run on keys only, which spreads a large source over many tasks.
The full rows are shuffled once, to join them with their shard assignments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from starcast.llm.rows import unwrap_rows, wrap_rows
from starcast.operators.joins import lookup_join
from starcast.operators.ranking import row_number_by_group
from starcast.scratch import materialize


def assign_shards(
    rows: DataFrame, n_shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it.

    Shard sizes differ by at most one row. Assignments depend on the row values and the seed, not
    on partitioning. A null stratum is treated as a separate source, other nulls are ordinary
    values, and each duplicate row gets its own slot. With fewer rows than shards, some shards are
    empty. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed = wrap_rows(rows, struct(col(stratum_col).alias("name")).alias("stratum"))
    keyed = keyed.withColumn("key", _fingerprint(rows.schema, seed))
    keys = materialize(
        keyed.selectExpr("stratum", "key", "monotonically_increasing_id() AS copy")
    )
    assignments = _split_into_shards(
        _interleave_strata(keys), max(keys.count(), 1), n_shards
    )
    sharded = (
        keyed.select("key", "row")
        .dropDuplicates(["key"])
        .join(assignments.hint("merge"), "key")
    )
    return unwrap_rows(sharded, shard=col("shard"), slot=col("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. File name order follows slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _fingerprint(schema: StructType, seed: int) -> Column:
    """Return a seeded 128-bit hash of ``row``, used as its join key and pseudorandom sort key."""
    hash_inputs = []
    for field in schema:
        value = col("row")[field.name]
        is_nested = isinstance(
            field.dataType, (ArrayType, MapType, StructType, VariantType)
        )
        hash_inputs += [value.isNull(), to_json(value) if is_nested else value]
    halves = (
        xxhash64(lit(seed), lit(half), *hash_inputs).alias(half)
        for half in ("high", "low")
    )
    # Match the key's exact type after materialization so the join needs no extra shuffle.
    return struct(*halves).cast("struct<high: bigint, low: bigint>")


def _interleave_strata(keys: DataFrame) -> DataFrame:
    """Assign each key a one-based global ``position``, ordered by fractional rank."""
    ranked = row_number_by_group(keys, "stratum", ["key.high", "key.low", "copy"])
    stratum_sizes = materialize(keys.groupBy("stratum").count())
    fractional_ranks = lookup_join(ranked, stratum_sizes, "stratum").selectExpr(
        "0 AS corpus", "(rank - 0.5D) / count AS fraction", "key"
    )
    return row_number_by_group(
        fractional_ranks, "corpus", ["fraction", "key"], "position"
    )


def _split_into_shards(ordered: DataFrame, n_rows: int, n_shards: int) -> DataFrame:
    """Split the keys into contiguous shards. The first ``n_rows % n_shards`` get one extra row."""
    base_size, remainder = divmod(n_rows, n_shards)
    index = col("position") - 1
    in_larger_shard = index < remainder * (base_size + 1)
    shard_size = when(in_larger_shard, base_size + 1).otherwise(base_size)
    adjusted_index = when(in_larger_shard, index).otherwise(index - remainder)
    shard = call_function("div", adjusted_index, shard_size).cast("int")
    return ordered.select(
        "key", shard.alias("shard"), (adjusted_index % shard_size).alias("slot")
    )
