"""Join strategies for skewed keys.

* :func:`lookup_join` is many-to-one. It broadcasts the lookup table if it is known to be small, and
  otherwise salts the hot keys of the rows being enriched.
* :func:`tiled_join` is many-to-many. It splits the cross product of each hot key into tiles.
* :func:`left_join_sparse` is a left join where few rows match. It shuffles only likely matches.

All return exactly the same rows as the equivalent plain join.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starcast.scratch import materialize
from starcast.session import hot_key_rows, shuffle_partitions, tasks_for, tile_rows

# Maximum number of hot keys to broadcast. Any other key holds less than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 2048
# Expected number of sampled rows for a key at the hot-key threshold. Sampling only chooses between
# two plans, both of which read all rows and return the same result.
SAMPLE_ROWS_AT_THRESHOLD = 100
# Caps row replication. Beyond this limit, a key's salt buckets grow in size rather than in number.
MAX_SALT_BUCKETS = 2048
# Maximum number of narrow rows in one task's hash table, which cannot spill.
MAX_HASH_JOIN_ROWS = 1_000_000
# Maximum size of a broadcast Bloom filter in 64-bit words, and the key count that saturates it.
BLOOM_FILTER_WORDS = 2**19
KEYS_PER_WORD = 16
MAX_BLOOM_FILTER_KEYS = KEYS_PER_WORD * BLOOM_FILTER_WORDS
# Maximum number of Bloom filters to shard a larger key set across. Each one costs a scan.
MAX_BLOOM_FILTERS = 8

Keys = str | Sequence[str]


def as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(size_bytes) <= threshold


def hint_hash_join_if_small(build_side: DataFrame, rows: float) -> DataFrame:
    """Hint a shuffled hash join to avoid a sort if the build side fits the per-task row limit.

    Assumes that the rows are evenly distributed across partitions.
    """
    fits_in_memory = rows <= MAX_HASH_JOIN_ROWS * shuffle_partitions(
        build_side.sparkSession
    )
    return build_side.hint("shuffle_hash") if fits_in_memory else build_side


def prefilter_by_keys(table: DataFrame, filter_df: DataFrame, keys: Keys) -> DataFrame:
    """Filter ``table`` to the keys in ``filter_df`` if they can be broadcast, else return it as is.

    Use this before an outer or anti join with a small input to avoid shuffling all of a large table.
    """
    filter_keys = filter_df.select(*as_list(keys))
    if not fits_broadcast(filter_keys):
        return table
    # Deduplicate first: repeated keys compress well on disk, but every row would be broadcast.
    return table.join(broadcast(filter_keys.distinct()), as_list(keys), "semi")


def split_by_likely_match(
    rows: DataFrame,
    filter_df: DataFrame,
    keys: Keys,
    max_filter_rows: float | None = None,
    coarse: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into likely matches and non-matches with a Bloom filter, without shuffling them.

    The first DataFrame holds every match plus false positives, which increase with the size of
    ``filter_df``. Pass ``max_filter_rows`` as an upper bound to skip counting ``filter_df``. A
    ``coarse`` filter is faster to build but has a false positive rate of up to 1/6, which is
    acceptable for narrow rows.
    """
    key_count = filter_df.count() if max_filter_rows is None else max_filter_rows
    if key_count > MAX_BLOOM_FILTER_KEYS:
        return rows, rows.limit(0)
    key_hash = xxhash64(*as_list(keys))
    word_index = pmod(
        key_hash,
        lit(int(key_count / KEYS_PER_WORD) + 1 if coarse else BLOOM_FILTER_WORDS),
    )
    bit_positions = [
        shiftrightunsigned(key_hash, shift).cast("int") % 64 for shift in (40, 46, 52)
    ]
    bit1, bit2, bit3 = (
        call_function("shiftleft", expr("1L"), pos) for pos in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom = filter_df.groupBy(word_index.alias("bloom_word")).agg(
        bit_or(mask).alias("bloom_bits")
    )
    probed = rows.join(broadcast(bloom), word_index == col("bloom_word"), "left")
    might_match = col("bloom_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        probed.filter(condition).drop(*bloom.columns)
        for condition in (might_match, ~might_match)
    )


def filter_likely_matches(
    rows: DataFrame, filter_df: DataFrame, keys: Keys
) -> DataFrame:
    """Filter materialized ``rows`` to the keys in ``filter_df``, without shuffling them.

    The result may contain false positives.
    """
    if fits_broadcast(filter_df):
        return prefilter_by_keys(rows, filter_df, keys)
    key_count = filter_df.count()
    if (num_filters := key_count // MAX_BLOOM_FILTER_KEYS + 1) > MAX_BLOOM_FILTERS:
        return rows
    shard_conditions = (
        pmod(F.hash(*as_list(keys)), lit(num_filters)) == i for i in range(num_filters)
    )
    shards = (
        split_by_likely_match(
            rows.filter(cond), filter_df.filter(cond), keys, key_count / num_filters
        )[0]
        for cond in shard_conditions
    )
    return reduce(DataFrame.union, shards)


def left_join_sparse(rows: DataFrame, table: DataFrame, keys: Keys) -> DataFrame:
    """Left-join wide ``rows`` to a materialized ``table`` that has one row per key.

    ``rows`` is scanned twice, and only its likely matches are shuffled.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), as_list(keys), "left")
    key_count = table.count()
    likely_matches, unmatched = split_by_likely_match(rows, table, keys, key_count)
    joined = likely_matches.join(
        hint_hash_join_if_small(table, key_count), as_list(keys), "left"
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def largest_group(rows: DataFrame, keys: Keys) -> int:
    """Return the row count of the most frequent key."""
    largest = rows.groupBy(*as_list(keys)).count().orderBy(desc("count")).first()
    return largest["count"] if largest else 0


def find_hot_keys(rows: DataFrame, keys: Keys, estimate: bool = False) -> DataFrame:
    """Return the keys with too many rows for one task, with their salt bucket count as ``slices``.

    Exact counts shuffle every distinct key. Set ``estimate`` to count a sample instead.
    """
    keys = as_list(keys)
    threshold = hot_key_rows(rows.sparkSession)
    fraction = min(SAMPLE_ROWS_AT_THRESHOLD / threshold, 1.0) if estimate else 1.0
    return (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((count("*") / fraction).alias("count"))
        .filter(col("count") > threshold)
        .orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, _slices(col("count"), threshold).alias("slices"))
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one row per key.

    Hot-key detection adds a scan of the key columns, so ``rows`` should be cheap to re-read.
    """
    return lookup_join_all(rows, {tuple(as_list(keys)): table}, how)


def lookup_join_all(
    rows: DataFrame, tables: Mapping[Keys, DataFrame], how: str = "left"
) -> DataFrame:
    """Like :func:`lookup_join`, but takes a mapping of join keys to lookup tables."""
    joined = rows
    for keys, table in tables.items():
        if fits_broadcast(table):
            joined = joined.join(broadcast(table), as_list(keys), how)
        else:
            salting = _Salting(rows, keys)
            joined = salting.join(salting.salted(joined), table, how)
    return joined


def lookup_join_computed(
    rows: DataFrame, tables: Mapping[Keys, DataFrame]
) -> DataFrame:
    """Like :func:`lookup_join_all`, but materializes ``rows`` if needed to avoid recomputation."""
    if not all(map(fits_broadcast, tables.values())):
        rows = materialize(rows, compact=True)
    return lookup_join_all(rows, tables)


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Keys, sized_like: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``rows`` to a lookup table, for reuse in iterative fits.

    If the tables are too large to broadcast, the rows are salted, shuffled and sorted only once.
    """
    if fits_broadcast(sized_like):
        yield lambda table: rows.join(broadcast(table), as_list(keys))
        return
    salting = _Salting(rows, keys)
    num_partitions = shuffle_partitions(rows.sparkSession)
    partitioned = salting.salted(rows).repartition(num_partitions, *salting.join_keys)
    cached = partitioned.sortWithinPartitions(*salting.join_keys).persist()
    try:
        yield lambda table: salting.join(cached, table, "inner")
    finally:
        cached.unpersist()


class _Salting:
    """Salts the rows of each hot key and replicates the matching lookup row to every bucket."""

    def __init__(self, rows: DataFrame, keys: Keys):
        self._keys = as_list(keys)
        hot_keys = materialize(find_hot_keys(rows, keys, estimate=True))
        self._hot = broadcast(hot_keys.toDF(*self._keys, "_slices"))
        self._slices = coalesce("_slices", lit(1))
        self.join_keys = [*self._keys, "_salt"]

    def salted(self, rows: DataFrame) -> DataFrame:
        # Null keys never match, so their rows can be spread across all salt buckets.
        has_null = reduce(or_, map(isnull, self._keys))
        num_buckets = when(has_null, MAX_SALT_BUCKETS).otherwise(self._slices)
        return self._with_salt(rows, _salt_column(rows, num_buckets))

    def join(self, salted: DataFrame, table: DataFrame, how: str) -> DataFrame:
        replicated = self._with_salt(table, _explode_salts(self._slices))
        return salted.join(replicated, self.join_keys, how).drop("_salt")

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.join(self._hot, self._keys, "left")
            .withColumn("_salt", salt)
            .drop("_slices")
        )


class JoinSize(NamedTuple):
    """An upper bound on rows per key on either side, and the estimated input plus output rows."""

    largest_group: int
    rows: float


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Keys, size_hint: JoinSize | None = None
) -> DataFrame:
    """Inner-join two DataFrames, splitting each hot key's cross product across tasks.

    A hot key's rows are hashed into salt buckets on each side, and every combination of a left and
    a right bucket (a tile) becomes a separate join key. Counting the keys adds a scan of both sides,
    unless ``size_hint`` shows that every key fits in one tile.
    """
    keys = as_list(keys)
    tile_size = tile_rows(left.sparkSession)
    if size_hint is not None and size_hint.largest_group <= tile_size:
        return _expanding_join(left, right, keys, size_hint.rows)

    hot_keys, join_size = _estimate_join_size(left, right, keys, tile_size)
    if join_size.largest_group <= tile_size:
        return _expanding_join(left, right, keys, join_size.rows)

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return lookup_join(rows, hot_keys, keys).select(
            *rows.columns,
            _salt_column(rows, coalesce(f"{side}_slices", lit(1))).alias(
                f"{side}_slice"
            ),
            _explode_salts(coalesce(f"{other_side}_slices", lit(1))).alias(
                f"{other_side}_slice"
            ),
        )

    tile_keys = ["left_slice", "right_slice"]
    sides = assign_tiles(left, "left", "right"), assign_tiles(right, "right", "left")
    return _expanding_join(*sides, [*keys, *tile_keys], join_size.rows).drop(*tile_keys)


def _estimate_join_size(
    left: DataFrame, right: DataFrame, keys: list[str], tile_size: int
) -> tuple[DataFrame, JoinSize]:
    """Return the keys that exceed one tile, with bucket counts per side, and the join size."""
    combined = left.select(*keys, lit(1).alias("in_left")).union(
        right.select(*keys, lit(0))
    )
    key_counts = combined.groupBy(*keys).agg(
        expr("sum(in_left) AS left_rows"), expr("sum(1 - in_left) AS right_rows")
    )
    # Aggregate all keys that fit in one tile into a single row with null keys.
    is_hot = greatest("left_rows", "right_rows") > tile_size
    summary = materialize(
        key_counts.dropna(subset=keys)
        .groupBy(*(when(is_hot, col(key)).alias(key) for key in keys))
        .agg(
            _slices(F.max("left_rows"), tile_size).alias("left_slices"),
            _slices(F.max("right_rows"), tile_size).alias("right_slices"),
            expr("max(greatest(left_rows, right_rows)) AS largest"),
            expr("sum(1D * left_rows * right_rows + left_rows + right_rows) AS volume"),
        )
    )
    totals = summary.selectExpr(
        "coalesce(max(largest), 0)", "coalesce(sum(volume), 0)"
    ).first()
    return summary.dropna(subset=keys).drop("largest", "volume"), JoinSize(*totals)


def _expanding_join(
    left: DataFrame, right: DataFrame, keys: list[str], rows: float
) -> DataFrame:
    num_partitions = tasks_for(left.sparkSession, rows)
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys).hint("merge"), keys
    )


def _slices(rows: Column, rows_per_bucket: int) -> Column:
    num_buckets = greatest(ceil(rows / rows_per_bucket), lit(1))
    return least(num_buckets, lit(MAX_SALT_BUCKETS)).cast("int")


def _salt_column(rows: DataFrame, num_buckets: Column) -> Column:
    # The salt must be deterministic across task retries, so exclude doubles: recomputed sums can
    # differ in their low-order bits. Exclude maps because they cannot be hashed.
    hash_columns = [
        name
        for name, data_type in rows.dtypes
        if not re.search("double|map<", data_type)
    ]
    return pmod(xxhash64(*hash_columns), num_buckets).cast("int")


def _explode_salts(num_buckets: Column) -> Column:
    return explode(sequence(lit(0), num_buckets - 1))
