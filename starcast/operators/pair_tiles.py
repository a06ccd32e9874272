"""Aggregate over the co-raters of many business pairs without shuffling the pairs.

Businesses are hashed into groups, and each pair of groups forms a *tile*. Spark replicates each
cell to the tiles where its user also appears in the other group, so all co-ratings of a pair are
generated and aggregated in one task (Afrati and Ullman, 2010). Ids and means are sent to a tile
once per business. This limits skew: a long history is spread over all tiles, and a popular
business's pairs over the tiles of its group.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from starcast.functions import tiles
from starcast.functions.weights import WEIGHT_DECIMALS, Similarity
from starcast.session import tasks_for, tile_rows

BLOCK_SCHEMA = "address int, parcel binary"
# Caps a cell's replication factor. Beyond this limit, tiles grow in size rather than in number.
MAX_GROUPS = 512
# Width multiplier for tiles that aggregate only some of their pairs. Reduces cell replication.
SELECTIVE_WIDTH = 2
# Once there are enough tiles for all tasks, the multiplier grows to this before more are added.
MAX_SELECTIVE_WIDTH = 4
# Approximate number of candidates ranked per task.
RANKED_ROWS = 2_000_000


@dataclass(frozen=True)
class PairTiles:
    """Tiled aggregations over business pairs.

    ``cells`` has ``user`` and ``business`` codes, and ``businesses`` has one row per business code.
    ``squares`` approximates the sum of squared history lengths and determines the number of tiles.
    """

    cells: DataFrame
    businesses: DataFrame
    squares: float

    def sums(
        self,
        mean_cols: tiles.MeanColumns,
        extra_cols: Sequence[str] = ("business",),
        min_co_raters: int = 1,
    ) -> DataFrame:
        """Return ``co_raters`` and mean-centred sums for pairs with at least ``min_co_raters``.

        ``mean_cols`` maps each mean column to its stars column; null stars are excluded from that
        mean's sums and its ``<mean>_raters``. The businesses' means and ``extra_cols`` are passed
        through with the suffixes ``_a`` (the lower code) and ``_b``. If the cells of some
        businesses are ``marked``, only pairs involving one of those businesses are aggregated.
        """
        extra_cols, is_selective = [*extra_cols, *mean_cols], min_co_raters > 1

        def aggregate_tile(tile: tiles.Tile) -> Iterator[pa.RecordBatch]:
            sums = tile.sums(
                mean_cols, tile.supported(min_co_raters) if is_selective else None
            )
            a, b = tile.places(sums["key"])
            indices = np.flatnonzero(a < b)
            # Order by b only: the a ids come in runs, which already compress well.
            indices = indices[tiles.argsort_by_frequency_band(b[indices])]
            sums = {name: sums.pop(name)[indices] for name in list(sums)}
            return tile.rows(a[indices], b[indices], sums, extra_cols)

        value_cols = (
            name
            for name in self.cells.columns
            if name in (*mean_cols.values(), "marked")
        )
        entries = self.cells.select("user", "business", *value_cols)
        schema = self._sums_schema(mean_cols, extra_cols)
        return self._each_tile(
            entries, aggregate_tile, schema, is_selective=is_selective
        )

    def raters(self, min_co_raters: int) -> DataFrame:
        """``(user, business_a, business_b)`` for the pairs with enough common raters."""

        def emit_co_raters(tile: tiles.Tile) -> Iterator[pa.RecordBatch]:
            for entries, a, b, _ in tile.co_ratings(tile.supported(min_co_raters)):
                columns = [
                    entries["rater"][a],
                    entries["business"][a],
                    entries["business"][b],
                ]
                yield pa.record_batch(columns, ["user", "business_a", "business_b"])

        entries = self.cells.selectExpr("user", "business", "user AS rater")
        return self._each_tile(
            entries, emit_co_raters, "user long, business_a long, business_b long"
        )

    def gains(self, extra_cols: Sequence[str]) -> DataFrame:
        """Count new (``gain``) and total ``co_raters`` for pairs that ``marked`` cells add to."""

        def count_co_raters(tile: tiles.Tile) -> Iterator[pa.RecordBatch]:
            keys, gain = tile.sums({}).values()
            is_ordered = np.less(*tile.places(keys))
            sums = {**tile.sums({}, keys[is_ordered]), "new_raters": gain[is_ordered]}
            return tile.rows(*tile.places(sums["key"]), sums, extra_cols)

        schema = f"{self._sums_schema({}, extra_cols)}, new_raters long"
        counts = self._each_tile(
            self.cells.select("user", "business", "marked"), count_co_raters, schema
        )
        return counts.withColumnRenamed("new_raters", "gain")

    def requested_sums(
        self,
        requests: DataFrame,
        num_candidates: int,
        mean_col: str,
        extra_cols: Sequence[str],
    ) -> DataFrame:
        """Like :meth:`sums`, pairing each target (``_a``) with the businesses its requesters rated.

        Includes self-pairs and pairs with no co-raters. ``num_candidates`` is the total number of
        cells in the requesting users' histories.
        """
        mean_cols, extra_cols = {mean_col: "stars"}, [*extra_cols, mean_col]

        def aggregate_tile(tile: tiles.Tile) -> Iterator[pa.RecordBatch]:
            target, neighbor = tile.compared()
            pair_keys, inverse = np.unique(
                tile.key(target, neighbor), return_inverse=True
            )
            sums = {
                name: column[inverse]
                for name, column in tile.sums(mean_cols, pair_keys).items()
            }
            return tile.rows(target, neighbor, sums, extra_cols)

        entries = self._with_requests(requests)
        schema = self._sums_schema(mean_cols, extra_cols)
        return self._each_tile(
            entries, aggregate_tile, schema, num_candidates, with_lone=True
        )

    def nearest(
        self,
        requests: DataFrame,
        num_candidates: int,
        similarity: Similarity,
        k: int,
        only_positive: bool = False,
    ) -> DataFrame:
        """Return ``(request, neighbor, weight, stars, neighbor_rank)`` for the top ``k`` weights.

        With ``only_positive``, non-positive weights are dropped in the tile, before the shuffle.
        """

        def rank_neighbors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for blocks in tiles.group_by_address(batches):
                yield from tiles.select_top_neighbors(blocks, k).to_batches(
                    tiles.SLICE_ROWS // 8
                )

        ranked = self._weighed(
            requests, num_candidates, similarity, only_positive
        ).mapInArrow(
            rank_neighbors,
            "request long, neighbor long, units long, stars double, neighbor_rank int",
        )
        weight = (col("units") / 10.0**WEIGHT_DECIMALS).alias("weight")
        return ranked.select("request", "neighbor", weight, "stars", "neighbor_rank")

    def scores(
        self, requests: DataFrame, num_candidates: int, similarity: Similarity, k: int
    ) -> DataFrame:
        """Return ``(request, score)``: the weighted mean stars of the :meth:`nearest` neighbours.

        Only positive weights count. Neighbours are averaged in the task that ranks them, so they
        are never materialized as Spark rows.
        """

        def average_neighbors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for blocks in tiles.group_by_address(batches):
                yield tiles.weighted_means(tiles.select_top_neighbors(blocks, k))

        weighted = self._weighed(
            requests, num_candidates, similarity, True, numbered_above=k
        )
        return weighted.mapInArrow(average_neighbors, "request long, score double")

    def _weighed(
        self,
        requests: DataFrame,
        num_candidates: int,
        similarity: Similarity,
        only_positive: bool,
        numbered_above: int | None = None,
    ) -> DataFrame:
        """Return serialized blocks of weighted candidates, with each request under one address.

        With ``numbered_above``, ``neighbor`` is a position in the history instead of a business
        code. Positions are much more compact, and break ties in the same way whenever there are
        more than ``numbered_above`` candidates.
        """
        neighbor_col = "business" if numbered_above is None else "position"
        mean_col = similarity.mean
        scale = 10.0**WEIGHT_DECIMALS
        votes = similarity.default_votes and astuple(similarity.default_votes)
        min_buckets = min(
            tasks_for(requests.sparkSession, 0), num_candidates // tiles.SLICE_ROWS + 1
        )
        num_buckets = max(num_candidates // RANKED_ROWS, min_buckets)

        def compute_weights(tile: tiles.Tile) -> Iterator[pa.Table]:
            pair_keys = tiles.distinct(tile.key(*tile.compared()))
            (a, b), means = tile.places(pair_keys), tile.column(mean_col)
            sums = tile.sums({mean_col: "stars"}, pair_keys)
            scaled_weights = tiles.compute_scaled_weights(
                sums, mean_col, (means[a], means[b]), votes, scale
            )
            scaled_weights[a == b] = scale
            del a, b, sums
            index_of = tiles.build_index_lookup(pair_keys)
            for entries, request_idx, history_idx in tile.candidates():
                keys = tile.key(
                    entries["place"][request_idx], entries["place"][history_idx]
                )
                weights = scaled_weights[index_of(keys)]
                selected = np.flatnonzero(weights > 0) if only_positive else slice(None)
                columns = {
                    "request": entries["request"][request_idx[selected]],
                    "neighbor": entries[neighbor_col][history_idx[selected]],
                    "units": weights[selected],
                    "stars": entries["stars"][history_idx[selected]],
                }
                yield pa.table(columns)

        def emit_blocks(tile: tiles.Tile) -> Iterator[pa.RecordBatch]:
            return (
                tiles.partition_by_request(table, num_buckets)
                for table in tiles.coalesce_tables(compute_weights(tile), 3)
            )

        entries = self._with_requests(requests)
        weighted = self._each_tile(
            entries,
            emit_blocks,
            BLOCK_SCHEMA,
            num_candidates,
            numbered_above=numbered_above,
        )
        return _partition_by_address(weighted, num_buckets)

    def _with_requests(self, requests: DataFrame) -> DataFrame:
        cells = self.cells.selectExpr("user", "business", "stars", "-1L AS request")
        return cells.union(requests.selectExpr("user", "business", "0D", "request"))

    def _sums_schema(self, mean_cols: tiles.MeanColumns, extra_cols: list[str]) -> str:
        types = dict(self.businesses.dtypes)
        terms = "raters long", "xy double", "xx double", "yy double"
        extra_fields = (
            f"{name}_{suffix} {types[name]}" for name in extra_cols for suffix in "ab"
        )
        return ", ".join(
            [
                *extra_fields,
                "co_raters long",
                *(f"{m}_{t}" for m in mean_cols for t in terms),
            ]
        )

    def _each_tile(
        self,
        entries: DataFrame,
        tile_fn: Callable[[tiles.Tile], Iterator[pa.RecordBatch]],
        schema: str,
        num_candidates: int = 0,
        is_selective: bool = True,
        **route_kwargs: int | None,
    ) -> DataFrame:
        """Apply ``tile_fn`` to each tile. ``route_kwargs`` go to :func:`tiles.route_to_tiles`."""
        spark = entries.sparkSession
        payload_cols = entries.columns[1:]
        side_length = math.sqrt(self.squares + 2 * num_candidates)
        num_groups = group_count(
            side_length / tile_rows(spark), tasks_for(spark, 0), is_selective
        )
        group = pmod(xxhash64("business"), lit(num_groups)).cast("int")

        def route_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return tiles.route_to_tiles(
                batches, num_groups, payload_cols, **route_kwargs
            )

        def serialize_group(members: pa.Table) -> pa.Table:
            batch = tiles.serialize_tables(
                [(members["group"][0].as_py(), members.drop_columns("group"))]
            )
            return pa.Table.from_batches([batch])

        def process_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for blocks in tiles.group_by_address(batches):
                yield from tile_fn(tiles.Tile(blocks))

        histories = entries.repartition("user").sortWithinPartitions("user", "business")
        entry_blocks = histories.withColumn("group", group).mapInArrow(
            route_entries, BLOCK_SCHEMA
        )
        low = "least(address, other)"
        high = "greatest(address, other)"
        business_blocks = (
            self.businesses.withColumn("group", group)
            .groupBy("group")
            .applyInArrow(serialize_group, BLOCK_SCHEMA)
            .withColumn("other", explode(sequence(lit(0), lit(num_groups - 1))))
            .selectExpr(f"int({high} * ({high} + 1) div 2 + {low})", "parcel", "true")
        )
        num_partitions = min(
            num_groups * (num_groups + 1) // 2,
            math.ceil(side_length**2 / 2 / tiles.SLICE_ROWS) or 1,
        )
        all_blocks = entry_blocks.withColumn("is_group", lit(False)).union(
            business_blocks
        )
        return _partition_by_address(all_blocks, num_partitions).mapInArrow(
            process_tiles, schema
        )


def group_count(side_length: float, cores: int, is_selective: bool) -> int:
    """Return the group count for a pair matrix with ``side_length`` in units of ``tileRows``."""
    if is_selective:
        three_tiles_per_core = math.sqrt(6 * cores)
        side_length = max(
            min(side_length / SELECTIVE_WIDTH, three_tiles_per_core),
            side_length / MAX_SELECTIVE_WIDTH,
        )
    return min(int(side_length) + 1, MAX_GROUPS)


def _partition_by_address(blocks: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition and sort blocks by address.

    Addresses are sequential from 0, so modulo partitioning balances tasks better than hashing.
    """
    return blocks.repartitionById(
        num_partitions, col("address") % num_partitions
    ).sortWithinPartitions("address")
