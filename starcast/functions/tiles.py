"""Executor-side tile processing for :mod:`starcast.operators.pair_tiles`.

A tile arrives as compressed Arrow tables in the ``parcel`` column. Some list the businesses in its
two groups, and the rest hold *entries*: users' ratings (matrix cells) and prediction requests in
those groups. Within a tile, a business is identified by its index in code order (``place``), and a
business pair by a single integer *key*. Each batch of entries also indexes its users (``owner``).
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import combinations_with_replacement, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Approximate number of entries or pairs processed per batch.
SLICE_ROWS = 400_000
# Approximate number of ids that fit a Parquet column dictionary. The rest use plain encoding.
IDS_PER_BAND = 2**15
# Few bytes vary in these columns, so they are grouped by byte position to compress better.
BYTE_SHUFFLED_COLUMNS = ("business", "neighbor", "position", "stars")

# Maps each mean column used for centring to its rating column.
MeanColumns = Mapping[str, str]
# Batches of two aligned arrays of entry indices.
IndexPairs = Iterator[tuple[np.ndarray, np.ndarray]]

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def serialize_tables(tables: Iterable[tuple[int, pa.Table]]) -> pa.RecordBatch:
    """Serialize each table to compressed Arrow IPC, as one ``(address, parcel)`` row."""
    addresses, payloads = [], []
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for address, table in tables:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(
                _transpose_bytes(table, is_packing=True).combine_chunks()
            )
        addresses.append(address)
        payloads.append(sink.getvalue().to_pybytes())
    columns = [pa.array(addresses, pa.int32()), pa.array(payloads, pa.binary())]
    return pa.record_batch(columns, ["address", "parcel"])


def group_by_address(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Group rows by ``address``. The batches must already be sorted by it."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return (list(group) for _, group in groupby(rows, itemgetter("address")))


def route_to_tiles(
    batches: Iterable[pa.RecordBatch],
    num_groups: int,
    columns: list[str],
    numbered_above: int | None = None,
    with_lone: bool = False,
) -> Iterator:
    """Route entries, sorted by user, to each tile where their user has entries in both groups.

    If ``numbered_above`` is set, add a ``position`` column that numbers each user's entries. It is
    always 0 for users with at most that many entries. A user's only entry in a group can only pair
    with itself in that group's diagonal tile, so it is sent there only if ``with_lone`` is set.
    """

    def split_by_tile(entries: pa.Table) -> Iterator[tuple[int, pa.Table]]:
        group = entries["group"].to_numpy()
        user_idx = _run_starts(entries["user"].to_numpy()).cumsum()
        has_group = np.zeros((num_groups, user_idx[-1] + 1), bool)
        has_group[group, user_idx] = True
        group_rows = [
            np.flatnonzero(group == group_id) for group_id in range(num_groups)
        ]
        group_users = [user_idx[rows] for rows in group_rows]
        projected = entries.select(columns).combine_chunks()
        if numbered_above is not None:
            projected = projected.append_column(
                "position", pa.array(_positions_within_user(user_idx, numbered_above))
            )
        for low, high in combinations_with_replacement(range(num_groups), 2):
            sides = [
                group_rows[a][has_group[b][group_users[a]]]
                for a, b in {(low, high), (high, low)}
            ]
            if low == high and not with_lone:
                sides = [
                    group_rows[low][np.bincount(group_users[low])[group_users[low]] > 1]
                ]
            if len(rows := np.sort(np.concatenate(sides))):
                tile_entries = projected.take(rows).append_column(
                    "starts", pa.array(_run_starts(user_idx[rows]))
                )
                yield high * (high + 1) // 2 + low, tile_entries

    return (
        serialize_tables(split_by_tile(entries))
        for entries in _iter_complete_histories(batches)
    )


class Tile:
    """The business pairs between two groups, or within one. Entries are deserialized lazily."""

    def __init__(self, rows: list[dict]):
        groups = [_deserialize_table(row["parcel"]) for row in rows if row["is_group"]]
        self._parcels = [row["parcel"] for row in rows if not row["is_group"]]
        self._is_one_group = len(groups) == 1
        self.businesses = pa.concat_tables(groups).sort_by("business").combine_chunks()
        self.codes = self.column("business")
        self._place_of = build_index_lookup(self.codes)
        self._is_first = np.isin(self.codes, groups[0]["business"].to_numpy())

    def column(self, name: str) -> np.ndarray:
        return self.businesses[name].to_numpy()

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(keys, len(self.codes))

    def key(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.minimum(first, second) * len(self.codes) + np.maximum(first, second)

    def co_ratings(self, target_keys: np.ndarray | None = None) -> Iterator[tuple]:
        """Yield ``(entries, a, b, key)`` batches for all pairs, or only the sorted ``target_keys``.

        Self-pairs are included. Without ``target_keys``, a ``marked`` column restricts the output
        to pairs with a marked entry. With ``target_keys``, keys are returned as indices into it.
        """
        if target_keys is not None and not len(target_keys):
            return
        key_lookup = None if target_keys is None else build_index_lookup(target_keys)
        for entries in self._entries():
            business_idx = entries["place"]
            is_first = self._is_first[entries["place"]]
            left = np.flatnonzero(entries["is_cell"] & is_first)
            right = (
                left
                if self._is_one_group
                else np.flatnonzero(entries["is_cell"] & ~is_first)
            )
            for a, b in self._meetings(entries, left, right, target_keys):
                if self._is_one_group:
                    upper_triangle = np.flatnonzero(business_idx[a] <= business_idx[b])
                    a, b = a[upper_triangle], b[upper_triangle]
                keys = self.key(business_idx[a], business_idx[b])
                if key_lookup:
                    matched = np.flatnonzero((key_idx := key_lookup(keys)) >= 0)
                    a = a[matched]
                    b = b[matched]
                    keys = key_idx[matched]
                # Each user's entries are sorted by business code.
                yield entries, np.minimum(a, b), np.maximum(a, b), keys

    def candidates(self) -> Iterator[tuple]:
        """Join each request to its user's ratings, yielding ``(entries, request_idx, rating_idx)``."""
        for entries in self._entries():
            is_cell = entries["is_cell"]
            is_first = self._is_first[entries["place"]]
            # Key by user and group, so a request in a two-group tile joins the other group's ratings.
            join_key = 2 * entries["owner"] + (
                0 if self._is_one_group else is_first == is_cell
            )
            rating_rows = np.flatnonzero(is_cell)
            rating_rows = rating_rows[np.argsort(join_key[rating_rows], kind="stable")]
            for request_idx, rating_idx in _join_on_user(
                join_key, np.flatnonzero(~is_cell), rating_rows
            ):
                yield entries, request_idx, rating_idx

    def compared(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the business indices of the distinct (target, neighbour) candidate pairs."""
        keys = np.empty(0, np.int64)
        for entries, request_idx, rating_idx in self.candidates():
            batch_keys = (
                entries["place"][request_idx] * len(self.codes)
                + entries["place"][rating_idx]
            )
            keys = distinct(np.concatenate([keys, batch_keys]))
        return self.places(keys)

    def sums(
        self, mean_columns: MeanColumns, target_keys: np.ndarray | None = None
    ) -> dict[str, np.ndarray]:
        """Return Pearson sums, sorted by ``key``, for all co-rated pairs or exactly ``target_keys``."""
        names = [
            f"{mean}_{term}"
            for mean in mean_columns
            for term in ("raters", "xy", "xx", "yy")
        ]
        if target_keys is not None:
            totals = np.zeros((len(names) + 1, len(target_keys)))
            for key_idx, *terms in self._terms(mean_columns, target_keys):
                for total, term in zip(totals, terms):
                    np.add.at(total, key_idx, term.astype(float, copy=False))
            return dict(zip(["key", "co_raters", *names], [target_keys, *totals]))
        chunks = [[np.empty(0, np.int64), *np.zeros((len(names) + 1, 0))]]
        pending_rows = 0
        for terms in self._terms(mean_columns):
            chunks.append(terms)
            if (pending_rows := pending_rows + len(terms[0])) > max(
                3 * SLICE_ROWS, len(chunks[0][0])
            ):
                chunks, pending_rows = [_sum_by_key(chunks)], 0
        return dict(zip(["key", "co_raters", *names], _sum_by_key(chunks)))

    def supported(self, min_co_raters: int) -> np.ndarray:
        """Return the sorted keys of pairs that reach ``min_co_raters``, excluding self-pairs."""
        chunks = [np.empty(0, np.int64)]
        pending_rows = 0
        min_support = max(min_co_raters, 1)
        for *_, keys in self.co_ratings():
            chunks.append(keys)
            if (pending_rows := pending_rows + len(keys)) > max(
                3 * SLICE_ROWS, len(chunks[0])
            ):
                chunks = [_merge_keys_capped(chunks, min_support)]
                pending_rows = 0
        keys = _merge_keys_capped(chunks, min_support)
        shifted = keys[min_support - 1 :]
        keys = shifted[shifted == keys[: len(shifted)]]
        return keys[np.less(*self.places(keys))]

    def rows(
        self, a, b, sums: dict, business_columns: list[str]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of pairs with both sides' ``business_columns`` followed by their ``sums``."""
        for start in range(0, len(a), SLICE_ROWS // 8):
            chunk = slice(start, start + SLICE_ROWS // 8)
            columns = {
                f"{name}_{side}": self.businesses[name].take(business_idx[chunk])
                for name in business_columns
                for side, business_idx in (("a", a), ("b", b))
            }
            for name in list(sums)[1:]:
                columns[name] = sums[name][chunk].astype(
                    "i8" if name.endswith("raters") else "f8"
                )
            yield from pa.table(columns).to_batches()

    def _terms(
        self, mean_columns: MeanColumns, target_keys: np.ndarray | None = None
    ) -> Iterator[list]:
        """Yield the keys and the terms to sum for each batch of :meth:`co_ratings`."""
        for entries, a, b, keys in self.co_ratings(target_keys):
            terms = [keys, np.ones(len(keys), bool)]
            for mean_col, stars_col in mean_columns.items():
                centred = entries[stars_col] - self.column(mean_col)[entries["place"]]
                has_stars = ~np.isnan(entries[stars_col])
                both_rated = has_stars[a] & has_stars[b]
                x = np.where(both_rated, centred[a], 0.0)
                y = np.where(both_rated, centred[b], 0.0)
                terms += [both_rated, x * y, x * x, y * y]
            yield terms

    def _meetings(
        self, entries: dict, left, right, target_keys: np.ndarray | None
    ) -> IndexPairs:
        """Join entries on user. For heavy users, look up ``target_keys`` to avoid a cross product."""
        user_idx = entries["owner"]
        business_idx = entries["place"]
        if target_keys is not None:
            sizes = [
                np.bincount(user_idx[side], minlength=user_idx[-1] + 1)
                for side in (left, right)
            ]
            is_heavy_user = sizes[0] * sizes[1] > len(target_keys) + len(self.codes)
            for user in np.flatnonzero(is_heavy_user):
                user_rows = np.arange(*np.searchsorted(user_idx, [user, user + 1]))
                user_rows, row_by_business = user_rows[
                    entries["is_cell"][user_rows]
                ], np.full(len(self.codes), -1)
                row_by_business[business_idx[user_rows]] = user_rows
                a, b = (
                    row_by_business[indices] for indices in self.places(target_keys)
                )
                yield a[(a >= 0) & (b >= 0)], b[(a >= 0) & (b >= 0)]
            left = left[~is_heavy_user[user_idx[left]]]
        elif (marked := entries.get("marked")) is not None:
            yield from _join_on_user(
                user_idx, left[~marked[left]], right[marked[right]]
            )
            left = left[marked[left]]
        yield from _join_on_user(user_idx, left, right)

    def _entries(self) -> Iterator[dict[str, np.ndarray]]:
        for table in coalesce_tables(map(_deserialize_table, self._parcels)):
            entries = {name: table[name].to_numpy() for name in table.column_names}
            entries["owner"] = entries["starts"].cumsum()
            entries["place"] = self._place_of(entries["business"])
            entries["is_cell"] = entries.get("request", np.full(len(table), -1)) < 0
            yield entries


def compute_scaled_weights(
    sums: dict, mean: str, means: tuple, default_votes: tuple | None, scale: float
):
    """Compute the :mod:`starcast.functions.weights` weights as integer multiples of ``1 / scale``."""
    xy, xx, yy = (sums[f"{mean}_{term}"] for term in ("xy", "xx", "yy"))
    with np.errstate(all="ignore"):
        if default_votes:
            default_stars, min_raters = default_votes
            missing = np.maximum(min_raters - sums["co_raters"], 0)
            x = default_stars - means[0]
            y = default_stars - means[1]
            xy, xx, yy = (
                xy + missing * x * y,
                xx + missing * x * x,
                yy + missing * y * y,
            )
        norm = np.sqrt(xx * yy)
        pearson = np.where(norm == 0, 1.0, xy / norm)
        ratio = np.minimum(means[0] / means[1], means[1] / means[0])
        weight = np.where(
            (sums["co_raters"] > 0) & np.isfinite(pearson), pearson, ratio
        )
        scaled = weight * scale + np.sign(weight) * 0.5
        return np.where(np.abs(scaled) < 2.0**63, scaled, 0).astype(np.int64)


def partition_by_request(candidates: pa.Table, num_buckets: int) -> pa.RecordBatch:
    """Hash-partition weighted candidates by request and serialize each bucket."""
    hashes = candidates["request"].to_numpy().astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bucket_ids = (hashes >> np.uint64(33)).astype(np.int64) % num_buckets
    order = np.argsort(bucket_ids, kind="stable")
    ordered = candidates.take(order)
    sizes = np.bincount(bucket_ids)
    starts = sizes.cumsum() - sizes
    return serialize_tables(
        (bucket, ordered.slice(starts[bucket], sizes[bucket]))
        for bucket in np.flatnonzero(sizes)
    )


def select_top_neighbors(rows: list[dict], k: int) -> pa.Table:
    """Deserialize candidates and return the top ``k`` per request, ranked by weight (``units``)."""
    top_k = []
    for batch in coalesce_tables(
        (_deserialize_table(row["parcel"]) for row in rows), 6
    ):
        table = pa.concat_tables([*top_k, batch])
        request = table["request"].to_numpy()
        units = table["units"].to_numpy()
        order = _argsort_candidates(request, units, table["neighbor"].to_numpy())
        starts = _run_starts(request[order])
        rank = (
            np.arange(1, len(order) + 1) - np.flatnonzero(starts)[starts.cumsum() - 1]
        )
        top_k = [table.take(order[rank <= k])]
    return top_k[0].append_column(
        "neighbor_rank", pa.array(rank[rank <= k], pa.int32())
    )


def weighted_means(neighbors: pa.Table) -> pa.RecordBatch:
    """Score each request from :func:`select_top_neighbors` as its ``units``-weighted mean rating."""
    request = neighbors["request"].to_numpy()
    units = neighbors["units"].to_numpy().astype(float)
    starts = np.flatnonzero(_run_starts(request))
    with np.errstate(all="ignore"):
        totals = np.add.reduceat(units * neighbors["stars"].to_numpy(), starts)
    scores = totals / np.add.reduceat(units, starts)
    return pa.record_batch([request[starts], scores], ["request", "score"])


def argsort_by_frequency_band(business_idx: np.ndarray) -> np.ndarray:
    """Return indices that stably sort rows by business frequency band, most frequent first.

    In this order, most rows are written before the Parquet column dictionary overflows.
    """
    rank = np.argsort(np.argsort(-np.bincount(business_idx), kind="stable"))
    return np.argsort(
        (rank // IDS_PER_BAND).astype(np.uint16)[business_idx], kind="stable"
    )


def distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[_run_starts(keys)]


def build_index_lookup(keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a hash lookup from values to their indices in the unique ``keys``, or -1 if absent."""
    return pd.Index(keys).get_indexer


def coalesce_tables(
    tables: Iterable[pa.Table], num_slices: int = 1
) -> Iterator[pa.Table]:
    """Concatenate ``tables`` into batches of roughly ``num_slices * SLICE_ROWS`` rows."""
    buffer, num_rows = [], 0
    for table in tables:
        buffer.append(table)
        if (num_rows := num_rows + len(table)) >= num_slices * SLICE_ROWS:
            yield pa.concat_tables(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_tables(buffer)


def _deserialize_table(parcel: bytes) -> pa.Table:
    reader = pa.ipc.open_stream(
        parcel, options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return _transpose_bytes(reader.read_all(), is_packing=False)


def _transpose_bytes(table: pa.Table, is_packing: bool) -> pa.Table:
    """Byte-shuffle the ``BYTE_SHUFFLED_COLUMNS`` when packing, or restore them when unpacking."""
    names, columns = table.column_names, table.columns
    for i, (name, column) in enumerate(zip(names, columns)):
        if name in BYTE_SHUFFLED_COLUMNS and not column.null_count:
            values = column.to_numpy()
            shape = (-1, values.itemsize) if is_packing else (values.itemsize, -1)
            transposed = values.view(np.uint8).reshape(shape).T.ravel()
            columns[i] = pa.array(transposed.view(values.dtype))
    return pa.Table.from_arrays(columns, names)


def _run_starts(values: np.ndarray) -> np.ndarray:
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def _positions_within_user(user_idx: np.ndarray, size_threshold: int) -> np.ndarray:
    sizes = np.bincount(user_idx)
    position = np.arange(len(user_idx)) - (sizes.cumsum() - sizes)[user_idx]
    return np.where(sizes[user_idx] > size_threshold, position, 0).astype(np.int32)


def _argsort_candidates(
    request: np.ndarray, units: np.ndarray, neighbor: np.ndarray
) -> np.ndarray:
    """Argsort by request, descending weight and neighbour.

    Two single-key sorts are faster than one three-key sort.
    """
    weight_rank, neighbor_code = (
        pd.factorize(values, sort=True)[0] for values in (units, neighbor)
    )
    order = np.argsort(neighbor_code - weight_rank * len(neighbor_code))
    sort_keys = pd.factorize(request)[0][order] * len(order) + np.arange(len(order))
    return order[np.sort(sort_keys) % len(order)]


def _iter_complete_histories(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = None
    for table in coalesce_tables(pa.Table.from_batches([batch]) for batch in batches):
        if buffer is not None:
            split_idx = np.count_nonzero(
                table["user"].to_numpy() == buffer["user"][-1].as_py()
            )
            buffer = pa.concat_tables([buffer, table.slice(0, split_idx)])
            table = table.slice(split_idx)
            if not len(table):
                continue
            yield buffer
        buffer = table
    if buffer is not None:
        yield buffer


def _join_on_user(
    join_key: np.ndarray, left: np.ndarray, right: np.ndarray
) -> IndexPairs:
    """Inner-join entry indices on ``join_key``, in batches. ``right`` must be sorted by that key."""
    sizes = np.bincount(join_key[right], minlength=join_key.max() + 1)
    match_starts = (sizes.cumsum() - sizes)[join_key[left]]
    match_counts = sizes[join_key[left]]
    boundaries = np.flatnonzero(_run_starts(match_counts.cumsum() // SLICE_ROWS))
    for chunk in map(slice, boundaries, [*boundaries[1:], None]):
        ends = match_counts[chunk].cumsum()
        if ends[-1]:
            offsets = np.repeat(
                match_starts[chunk] - ends + match_counts[chunk], match_counts[chunk]
            )
            yield np.repeat(left[chunk], match_counts[chunk]), right[
                np.arange(ends[-1]) + offsets
            ]


def _merge_keys_capped(chunks: list[np.ndarray], max_copies: int) -> np.ndarray:
    """Merge and sort the keys of all chunks, keeping at most ``max_copies`` of each."""
    keys = np.concatenate(chunks)
    keys.sort()
    keep_mask = np.ones(len(keys), bool)
    keep_mask[max_copies:] = keys[max_copies:] != keys[:-max_copies]
    return keys[keep_mask]


def _sum_by_key(chunks: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Merge ``[keys, *terms]`` chunks into one, summing each term by key."""
    columns = map(np.concatenate, zip(*chunks))
    keys, key_idx = np.unique(next(columns), return_inverse=True)
    return [keys, *(np.bincount(key_idx, terms, len(keys)) for terms in columns)]
