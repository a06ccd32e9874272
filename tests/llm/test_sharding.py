from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from starcast.llm import sharding
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, make_df

SCHEMA = "doc_id bigint, text string, source string"
MIXTURE = {"web": 400, "books": 150, None: 47, "code": 13}
ROWS = [
    (n, f"text {n % 9}", source) for n, source in enumerate(Counter(MIXTURE).elements())
]


def check_and_group_shards(rows, num_shards):
    """Assert shards are balanced with contiguous slots; return each shard's rows in slot order."""
    sorted_rows = sorted(rows, key=lambda row: row.slot)
    shards = [
        [row for row in sorted_rows if row.shard == shard]
        for shard in range(num_shards)
    ]
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    assert sum(map(len, shards)) == len(rows)
    assert max(map(len, shards)) - min(map(len, shards)) <= 1
    return shards


def test_each_shard_and_its_first_half_preserve_source_proportions(spark, as_if_large):
    rows = sharding.assign_shards(make_df(spark, ROWS, SCHEMA), 7).collect()
    assert_rows([row[:3] for row in rows], ROWS)
    for shard in check_and_group_shards(rows, 7):
        for prefix in (shard, shard[: len(shard) // 2]):
            counts = Counter(row.source for row in prefix)
            assert all(
                abs(counts[s] - n * len(prefix) / len(ROWS)) < 2
                for s, n in MIXTURE.items()
            )


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    df = make_df(spark, ROWS, SCHEMA)
    sharded = set(sharding.assign_shards(df, 5).collect())
    assert set(sharding.assign_shards(df.repartition(5), 5).collect()) == sharded
    assert (
        len(sharded.intersection(sharding.assign_shards(df, 5, seed=1).collect())) < 20
    )


@pytest.mark.parametrize("shards", [3, 50])
def test_edge_case_rows_are_assigned_unique_slots(spark, shards):
    rows = [(1, "same", "a")] * 20 + [
        (None, None, None),
        (None, "a", None),
        (None, None, "a"),
    ]
    rows += [(2, "", "a"), (2, "long " * 300_000, "b")]
    df = with_conflicting_columns(make_df(spark, rows, SCHEMA)).withColumn(
        "m", expr("map(1, 2)")
    )
    sharded = sharding.assign_shards(df, shards)
    assert sharded.columns == df.columns
    sharded = sharded.collect()
    check_and_group_shards(sharded, shards)
    assert_rows(
        [(*row[:3], row.key) for row in sharded], [(*row, "mine") for row in rows]
    )


def test_empty_input(spark):
    assert sharding.assign_shards(make_df(spark, [], SCHEMA), 4).collect() == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    sharding.write_shards(
        sharding.assign_shards(make_df(spark, ROWS, SCHEMA), 2), f"{tmp_path}/out"
    )
    for shard in range(2):
        files = sorted(tmp_path.glob(f"out/shard={shard}/part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(ROWS) // 2))
