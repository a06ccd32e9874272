"""Helpers for building inputs and comparing results."""

import math
import random
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from starcast import schemas
from starcast.scratch import scratch_scope
from starcast.sources.tables import SCHEMAS

TOLERANCE = 1e-7


@contextmanager
def session_settings(spark, values: dict):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_df(spark, rows, schema: str) -> DataFrame:
    """Create a small JVM-backed DataFrame, so that reading it starts no Python workers."""
    empty_table = spark.createDataFrame([], schema).limit(0).toArrow()
    records = [dict(zip(empty_table.column_names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, empty_table.schema))


def rating_rows(spark, rows) -> DataFrame:
    """``(user, business, stars)`` tuples, numbered in the given order."""
    return make_df(
        spark, [(seq, *row) for seq, row in enumerate(rows)], schemas.RATINGS
    )


def write_dataset(data_dir: Path, **tables: list) -> str:
    """Write each table's tuples to a Parquet file, adding ``seq`` in input order."""
    arrow_types = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        fields = map(str.split, SCHEMAS[name].split(","))
        schema = pa.schema(
            {column: arrow_types[type_name] for column, type_name in fields}
        )
        records = [dict(zip(schema.names, (seq, *row))) for seq, row in enumerate(rows)]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def random_ratings(
    seed: int, users: int = 25, businesses: int = 14, rows: int = 110
) -> list:
    """Generate ratings with duplicates and invalid rows, skewed to one user and one business."""
    rng = random.Random(seed)
    user_ids = ["", " u", "ü", *(f"u{n}" for n in range(users - 3))]
    business_ids = ["", "B", "b", "～", "😀", *(f"b{n}" for n in range(businesses - 5))]
    pairs = [(rng.choice(user_ids), rng.choice(business_ids)) for _ in range(rows)]
    pairs += [("u0", business) for business in business_ids[:-1]]
    pairs += [(user, "b0") for user in user_ids[:-4]]
    ratings = [
        (*pair, rng.choice([0.0, 1.0, 2.0, 3.0, 3.5, 4.0, 5.0, 10.0])) for pair in pairs
    ]
    ratings += [
        (None, "b1", 3.0),
        ("u1", None, 3.0),
        ("u1", "b1", None),
        ("u2", "b1", math.nan),
    ]
    ratings += [
        ("u3", "b2", math.inf),
        ("loner", "unloved", 0.0),
        ("hermit", "remote", 4.0),
    ]
    rng.shuffle(ratings)
    return ratings


def is_valid_rating(user, business, stars) -> bool:
    return None not in (user, business, stars) and math.isfinite(stars)


def latest_stars_by_pair(ratings) -> dict:
    return {row[:2]: row[2] for row in ratings if is_valid_rating(*row)}


def run_reports_concurrently(spark, reports: dict) -> dict[object, Future]:
    """Collect each ``(report, data_dir)`` to Arrow concurrently; serial runs leave most cores idle."""

    def run_report(report, data_dir) -> pa.Table:
        with scratch_scope(spark):
            return report(spark, str(data_dir)).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {key: pool.submit(run_report, *args) for key, args in reports.items()}


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect(config={"memory_limit": "8GB", "temp_directory": ""}) as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(conn.sql(sql))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row and column order."""
    result = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert sorted(result.column_names) == sorted(expected.column_names)
    expected = expected.select(result.column_names)
    assert list(map(_normalize_type, result.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert_rows(_to_tuples(result), _to_tuples(expected))


def assert_rows(actual, expected) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point numbers."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_tuples(table: pa.Table) -> list:
    return list(zip(*table.to_pydict().values()))


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _contains_float(value) -> bool:
    return (
        any(map(_contains_float, value))
        if isinstance(value, list)
        else isinstance(value, float)
    )


def _row_sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not _contains_float(value)]), repr(row)


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return got == wanted
