import json
import math
from datetime import date, datetime, timezone

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starcast.functions.dates import utc_date
from starcast.functions.numeric import clamp, quantize
from starcast.functions.parsing import decimal_number
from starcast.operators import evaluation
from starcast.schemas import BUSINESS, JSON_LINES
from tests.support import assert_rows, make_df, session_settings


def apply(spark, function, values, data_type: str) -> list:
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def test_clamp_bounds_scores_and_returns_null_for_nan_or_null(spark):
    scores = [-math.inf, 0.5, 3.25, 7.0, math.inf, math.nan, None]
    assert apply(spark, clamp, scores, "double") == [1, 1, 3.25, 5, 5, None, None]


def test_quantize_rounds_half_away_from_zero(spark):
    result = apply(
        spark, lambda value: quantize(value, 2), [0.125, -0.125, -0.001], "double"
    )
    assert list(map(str, result)) == ["0.13", "-0.13", "0.0"]


def test_decimal_number_parses_only_finite_decimals(spark):
    valid = {"+4": 4, "3.": 3, ".5E1": 5, " \t2.5 ": 2.5, "-1e-1": -0.1, "007": 7}
    invalid = [
        "",
        ".",
        "e1",
        "1e",
        "4f",
        "4d",
        "0x1",
        "nan",
        "Infinity",
        "1e999",
        "٤",
        "4\n",
        "4 4",
    ]
    assert apply(spark, decimal_number, valid, "string") == list(valid.values())
    assert apply(spark, decimal_number, [*invalid, None], "string") == [None] * (
        len(invalid) + 1
    )


def test_utc_date_ignores_the_session_time_zone(spark):
    end_of_day = datetime(2025, 3, 1, 23, 59, 59, tzinfo=timezone.utc)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=timezone.utc)
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        dates = apply(spark, utc_date, [end_of_day, before_epoch], "timestamp")
    assert dates == [date(2025, 3, 1), date(1969, 12, 31)]


PROFILE_STRATEGY = st.tuples(
    st.text(),
    st.floats(allow_nan=False, allow_infinity=False),
    st.integers(-(2**63), 2**63 - 1),
)


def test_best_trial_breaks_ties_by_smallest_parameter(spark):
    trials = make_df(
        spark, [(1, None), (2, 0.9), (3, 0.9), (4, 1.0)], "depth int, rmse double"
    )
    assert_rows(
        evaluation.flag_best_trial(trials, "depth").filter("is_best"), [(2, 0.9, True)]
    )
    assert_rows(
        evaluation.flag_best_trial(trials.filter("depth = 1"), "depth"),
        [(1, None, False)],
    )


def test_reports_return_zero_count_rows_for_empty_input(spark):
    schema = "user_id string, business_id string, stars double, prediction double, source string"
    empty_df = make_df(spark, [], schema)
    assert_rows(evaluation.rmse_by_source(empty_df), [("all", 0, None)])
    assert_rows(
        evaluation.error_bands(empty_df), [(band, 0, None) for band in range(5)]
    )
    assert_rows(evaluation.rmse_interval(empty_df), [(0, None, None, None)])
