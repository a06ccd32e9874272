import numpy as np
import pytest
from starcast.models.offsets import OffsetModel
from starcast.operators.matrix import RatingMatrix
from tests.support import assert_rows, make_df, rating_rows

# Two user groups with opposite preferences, an interaction that additive offsets cannot capture.
_rng = np.random.default_rng(6)
ALL_RATINGS = [
    (f"u{u}", f"b{b}", 4.5 if u % 2 == b % 2 else 1.5)
    for u in range(30)
    for b in range(24)
]
TRAIN_MASK = _rng.random(len(ALL_RATINGS)) < 0.6
TRAIN_RATINGS = [
    row for row, is_train in zip(ALL_RATINGS, TRAIN_MASK) if is_train or row[0] == "u0"
]
TRAIN_RATINGS += [(None, "b0", 1.0), ("u1", "b0", float("nan")), ("", "b1", 3.0)]
HELD_OUT = [row for row in ALL_RATINGS if row not in TRAIN_RATINGS]


def test_offset_model_applies_damping_and_fits_businesses_first(spark, as_if_large):
    ratings_df = rating_rows(
        spark, [("u", "good", 1.0), ("u", "good", 5.0), ("v", "bad", 1.0)]
    )
    model = OffsetModel.fit(RatingMatrix(ratings_df), sweeps=2, damping=1.0)
    pairs_df = make_df(
        spark, [("u", "new"), ("new", "good")], "user_id string, business_id string"
    )
    assert_rows(model.predict(pairs_df), [("u", "new", 3.625), ("new", "good", 3.75)])
