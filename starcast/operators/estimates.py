"""Low-cost approximate statistics for job sizing and input monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    xxhash64,
)

from starcast.operators.evaluation import aggregate_report_rows
from starcast.operators.joins import lookup_join
from starcast.operators.ratings import rating_cells
from starcast.schemas import FEATURES, PAIR
from starcast.scratch import materialize

# Sketches of 2**12 registers have a standard error of 1.6% and take at most 4 kB.
SKETCH_BITS = 12
# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def neighbor_counts(ratings: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Count each business's ``raters`` and estimate the distinct businesses they rated (``reach``).

    Merging one HyperLogLog sketch per rater is linear in the number of cells, whereas an exact
    count would be linear in the number of co-ratings.
    """
    cells = materialize(rating_cells(ratings).select(*PAIR, "rating_rows"))
    # Hash the ids first because sketches skip empty strings, which are valid ids.
    sketch = hll_sketch_agg(xxhash64("business_id"), sketch_bits).alias("sketch")
    user_sketches = materialize(cells.groupBy("user_id").agg(sketch))
    return (
        lookup_join(cells, user_sketches, "user_id")
        .groupBy("business_id")
        .agg(
            F.sum("rating_rows").alias("rating_rows"),
            count("*").alias("raters"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("reach"),
        )
    )


def feature_percentiles(
    df: DataFrame, features: Sequence[str] = FEATURES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the 1st to 99th percentiles of each feature in a single pass."""
    fractions = lit([pct / 100 for pct in range(1, 100)])
    row_specs = (
        {
            "feature": name,
            "values": percentile_approx(col(name).cast("double"), fractions, accuracy),
            "training_rows": count("*"),
        }
        for name in features
    )
    return (
        aggregate_report_rows(df, row_specs)
        .select("*", posexplode("values").alias("place", "feature_value"))
        .selectExpr("feature", "place + 1 AS pct", "feature_value", "training_rows")
    )
