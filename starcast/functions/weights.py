"""Formulas for computing the similarity weight of two businesses from their ratings."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from starcast.functions.numeric import quantize

# A business's mean over distinct values or over all ratings: 5, 5 and 2 give 3.5 and 4.0.
DISTINCT_MEAN = "distinct_mean"
CELL_MEAN = "cell_mean"
MEANS = (DISTINCT_MEAN, CELL_MEAN)

# Ties are common, so round weights to keep floating-point error from affecting their order.
WEIGHT_DECIMALS = 9


def centred_sums(mean: str) -> list[Column]:
    """Return aggregates over the co-raters of two businesses, centred on the given mean."""
    x = f"(stars_a - {mean}_a)"
    y = f"(stars_b - {mean}_b)"
    return [
        expr(f"sum({x} * {y}) AS {mean}_xy"),
        expr(f"sum({x} * {x}) AS {mean}_xx"),
        expr(f"sum({y} * {y}) AS {mean}_yy"),
        expr(f"max({mean}_a) AS {mean}_a"),
        expr(f"max({mean}_b) AS {mean}_b"),
    ]


def pearson(xy: Column, xx: Column, yy: Column) -> Column:
    """Return the Pearson correlation from centred sums, or 1 if either sum of squares is zero."""
    norm = sqrt(xx * yy)
    return when(norm == 0, 1.0).otherwise(
        quantize(try_divide(xy, norm), WEIGHT_DECIMALS)
    )


def mean_ratio(mean_a: Column, mean_b: Column) -> Column:
    """Return the smaller ratio of two means, the fallback weight for a pair with no co-raters."""
    ratio = least(try_divide(mean_a, mean_b), try_divide(mean_b, mean_a))
    return coalesce(quantize(ratio, WEIGHT_DECIMALS), lit(0.0))


@dataclass(frozen=True)
class DefaultVotes:
    """Default voting: pad a pair to ``raters`` co-raters with synthetic ratings of ``stars``.

    This damps weights that are based on few co-raters (Breese, Heckerman and Kadie, 1998).
    """

    stars: float = 3.7
    raters: int = 50


@dataclass(frozen=True)
class Similarity:
    """Pearson similarity centred on each business's overall mean, not the co-raters' mean."""

    mean: str = DISTINCT_MEAN
    default_votes: DefaultVotes | None = None

    def __post_init__(self):
        if self.mean not in MEANS:
            raise ValueError(f"mean must be one of {MEANS}, not {self.mean!r}")

    def sums(self) -> tuple[Column, Column, Column]:
        """Return the xy, xx and yy columns produced by :func:`centred_sums`."""
        return col(f"{self.mean}_xy"), col(f"{self.mean}_xx"), col(f"{self.mean}_yy")

    def weight(self) -> Column:
        """Compute the similarity weight from a row of co-rating sums."""
        xy, xx, yy = self.sums()
        if votes := self.default_votes:
            missing = greatest(votes.raters - col("co_raters"), lit(0))
            x = votes.stars - col(f"{self.mean}_a")
            y = votes.stars - col(f"{self.mean}_b")
            xy = xy + missing * x * y
            xx = xx + missing * x * x
            yy = yy + missing * y * y
        return pearson(xy, xx, yy)
