"""The user-business rating matrix, built once and shared by operators that compare businesses."""

from copy import copy

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, log2

from starcast.functions.weights import MEANS
from starcast.operators.coding import encode_businesses, encode_users
from starcast.operators.joins import JoinSize, lookup_join, lookup_join_all
from starcast.operators.pair_tiles import PairTiles
from starcast.schemas import PAIR
from starcast.scratch import materialize
from starcast.session import run_concurrently


class RatingMatrix:
    """A sparse rating matrix, exposed as five DataFrames that are cheap to re-read.

    * ``by_id``: ``user_id``, ``business_id`` and ``stars`` of each cell.
    * ``users``: ``user_id``, ``user``, ``history`` (cell count) and both means.
    * ``businesses``: ``business_id``, ``business``, ``raters`` (cell count) and both means.
    * ``cells``: ``user``, ``business``, ``stars``, ``history``, ``raters`` and both business means.
    * ``ratings``: ``user``, ``business`` and ``stars`` of each rating, possibly with duplicates,
      plus ``seq`` if ``keep_seq`` is set. ``is_cell`` flags one row per user-business pair.

    ``user`` and ``business`` are integer codes that reduce shuffle size for pairs. Business codes
    preserve the sort order of the ids, so they can be used as tie-breakers.
    """

    def __init__(self, ratings: DataFrame, keep_seq: bool = False):
        self.spark = ratings.sparkSession
        seq_columns = ["seq"] if keep_seq else []
        user_encoded, self.users = encode_users(ratings, seq_columns)
        (encoded, self.businesses), self._lengths = run_concurrently(
            self.spark,
            lambda: encode_businesses(user_encoded.drop("user_id")),
            lambda: _history_length_histogram(
                self.users.selectExpr("history", "history AS cells")
            ),
        )
        self.by_id = user_encoded.filter("is_cell").select(*PAIR, "stars")
        self.ratings = encoded.select(
            *seq_columns, "user", "business", "stars", "is_cell"
        )
        self.cells = encoded.filter("is_cell").drop(
            "business_id", "is_cell", *seq_columns
        )

    @property
    def longest_history(self) -> int:
        return max((row.longest for row in self._lengths), default=0)

    @property
    def cell_count(self) -> int:
        return sum(row.cells for row in self._lengths)

    @property
    def user_count(self) -> int:
        return sum(row.users for row in self._lengths)

    def restricted_to(self, businesses: DataFrame) -> "RatingMatrix":
        """Return a view with ``cells`` filtered to the given distinct ``business`` codes.

        User and business statistics are unchanged, as are the weights between these businesses.
        """
        submatrix = copy(self)
        submatrix.cells = materialize(
            lookup_join(self.cells, businesses, "business", "left_semi")
        )
        users = submatrix.cells.groupBy("user", "history").agg(
            count("*").alias("cells")
        )
        submatrix._lengths = _history_length_histogram(users)
        return submatrix

    def self_join_size(self, max_history: int | None = None) -> JoinSize:
        """Estimate the size of self-joining user histories, optionally up to ``max_history`` cells."""
        max_length = max_history or self.longest_history
        pair_counts = (
            row.squares for row in self._lengths if row.longest <= max_length
        )
        return JoinSize(max_length, sum(pair_counts))

    def tiles(self, *columns: str, where: Column | str = "true") -> PairTiles:
        """Build pair tiles from the cells matching ``where``, with the given business ``columns``."""
        businesses = self.businesses.select("business", *columns)
        return PairTiles(
            self.cells.filter(where), businesses, self.self_join_size().rows
        )

    def with_business_ids(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the business codes in ``columns`` with business ids."""
        id_lookups = {
            column: self.businesses.selectExpr(
                f"business AS {column}", f"business_id AS _{column}"
            )
            for column in columns
        }
        return lookup_join_all(df, id_lookups).selectExpr(
            *(f"_{name} AS {name}" if name in columns else name for name in df.columns)
        )

    def with_pair_ids(self, df: DataFrame) -> DataFrame:
        """Add ``user_id`` and ``business_id`` to rows that have both codes."""
        # The id joined first is carried through the second shuffle. Join business ids first because
        # they repeat more often and compress better.
        id_lookups = {
            "business": self.businesses.select("business", "business_id"),
            "user": self.users.select("user", "user_id"),
        }
        return lookup_join_all(df, id_lookups)


def _history_length_histogram(users: DataFrame) -> list[Row]:
    """Return a histogram of users by ``history`` length, with one bucket per power of two."""
    histogram = users.groupBy(ceil(log2("history"))).agg(
        F.max("history").alias("longest"),
        count("*").alias("users"),
        F.sum("cells").alias("cells"),
        expr("sum(1D * cells * cells) AS squares"),
    )
    return histogram.collect()
