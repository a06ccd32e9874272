"""Item-based collaborative filtering: predict stars from a user's ratings of similar businesses."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from starcast.functions.numeric import clamp
from starcast.functions.weights import CELL_MEAN, MEANS, Similarity
from starcast.operators.cold_start import (
    BOTH_NEW_SCORE,
    cold_start_source,
    prepare_requests,
)
from starcast.operators.joins import lookup_join
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighbors import NeighborSearch
from starcast.operators.ratings import distinct_pairs, has_ids
from starcast.schemas import PAIR
from starcast.scratch import materialize

IS_WARM = "route = 'warm'"
ENCODED_PAIR = ["user", "business"]


@dataclass(frozen=True)
class FilteringSettings:
    """Neighbour count, similarity measure and fallback scores for collaborative filtering.

    ``neutral`` applies to a warm pair with no positively weighted neighbour, and ``both_new``
    applies when both the user and the business are new.
    """

    neighbors: int = 50
    similarity: Similarity = Similarity()
    neutral: float = 3.0
    both_new: float = BOTH_NEW_SCORE

    def __post_init__(self):
        if self.neighbors < 1:
            raise ValueError("neighbors must be at least 1")


STANDALONE_SETTINGS = FilteringSettings()
BLENDING_SETTINGS = FilteringSettings(
    neighbors=25, similarity=Similarity(CELL_MEAN), both_new=3.0
)


@dataclass(frozen=True)
class ItemCF:
    """A predictor over fixed training ratings. Computes only the weights the requested pairs need."""

    matrix: RatingMatrix
    settings: FilteringSettings = STANDALONE_SETTINGS

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` and its ``source`` to every row of ``pairs`` that has both ids.

        The source is 'cf', 'neutral', or for cold starts 'user_mean', 'item_mean' or 'constant'.
        Rows are scored independently; use :meth:`predict_rows` if there may be duplicate pairs.
        """
        requests = prepare_requests(self.matrix, pairs, self.settings.both_new)
        scores = materialize(self._scores(requests), compact=True)
        predictions = self._answer(requests.join(scores, "request", "left"))
        return predictions.select(*pairs.columns, "prediction", "source")

    def predict_rows(self, df: DataFrame) -> DataFrame:
        """Like :meth:`predict`, but score each distinct pair only once."""
        # Deduplicate on the integer codes to avoid shuffling the ids three more times.
        passthrough_cols = [
            name if name in PAIR else f"_{i}" for i, name in enumerate(df.columns)
        ]
        requests = prepare_requests(
            self.matrix, df.toDF(*passthrough_cols), self.settings.both_new
        )
        agg_exprs = (
            F.min(name).alias(name) for name in ("request", "route", "history", *MEANS)
        )
        deduped = materialize(
            requests.filter(IS_WARM).groupBy(*ENCODED_PAIR).agg(*agg_exprs),
            compact=True,
        )
        scores = deduped.join(self._scores(deduped), "request").select(
            *ENCODED_PAIR, "score"
        )
        predictions = self._answer(
            lookup_join(requests, materialize(scores, compact=True), ENCODED_PAIR)
        )
        output_cols = "prediction", "source"
        return predictions.select(*passthrough_cols, *output_cols).toDF(
            *df.columns, *output_cols
        )

    def explain(self, pairs: DataFrame) -> DataFrame:
        """Return the ranked neighbours of each distinct warm pair, including zero-weight ones."""
        requests = prepare_requests(self.matrix, distinct_pairs(pairs))
        decoded_neighbors = self.matrix.with_business_ids(
            materialize(self.neighbors(requests)), "neighbor"
        )
        return decoded_neighbors.join(
            requests.select("request", *PAIR), "request"
        ).selectExpr(
            *PAIR, "neighbor_rank", "neighbor AS neighbor_id", "weight", "stars"
        )

    def weights(self, pairs: DataFrame) -> DataFrame:
        """Return the weight and weighting rule of each business pair needed to score ``pairs``."""
        requests = prepare_requests(self.matrix, distinct_pairs(pairs)).filter(IS_WARM)
        return NeighborSearch(self.matrix, self.settings.similarity).needed_weights(
            requests
        )

    def neighbors(self, requests: DataFrame, only_positive: bool = False) -> DataFrame:
        """Return the nearest neighbours for the warm rows of the prepared ``requests``."""
        search = NeighborSearch(self.matrix, self.settings.similarity)
        return search.nearest(
            requests.filter(IS_WARM), self.settings.neighbors, only_positive
        )

    def prediction(self, score_col: str) -> Column:
        """Build a request's prediction expression from the name of its score column."""
        return coalesce("fallback", clamp(score_col), lit(self.settings.neutral))

    def _scores(self, requests: DataFrame) -> DataFrame:
        """Compute the unclamped ``score`` of warm requests with a positively weighted neighbour."""
        search = NeighborSearch(self.matrix, self.settings.similarity)
        return search.scores(requests.filter(IS_WARM), self.settings.neighbors)

    def _answer(self, requests: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``source`` to requests with a nullable ``score`` column."""
        source = coalesce(
            cold_start_source(), expr("if(score IS NULL, 'neutral', 'cf')")
        )
        return requests.withColumns(
            {"prediction": self.prediction("score"), "source": source}
        )
