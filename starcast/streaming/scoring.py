"""Streaming jobs that score requests and monitor accuracy on the live rating feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starcast.functions.dates import utc_date
from starcast.functions.numeric import squared_error
from starcast.models.boosted_model import BoostedModel
from starcast.models.hybrid import Hybrid
from starcast.operators.cold_start import is_cold_start
from starcast.operators.features import Features
from starcast.operators.item_cf import BLENDING_SETTINGS, ItemCF
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import has_ids
from starcast.schemas import PAIR
from starcast.sources.keyed_table import AppendOnlyTable
from starcast.sources.outputs import VersionedOutput
from starcast.streaming.feed import distinct_events
from starcast.streaming.job import StreamingJob

REQUEST_SCHEMA = "seq bigint, user_id string, business_id string"


class StreamScorer(StreamingJob):
    """Appends one prediction for each request with non-null user and business ids."""

    keys = ["seq"]
    table_class = AppendOnlyTable
    predictor: ItemCF | Hybrid

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(has_ids()).select("seq", *PAIR)

    def updated_rows(self, batch_df: DataFrame) -> DataFrame:
        return self.predictor.predict_rows(batch_df)


class ItemCFStreamScorer(StreamScorer):
    """Scores requests using collaborative filtering over static training ratings."""

    def __init__(self, spark: SparkSession, path: str, predictor: ItemCF):
        super().__init__(spark, path)
        self.predictor = predictor

    def initial_rows(self) -> DataFrame:
        return self.no_rows(f"{REQUEST_SCHEMA}, prediction double, source string")


class HybridStreamScorer(StreamScorer):
    """Scores requests using the hybrid predictor.

    The first run saves a snapshot of the model at ``model_path``. Restarts use that snapshot,
    even if a newer model has since been published.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        matrix: RatingMatrix,
        features: Features,
        model_path: str,
    ):
        super().__init__(spark, path)
        snapshot_path = f"{path}/model"
        if VersionedOutput(spark, snapshot_path).exists():
            model = BoostedModel.load(spark, snapshot_path)
        else:
            model = BoostedModel.load(spark, model_path)
            model.save(spark, snapshot_path)
        self.predictor = Hybrid(ItemCF(matrix, BLENDING_SETTINGS), features, model)

    def initial_rows(self) -> DataFrame:
        return self.no_rows(
            f"{REQUEST_SCHEMA}, cf_score double, model_score double, prediction double"
        )


class DailyAccuracy(StreamingJob):
    """Tracks prediction RMSE on incoming ratings, grouped by UTC rating date."""

    keys = ["rated_on"]

    def __init__(self, spark: SparkSession, path: str, predictor: ItemCF | Hybrid):
        super().__init__(spark, path)
        self.predictor = predictor

    def initial_rows(self) -> DataFrame:
        return self.no_rows(
            "rated_on date, events bigint, cold_events bigint, error double"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return distinct_events(stream_df.filter("rated_at IS NOT NULL")).select(
            "event_id", *PAIR, "stars", utc_date("rated_at").alias("rated_on")
        )

    def updated_rows(self, batch_df: DataFrame) -> DataFrame:
        incoming_df = self.predictor.predict_rows(batch_df).select(
            "rated_on", lit(1), is_cold_start().cast("int"), squared_error()
        )
        existing_df = self.table.read().join(
            batch_df.select("rated_on").distinct(), "rated_on", "semi"
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("events", "cold_events", "error")
        )
        return existing_df.union(incoming_df).groupBy("rated_on").agg(*sum_exprs)

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            "rated_on", "events", "cold_events", "sqrt(error / events) AS rmse"
        )
