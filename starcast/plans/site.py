"""Input tables and derived datasets shared by the reports."""

from functools import cached_property

from pyspark.sql import DataFrame

from starcast.models import boosting
from starcast.models.boosted_model import BoostedModel
from starcast.operators.features import Features
from starcast.operators.item_cf import ItemCF
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import distinct_pairs, latest_stars
from starcast.schemas import FEATURES
from starcast.scratch import materialize
from starcast.sources.tables import Tables


class SiteDataset(Tables):
    """A directory of input tables and their derived datasets, scoped to a single report."""

    @cached_property
    def matrix(self) -> RatingMatrix:
        return RatingMatrix(self["ratings"])

    @cached_property
    def features(self) -> Features:
        return Features(self["user_profiles"], self["business_profiles"])

    def requested_pairs(self) -> DataFrame:
        return distinct_pairs(self["validation_pairs"])

    def labels(self) -> DataFrame:
        return latest_stars(self["validation_pairs"])

    def scored(self) -> DataFrame:
        """Return the labeled pairs with their collaborative filtering predictions."""
        return ItemCF(self.matrix).predict(self.labels())

    def training_rows(self) -> DataFrame:
        return self.features.training_rows(self["ratings"])

    @cached_property
    def examples(self) -> DataFrame:
        """Training features and labels, materialized so the joins run only once."""
        return materialize(
            self.training_rows().select(*FEATURES, "stars"), compact=True
        )

    def train(self) -> BoostedModel:
        trial = boosting.Trial(boosting.DEFAULT_SETTINGS)
        return boosting.train_models(self.examples, [trial])[0]
