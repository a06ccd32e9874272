"""The six profile features used to train the boosted model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, isnotnull, isnull, when

from starcast.functions.numeric import finite_or_null
from starcast.operators.joins import lookup_join_all
from starcast.operators.ranking import latest_per_key
from starcast.operators.ratings import has_ids, filter_valid_ratings
from starcast.schemas import BUSINESS, FEATURES, PAIR, USER, ProfileKind
from starcast.scratch import materialize, materialize_all


def latest_profiles(profiles: DataFrame, kind: ProfileKind) -> DataFrame:
    """Return the profile row with the highest ``seq`` for each id, even if that row has nulls."""
    valid_profiles = profiles.filter(isnotnull(kind.key)).select(*kind.columns, "seq")
    return latest_per_key(valid_profiles, kind.key)


class Features:
    """Lookup tables of the latest user and business features, for joining to pairs."""

    def __init__(self, user_profiles: DataFrame, business_profiles: DataFrame):
        users, businesses = materialize_all(
            _feature_table(user_profiles, USER),
            _feature_table(business_profiles, BUSINESS),
        )
        self._tables = {USER.key: users, BUSINESS.key: businesses}

    def attach(self, pairs: DataFrame) -> DataFrame:
        """Add the features and ``has_features`` to each row that has both ids.

        A feature is null if the profile is missing or its value is null or not finite.
        """
        is_complete = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
        return lookup_join_all(pairs.filter(has_ids()), self._tables).selectExpr(
            *pairs.columns, *FEATURES, f"{is_complete} AS has_features"
        )

    def training_rows(self, ratings: DataFrame) -> DataFrame:
        """Return the valid ratings with all features, including duplicate and superseded ones."""
        return complete_rows(self.attach(filter_valid_ratings(ratings)))


def materialize_training_rows(features_df: DataFrame) -> DataFrame:
    """Materialize ratings with features. Training needs no ids, so only incomplete rows keep them."""
    masked_ids = {
        name: when(~col("has_features"), col(name)) for name in ("seq", *PAIR)
    }
    return materialize(features_df.withColumns(masked_ids), compact=True)


def complete_rows(features_df: DataFrame) -> DataFrame:
    return features_df.filter("has_features").select("seq", *PAIR, *FEATURES, "stars")


def incomplete_rows(features_df: DataFrame) -> DataFrame:
    """Return the ids and missing feature names of rows unusable for training or scoring."""
    missing_features = array_compact(
        array(*(when(isnull(name), name) for name in FEATURES))
    )
    return features_df.filter("NOT has_features").select(
        "seq", *PAIR, missing_features.alias("missing_features")
    )


def _feature_table(profiles: DataFrame, kind: ProfileKind) -> DataFrame:
    return latest_profiles(profiles, kind).select(
        kind.key,
        *(finite_or_null(field).alias(name) for field, name in kind.features.items()),
    )
