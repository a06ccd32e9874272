"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row doc_key key count keep kept rank position run size salt stratum shard slot score guess "
    "mentions host rule length_ bloom_word bloom_bits a.b"
).split()


def make_documents(spark, rows, partitions: int = 3) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string").repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def replace_random_words(
    rng: random.Random, original: list[str], count: int
) -> list[str]:
    indices = set(rng.sample(range(len(original)), count))
    return [
        words(rng, 1)[0] if i in indices else word for i, word in enumerate(original)
    ]
