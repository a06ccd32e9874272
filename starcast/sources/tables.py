"""Readers for the site's Parquet tables, each stored as ``<name>.parquet`` in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starcast import schemas

SCHEMAS = {
    "ratings": schemas.RATINGS,
    "validation_pairs": schemas.RATINGS,
    "user_profiles": f"seq bigint, {schemas.USER.schema}",
    "business_profiles": f"seq bigint, {schemas.BUSINESS.schema}",
    "rating_feed": schemas.FEED,
    "rating_lines": schemas.FILE_LINES,
    "pair_lines": schemas.FILE_LINES,
    "user_lines": schemas.JSON_LINES,
    "business_lines": schemas.JSON_LINES,
    "proposed_itemsets": schemas.ITEMSETS,
}

# Approximate micro-batch size in bytes when processing a backlog.
BATCH_BYTES = 64 * 2**30


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the Parquet files arriving under ``path`` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


@dataclass(frozen=True)
class Tables:
    """``tables["ratings"]`` reads a table with its declared schema."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        # The braces make the path a glob; otherwise the streaming source rejects a single file.
        return stream_parquet(
            self.spark, f"{self.folder}/{{{name}.parquet}}", SCHEMAS[name]
        )
