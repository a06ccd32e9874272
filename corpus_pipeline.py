"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the Parquet tables.
Every stage except the last returns documents with the same columns as its input.

When run as a script, it publishes the sequences with their token ids.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starcast.llm import decontamination, language, lines, near_duplicates
from starcast.llm.queries import packing_manifest, table, training_sequences
from starcast.scratch import materialize, scratch_scope
from starcast.session import build_session
from starcast.sources.outputs import VersionedOutput


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the document labels and drop texts that match no language."""
    return language.train(docs).accepted(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate frequent lines across documents and recompute ``n_chars``, keeping all rows."""
    return lines.drop_duplicate_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, materializing the output of each."""
    return _apply_stages(STAGES, spark, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean documents and pack them into sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="where the sequences are published")
    parser.add_argument("--tokenizer-dir", help="default: the variable TOKENIZER_DIR")
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        sequences = training_sequences(
            _apply_stages(STAGES[:-1], spark, args.tables), args.tokenizer_dir
        )
        print(VersionedOutput(spark, args.output).publish(sequences.write.parquet))


def _apply_stages(
    stages: Sequence[tuple], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main()
