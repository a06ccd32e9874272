"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2, size, split

from starcast.llm import (
    decontamination,
    language,
    lines,
    near_duplicates,
    packing,
    pii,
    search,
    sharding,
    tokens,
)
from starcast.llm.rows import doc_text

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
SHARDS = 24
VECTOR_SCALE = 64
QUERY_STRIDE = 20
MATCHES = 20

# Spark config holding the secret for PII surrogates. The default is public and for testing only.
PII_KEY_SETTING = "spark.starcast.pii.secret"
TRIAL_PII_KEY = "starcast"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize the documents and pack them into sequences of token IDs."""
    return packing.build_sequences(
        packing.pack_pieces(_tokenize_documents(docs, tokenizer_dir), SEQUENCE_TOKENS)
    )


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token IDs."""
    pieces = (
        _tokenize_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of every document piece when packed into 4,096-token sequences."""
    return packing_manifest(table(spark, folder, "documents"))


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in 24 shards of equal row count, stratified by source."""
    return sharding.assign_shards(table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        (octet_length(doc_text()).cast("long") + 8).alias("size"),
        crc32(doc_text().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 3
    docs = table(spark, folder, "documents").withColumn("held_out", fold.eqNullSafe(1))
    model = language.train(docs.filter("NOT held_out"))
    return model.predict(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of the remaining text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    docs_with_counts = docs.withColumn(
        "n_lines", size(split(doc_text(), "\n")).cast("long")
    )
    return lines.apply_bitmaps(
        docs_with_counts, lines.build_keep_bitmaps(docs), count_as="n_dropped"
    ).select(
        "doc_id", "n_lines", "n_dropped", sha2(doc_text(), 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return near_duplicates.find_duplicate_clusters(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    docs, benchmark = (
        table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII and secrets replaced by surrogates."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return pii.replace_pii(docs, spark.conf.get(PII_KEY_SETTING, TRIAL_PII_KEY))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbors of every 20th embedding by quantized inner product."""
    vectors = search.quantize_embeddings(
        table(spark, folder, "embeddings"), VECTOR_SCALE
    )
    return search.find_top_matches(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, MATCHES
    )


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokens.tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
