"""Helpers for passing input rows through an operator without column name collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
DOC_KEY_DDL = f"doc_key {_KEY_TYPE}"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def doc_text() -> Column:
    """Return ``text`` as valid UTF-8, with nulls replaced by the empty string."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def doc_key() -> Column:
    """Return a join key that distinguishes documents even if their ids are duplicated or null."""
    return struct(doc_id(), xxhash64("text")).cast(_KEY_TYPE).alias("doc_key")


def wrap_rows(rows: DataFrame, *working_columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct so its fields cannot collide with the working columns."""
    return rows.select(*working_columns, struct("*").alias("row"))


def unwrap_rows(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the result columns, replacing any with the same name."""
    row = col("row")
    for name, value in result_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return transform(array(value), body)[0]
