"""Strict parsing of raw input text. Spark's built-in casts and readers are far more permissive."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_extract,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
)

from starcast.functions.numeric import finite_or_null

# ASCII digits with optional sign, decimal point, exponent and surrounding spaces or tabs.
DECIMAL_NUMBER = (
    r"\A[ \t]*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)[ \t]*+\z"
)

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Variant types accepted for each column type, as named by ``schema_of_variant``.
JSON_TYPE_PATTERNS = {
    "string": "^STRING",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}


def decimal_number(text: Column) -> Column:
    """Parse ``text`` as a finite double, else null. Accepts '+4' and '.5E1', not '4f' or '1e999'."""
    return finite_or_null(regexp_extract(text, DECIMAL_NUMBER, 1).try_cast("double"))


def parse_json_object(line: Column, keys: Iterable[str]) -> Column:
    """Parse ``keys`` into a struct of variants; null unless the line is exactly one JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the line is
    wrapped in an array that ends with a sentinel holding the line's own digest, which the line
    cannot contain. The sentinel is the second element only if the line is one complete value.
    """
    digest = md5(line)
    fields = ", ".join(f"{key}: variant" for key in keys)
    elements = from_json(
        concat(lit("["), line, lit(',{"_digest":"'), digest, lit('"}]')),
        f"array<struct<{fields}, _digest: string>>",
        STANDARD_JSON,
    )
    # The lambda binds the parsed array, so that the line is parsed only once.
    validated = transform(
        array(elements),
        lambda parsed: when(get(parsed, 1)["_digest"] == digest, get(parsed, 0)),
    )
    return validated[0]


def cast_json_value(value: Column, data_type: str) -> Column:
    """Cast a :func:`parse_json_object` field; null on a type mismatch or a non-finite value."""
    typed = when(
        schema_of_variant(value).rlike(JSON_TYPE_PATTERNS[data_type]),
        try_variant_get(value, "$", data_type),
    )
    return finite_or_null(typed) if data_type == "double" else typed
