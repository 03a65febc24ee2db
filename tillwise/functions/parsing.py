"""Strict parsing of strings into the sales schema's column types.

Spark's casts are lenient: they trim whitespace and accept ``2024-1`` as a date and ``NaN`` as an amount. These
parsers validate the exact format before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_and, coalesce, isnotnull, lit, lpad, when

from tillwise.functions.times import is_time_of_day, parse_time_of_day
from tillwise.schema import SALE_TYPES

# Limit the number of integer digits so that amounts cannot overflow a double.
_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?([0-9]{1,308}(\.[0-9]*)?|\.[0-9]+)\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}

# Candidate types for schema inference, narrowest first. The fallback is VARCHAR.
INFERRED_TYPES = ("BIGINT", "DOUBLE", "DATE", "TIME")
_ANY_DECIMAL = r"\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)\z"


def is_free_text(column: str) -> bool:
    """Check whether the sales column accepts any string."""
    return SALE_TYPES[column] == "string" and column != "sale_time"


def parse_value(text: Column, column: str) -> Column:
    """Parse ``text`` as the sales column's type; null if it is invalid."""
    if is_free_text(column):
        return text
    if column == "sale_time":
        return parse_time_of_day(text)
    return _try_parse(text, SALE_TYPES[column])


def _try_parse(text: Column, data_type: str) -> Column:
    return when(text.rlike(_PATTERNS[data_type]), text.try_cast(data_type))


def convert_value(valid_text: Column, column: str) -> Column:
    """Convert already validated text to the sales column's type. Faster than :func:`parse_value`."""
    return (
        lpad(valid_text, 8, "0")
        if column == "sale_time"
        else valid_text.cast(SALE_TYPES[column])
    )


def infer_type(text: Column) -> Column:
    """Aggregate ``text`` to the first of ``INFERRED_TYPES`` that matches all non-null values, or else VARCHAR."""
    type_bits = {name: 1 << index for index, name in enumerate(INFERRED_TYPES)}
    type_mask = (
        when(
            isnotnull(_try_parse(text, "bigint")),
            type_bits["BIGINT"] + type_bits["DOUBLE"],
        )
        .when(text.rlike(_ANY_DECIMAL), type_bits["DOUBLE"])
        .when(isnotnull(_try_parse(text, "date")), type_bits["DATE"])
        .when(is_time_of_day(text), type_bits["TIME"])
        .when(text.isNotNull(), 0)
    )
    common_types = (
        when(bit_and(type_mask).bitwiseAND(bit) > 0, name)
        for name, bit in type_bits.items()
    )
    return coalesce(*common_types, lit("VARCHAR"))


def cast_to_inferred_type(valid_text: Column, data_type: str) -> Column:
    """Cast text to its inferred type. Times remain strings, formatted as HH:mm:ss."""
    if data_type == "TIME":
        return lpad(valid_text, 8, "0")
    return valid_text if data_type == "VARCHAR" else valid_text.cast(data_type)
