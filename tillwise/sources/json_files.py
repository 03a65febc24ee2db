"""Read and validate JSON input files as rows of ``file_name`` and ``body``, where each body is an array of sales.

Elements are parsed as variants to preserve the JSON type of every value. A fixed-schema reader would
coerce ``12`` to a string and drop an entire array because of one invalid element.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    schema_of_variant,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from tillwise.functions.parsing import parse_value
from tillwise.schema import SALE_COLUMNS, SALE_TYPES
from tillwise.session import session_options
from tillwise.sources import files
from tillwise.sources.workspace import materialize, repartition_if_small

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A single 1,000-digit number makes the parser reject the entire body. Truncating to 400 digits is safe:
# an integer part that long overflows either way, and further fractional digits exceed double precision.
_LONG_DIGITS_PATTERN = "(?<![0-9])([0-9]{400})[0-9]++"
_STRING_PATTERN = r'("(?:[^"\\]++|\\.)*+")'


def read_json_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per JSON file from ``path``, which may be a file, a directory or a glob pattern."""
    files.require_path(spark, path, "JSON input")
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS file_name", "value AS body"
    )


def _parse_json_array(body: Column) -> Column:
    """Parse ``body`` into its elements, or return null if it is not exactly one well-formed JSON array.

    The parser ignores trailing content after the first value. To detect it, the body is wrapped in an outer array
    with its own hash appended as a sentinel, which is the second element only if there is no trailing content.
    """
    sentinel = xxhash64(body)
    truncated = when(
        body.rlike(_LONG_DIGITS_PATTERN),
        regexp_replace(body, f"{_STRING_PATTERN}|{_LONG_DIGITS_PATTERN}", "$1$2"),
    )
    wrapped = concat(
        lit("["),
        truncated.otherwise(body),
        lit(",["),
        sentinel.cast("string"),
        lit("]]"),
    )

    def unwrap(outer_array: Column) -> Column:
        return when(
            get(get(outer_array, 1), 0).try_cast("bigint") == sentinel,
            get(outer_array, 0),
        )

    # Binding the outer array in a higher-order function stops Spark from reparsing the body for each reference.
    return transform(
        array(from_json(wrapped, "array<array<variant>>", _STRICT_JSON_OPTIONS)), unwrap
    )[0]


def _parse_sale_field(col_name: str) -> Column:
    """Parse a sale field, returning null for a wrong JSON type, a non-finite number or an invalid date or time."""
    value = col(f"{col_name}_json")
    json_type = col(f"{col_name}_kind")
    if SALE_TYPES[col_name] == "bigint":
        return when(json_type == "BIGINT", value.try_cast("bigint"))
    if SALE_TYPES[col_name] == "double":
        number = when(
            json_type.isin("BIGINT", "DOUBLE") | json_type.startswith("DECIMAL"),
            value.try_cast("double"),
        )
        return when(F.abs(number) < math.inf, number)
    return when(json_type == "STRING", parse_value(value.try_cast("string"), col_name))


def check_json_records(bodies_df: DataFrame) -> DataFrame:
    """Validate each array element, returning its ``record_no``, sale columns and rejection ``reason``, if any.

    A file that is not a JSON array yields one row with reason ``unreadable_file``. Invalid elements are flagged as
    ``not_an_object``, or as ``bad_value`` with the field in ``column_name``. Invalid rows keep their JSON in
    ``content``. Missing keys become null, unknown keys are ignored, and duplicate keys resolve to the last value.
    """
    with session_options(
        bodies_df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(
            _validate_elements(
                repartition_if_small(
                    _explode_json_bodies(bodies_df), "file_name", "index"
                )
            )
        )


def _explode_json_bodies(bodies_df: DataFrame) -> DataFrame:
    """Explode each body into one row per ``element``. A malformed body yields one row with ``unreadable_body`` set."""
    return (
        bodies_df.withColumn("elements", _parse_json_array(col("body")))
        .withColumn("is_readable", isnotnull("elements"))
        .withColumn("unreadable_body", when(~col("is_readable"), col("body")))
        .select(
            "file_name",
            "is_readable",
            "unreadable_body",
            posexplode_outer("elements").alias("index", "element"),
        )
        .filter(isnotnull("index") | ~col("is_readable"))
    )


def _validate_elements(elements_df: DataFrame) -> DataFrame:
    element = col("element")
    variant_cols = {
        f"{name}_json": try_variant_get(element, f"$.{name}", "variant")
        for name in SALE_COLUMNS
    }
    invalid_col_names = [
        when((col(f"{name}_kind") != "VOID") & isnull(name), name)
        for name in SALE_COLUMNS
    ]
    is_object = isnotnull(coalesce(*variant_cols)) | schema_of_variant(
        element
    ).startswith("OBJECT")
    reason = (
        when(isnull("index"), "unreadable_file")
        .when(~is_object.eqNullSafe(True), "not_an_object")
        .when(isnotnull("column_name"), "bad_value")
    )
    content = when(isnotnull("reason"), coalesce(to_json(element), "unreadable_body"))
    return (
        elements_df.withColumns(variant_cols)
        .withColumns(
            {f"{name}_kind": schema_of_variant(f"{name}_json") for name in SALE_COLUMNS}
        )
        .withColumns({name: _parse_sale_field(name) for name in SALE_COLUMNS})
        .withColumn("column_name", coalesce(*invalid_col_names))
        .withColumn("reason", reason)
        .select(
            "file_name",
            (col("index").cast("long") + 1).alias("record_no"),
            *SALE_COLUMNS,
            "reason",
            "column_name",
            content.alias("content"),
        )
    )
