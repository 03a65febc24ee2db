"""Parsing and validation of incoming sales CSV files.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. Input files vary in
column order and need strict validation, so they are read as *lines*: a DataFrame of ``file_name``,
``line_no`` and ``line_text``, where line 1 is the header and every other non-empty line is one record.
Each line is joined to its file's header and validated independently, so a large file is split across many tasks.
"""

from collections.abc import Callable, Collection, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    rint,
    size,
    sort_array,
    split,
    struct,
    transform,
    transform_values,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillwise.functions.parsing import (
    cast_to_inferred_type,
    convert_value,
    infer_type,
    is_free_text,
    parse_value,
)
from tillwise.operators.joins import Lookup, fits_broadcast, lookup_join
from tillwise.schema import SALE_COLUMNS
from tillwise.sources import files
from tillwise.sources.workspace import materialize, repartition_if_small

_REJECTION_REASONS = ("bad_header", "malformed", "bad_value")
_INFERRED_TYPES = {
    "int": LongType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
}

# A field is either quoted, with embedded quotes doubled, or contains no quotes. Both patterns expect a comma
# after every field. Possessive quantifiers prevent backtracking, so lines can be of any length.
_WELL_FORMED_LINE_PATTERN = r'\A(?:(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+),)*+\z'
_NEXT_FIELD_PATTERN = r'\G"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^",]*+)"?+,'

# Columns to select from Spark's text source (batch or streaming) as input to :func:`number_lines`.
TEXT_SOURCE_COLUMNS = (
    "_metadata.file_path AS file_name",
    "_metadata.file_block_start AS block",
    "value AS line_text",
)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at ``path`` (a file, directory or glob pattern) as numbered lines."""
    files.require_path(spark, path, "CSV input")
    return number_lines(
        spark.read.text(path).selectExpr(*TEXT_SOURCE_COLUMNS),
        files.list_empty_files(spark, path),
    )


def number_lines(text_df: DataFrame, empty_files: Sequence[str] = ()) -> DataFrame:
    """Assign line numbers to text files read in blocks, without sorting a file or moving it to one partition.

    Lines within a block are read in order, so a line's number is its position in the block plus the line count
    of the file's preceding blocks. Each file in ``empty_files`` gets an empty header so that it is validated too.
    """
    lines_df = materialize(text_df.withColumn("place", monotonically_increasing_id()))
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("lines")
    block_offsets_df = materialize(
        lines_df.groupBy("file_name", "block")
        .agg(count("*").alias("lines"), F.min("place").alias("first_place"))
        .select(
            "file_name",
            "block",
            (preceding_line_count + 1 - col("first_place")).alias("shift"),
        )
    )
    joined_df = lookup_join(lines_df, block_offsets_df, "file_name", "block")
    numbered_df = joined_df.selectExpr(
        "file_name", "place + shift AS line_no", "line_text"
    )
    if not empty_files:
        return numbered_df
    empty_files_df = text_df.sparkSession.createDataFrame(
        pa.table({"file_name": empty_files})
    )
    return numbered_df.union(empty_files_df.select("file_name", lit(1), lit("")))


class DeliveredLines:
    """Validates and parses the lines of input CSV files against each file's header.

    A file is accepted only if all its lines are valid. A load therefore scans the lines twice, once to validate
    the files and once to parse the accepted ones, without staging the records in between.
    """

    def __init__(self, lines_df: DataFrame):
        self._headers = _parse_valid_headers(lines_df)
        repartitioned_df = repartition_if_small(lines_df, "file_name", "line_no")
        self._by_file = Lookup(
            repartitioned_df, ["file_name"], fits_broadcast(self._headers)
        )

    def checked(self) -> DataFrame:
        """Return every line with its typed values and a rejection ``reason``, which is null for valid lines.

        The reason is ``bad_header``, ``malformed`` (invalid quoting or wrong field count) or ``bad_value``,
        whichever applies first. For ``bad_value``, ``column_name`` is the leftmost invalid column. ``line_text``
        is retained only for invalid lines.
        """
        typed_columns = [name for name in SALE_COLUMNS if not is_free_text(name)]
        invalid_positions = [
            when(isnull(name) & (col(f"{name}_field") != ""), col(f"{name}_at"))
            for name in typed_columns
        ]
        is_record = col("is_record")
        reason = (
            when(isnull("names"), "bad_header")
            .when(
                is_record & (~col("is_intact") | (size("fields") != size("names"))),
                "malformed",
            )
            .when(is_record & isnotnull("first_unfit"), "bad_value")
        )
        return (
            _with_sale_columns(self._by_file.join(self._headers), parse_value)
            .withColumns(
                {"is_record": _is_record(), "first_unfit": least(*invalid_positions)}
            )
            .withColumn("reason", reason)
            .select(
                "file_name",
                "line_no",
                "is_record",
                "reason",
                when(col("reason") == "bad_value", get("names", "first_unfit")).alias(
                    "column_name"
                ),
                when(isnotnull("reason"), col("line_text")).alias("line_text"),
                *SALE_COLUMNS,
            )
        )

    def accepted_records(self, file_validation_df: DataFrame) -> DataFrame:
        """Return the records of accepted files as typed sales, with ``file_name`` and an ``extras`` map."""
        accepted_headers_df = self._headers.join(
            file_validation_df.filter("accepted"), "file_name", "semi"
        )
        records_df = self._by_file.join(accepted_headers_df, "inner").filter(
            _is_record()
        )
        extras = transform_values(
            "extras_at",
            lambda _, position: _unescape_quotes(
                _null_if_empty(get("fields", position))
            ),
        )
        parsed_df = _with_sale_columns(
            records_df, lambda field, name: convert_value(_null_if_empty(field), name)
        )
        return parsed_df.select(*SALE_COLUMNS, "file_name", extras.alias("extras"))


def summarise_file_validation(validated_lines_df: DataFrame) -> DataFrame:
    """Aggregate line validation results per file, with total and invalid record counts and an ``accepted`` flag.

    Any invalid line rejects the whole file, and ``reason`` and ``first_bad_line`` identify the first error.
    ``revenue`` is the sum of the totals that could be parsed.
    """
    is_invalid = isnotnull("reason")
    invalid_line_no = when(is_invalid, col("line_no"))
    first_reason_candidates = (
        when(
            F.min(when(col("reason") == r, invalid_line_no)) == F.min(invalid_line_no),
            r,
        )
        for r in _REJECTION_REASONS
    )
    return validated_lines_df.groupBy("file_name").agg(
        (~bool_or(is_invalid)).alias("accepted"),
        count_if("is_record").alias("record_count"),
        count_if(col("is_record") & is_invalid).alias("bad_records"),
        # Sum cents as doubles, which are exact for any realistic file and avoid integer overflow.
        (F.sum(when(col("is_record"), rint(col("total_sale") * 100))) / 100).alias(
            "revenue"
        ),
        coalesce(*first_reason_candidates).alias("reason"),
        F.min(invalid_line_no).alias("first_bad_line"),
    )


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at ``path`` as typed sales with an ``extras`` map. Raise ``ValueError`` if any is invalid."""
    csv_lines = DeliveredLines(read_csv_lines(spark, path))
    file_validation_df = materialize(summarise_file_validation(csv_lines.checked()))
    if rejected_file := file_validation_df.filter(~col("accepted")).first():
        raise ValueError(
            f"{rejected_file.file_name}, line {rejected_file.first_bad_line}: {rejected_file.reason}"
        )
    return csv_lines.accepted_records(file_validation_df).drop("file_name")


def with_typed_extras(sales: DataFrame, extra_names: Collection[str]) -> DataFrame:
    """Promote the named ``extras`` entries to columns, casting each to the narrowest type that fits all its values.

    CSV headers are case-sensitive but Spark column names are not, so colliding names get trailing underscores.
    """
    entries_df = sales.select(explode("extras")).filter(
        col("key").isin(list(extra_names))
    )
    inferred_types = dict(
        entries_df.groupBy("key").agg(infer_type(col("value"))).collect()
    )
    used_names = {name.lower() for name in sales.columns}
    extra_columns = []
    for name in extra_names:
        alias = name
        while alias.lower() in used_names:
            alias += "_"
        used_names.add(alias.lower())
        extra_columns.append(
            cast_to_inferred_type(
                col("extras")[name], inferred_types.get(name, "VARCHAR")
            ).alias(alias)
        )
    return sales.select("*", *extra_columns)


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Return each column's position, name, narrowest type, and null and non-null counts, per file.

    Headers must be well-formed but may contain any names. Empty fields count as null. Records with invalid quoting
    or the wrong field count are skipped. Types are inferred from all remaining records, without sampling.
    """
    headers_df = materialize(
        _with_fields(lines_df.filter((col("line_no") == 1) & (col("line_text") != "")))
        .filter("is_intact")
        .select(
            "file_name", col("fields").alias("names"), size("fields").alias("width")
        )
    )
    repartitioned_df = repartition_if_small(
        lines_df.select("file_name", "line_no", "line_text"), "file_name", "line_no"
    )
    is_well_formed = col("is_intact") & (size("fields") == col("width"))
    value = _null_if_empty(col("col"))
    column_stats_df = (
        _with_fields(
            lookup_join(
                repartitioned_df.filter(_is_record()),
                headers_df.drop("names"),
                "file_name",
                how="inner",
            )
        )
        .select("file_name", posexplode(when(is_well_formed, col("fields"))))
        .groupBy("file_name", "pos")
        .agg(infer_type(value), count_if(value.isNull()), count(value))
        .toDF("file_name", "pos", "kind", "nulls", "filled")
    )
    return (
        headers_df.select("file_name", posexplode("names"))
        .join(column_stats_df, ["file_name", "pos"], "left")
        .select(
            "file_name",
            (col("pos").cast("long") + 1).alias("column_position"),
            _unescape_quotes(_null_if_empty(col("col"))).alias("column_name"),
            coalesce("kind", lit("VARCHAR")).alias("column_type"),
            zeroifnull("nulls").alias("null_count"),
            zeroifnull("filled").alias("value_count"),
        )
    )


def read_any_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read arbitrary CSV files with a common header, such as a branch list, inferring the schema from all rows.

    Integers are widened to 64 bits. Columns that are neither numbers nor dates remain strings, because Spark
    would parse a time of day as a timestamp on the current date.
    """
    files.require_path(spark, path, "CSV input")
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    inferred_dtypes = spark.read.options(**options, inferSchema=True).csv(path).dtypes
    schema = StructType(
        [
            StructField(name, _INFERRED_TYPES.get(dtype, StringType()))
            for name, dtype in inferred_dtypes
        ]
    )
    return spark.read.options(**options).schema(schema).csv(path)


def _is_record() -> Column:
    return (col("line_no") != 1) & (col("line_text") != "")


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Split each line into ``fields``, leaving embedded quotes escaped, and flag valid quoting in ``is_intact``."""
    line = col("line_text")
    has_quotes = line.contains('"')
    terminated_line = concat(line, lit(","))
    fields = when(
        has_quotes, regexp_extract_all(terminated_line, lit(_NEXT_FIELD_PATTERN), 1)
    ).otherwise(split(line, ","))
    return lines_df.withColumns(
        {
            "fields": fields,
            "is_intact": ~has_quotes | terminated_line.rlike(_WELL_FORMED_LINE_PATTERN),
        }
    )


def _with_sale_columns(
    lines_df: DataFrame, parse_field: Callable[[Column, str], Column]
) -> DataFrame:
    """Add the sale columns to lines already joined to their header, using ``parse_field`` for type conversion."""

    def parse_column(name: str) -> Column:
        field = col(f"{name}_field")
        return (
            _unescape_quotes(_null_if_empty(field))
            if is_free_text(name)
            else parse_field(field, name)
        )

    return (
        _with_fields(lines_df)
        .withColumns(
            {f"{name}_field": get("fields", f"{name}_at") for name in SALE_COLUMNS}
        )
        .withColumns({name: parse_column(name) for name in SALE_COLUMNS})
    )


def _null_if_empty(field: Column) -> Column:
    return when(field != "", field)


def _unescape_quotes(field: Column) -> Column:
    return replace(field, lit('""'), lit('"'))


def _parse_valid_headers(lines_df: DataFrame) -> DataFrame:
    """Return the sale and extra column positions for files whose header contains each sale column exactly once."""
    required_names = lit(list(SALE_COLUMNS))
    header_names = col("names")
    has_required_columns_once = sort_array(
        F.filter(header_names, lambda name: array_contains(required_names, name))
    ) == sort_array(required_names)
    positions = [
        expr(f"int(array_position(names, '{name}')) - 1 AS {name}_at")
        for name in SALE_COLUMNS
    ]

    def disambiguate_name(name: Column, position: Column) -> Column:
        """Build a (label, position) struct, appending ``#<column number>`` to empty, duplicate or suffixed names."""
        is_unambiguous = (
            array_position(header_names, name) == position + 1
        ) & ~name.rlike(r"(\A|#[0-9]+)\z")
        label = when(is_unambiguous, name).otherwise(concat_ws("#", name, position + 1))
        return struct(label.alias("label"), position.alias("position"))

    extra_entries = F.filter(
        transform(header_names, disambiguate_name),
        lambda entry: ~array_contains(required_names, entry["label"]),
    )
    return materialize(
        _with_fields(lines_df.filter(col("line_no") == 1))
        .withColumn("names", transform("fields", _unescape_quotes))
        .filter(col("is_intact") & has_required_columns_once)
        .select(
            "file_name",
            "names",
            *positions,
            map_from_entries(extra_entries).alias("extras_at"),
        )
    )
