"""Export data as CSV, JSON Lines or Parquet for downstream tools.

An export to ``folder`` is always published at ``folder/current``. It is written to a staging directory and renamed
on completion, so a failed export leaves the previous one intact. The previous export is archived under
``folder/_replaced``, which Spark and Hive readers ignore. If a job stops between the two renames, the readers
in this module fall back to the most recently archived export.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_replace,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, MapType, StructType

from tillwise.sources import files
from tillwise.sources.stored import UNDATED_PARTITION, partition_by_month

_TIME_FORMATS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# RFC 4180: embedded quotes are doubled, and whitespace and backslashes are treated literally.
_CSV_OPTIONS = {
    **_TIME_FORMATS,
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_log = logging.getLogger(__name__)


def get_current_export_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete export in ``folder``."""
    current_path = files.join(folder, "current")
    archive_dir = files.join(folder, "_replaced")
    if files.exists(spark, current_path) or not (
        archived_names := files.list_names(spark, archive_dir)
    ):
        return current_path
    return files.join(archive_dir, archived_names[-1])


def _publish(spark: SparkSession, writer: DataFrameWriter, folder: str) -> str:
    staging = files.join(folder, "_drafts", files.unique_name("export"))
    current = files.join(folder, "current")
    writer.save(staging)
    if files.exists(spark, current):
        files.rename(
            spark,
            current,
            files.join(
                folder, "_replaced", f"until_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
            ),
        )
    files.rename(spark, staging, current)
    _log.info("published %s", current)
    return current


def _format_plain_decimal(number: Column) -> Column:
    """Format a double as a plain decimal. Spark uses scientific notation from 1e7 up, which strict loaders reject."""
    decimal_str = when(
        F.abs(number) >= 1e7, number.try_cast("decimal(38,10)").cast("string")
    )
    return coalesce(regexp_replace(decimal_str, "0{1,8}$", ""), number.cast("string"))


def nested_columns_to_json(rows: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns as JSON strings, since CSV does not support nested types."""
    nested_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]
    return rows.withColumns({name: to_json(name) for name in nested_cols})


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for UTF-8 CSV with a header. Nulls and empty strings are both written as empty fields."""
    double_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DoubleType)
    ]
    formatted_df = rows.withColumns(
        {name: _format_plain_decimal(col(name)) for name in double_cols}
    )
    return formatted_df.write.format("csv").options(**_CSV_OPTIONS, emptyValue="")


def write_csv(rows: DataFrame, folder: str) -> str:
    """Export ``rows`` as CSV and return the output path."""
    return _publish(rows.sparkSession, csv_writer(rows), folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the export that :func:`write_csv` wrote to ``folder``."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(get_current_export_path(spark, folder))


def write_json(rows: DataFrame, folder: str) -> str:
    """Export ``rows`` as JSON Lines, with explicit nulls and ISO 8601 dates."""
    writer = rows.write.format("json").options(**_TIME_FORMATS, ignoreNullFields=False)
    return _publish(rows.sparkSession, writer, folder)


def read_json(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the export that :func:`write_json` wrote to ``folder``."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST")
        .json(get_current_export_path(spark, folder))
    )


def write_parquet(
    sales: DataFrame, folder: str, compression: str = "zstd", by_months: bool = True
) -> str:
    """Export ``sales`` as compressed Parquet, by default in folders ``month=yyyy-MM`` and ``month=undated``."""
    writer = sales.write
    if by_months:
        rebalanced_df = sales.withColumn("month", partition_by_month("sale_date")).hint(
            "rebalance", "month"
        )
        writer = rebalanced_df.write.partitionBy("month")
    return _publish(
        sales.sparkSession,
        writer.format("parquet").option("compression", compression),
        folder,
    )


def read_parquet(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a month-partitioned export written by :func:`write_parquet`. Filters on ``month`` prune partitions."""
    schema_with_month = StructType(list(schema.fields)).add("month", "string")
    export_df = spark.read.schema(schema_with_month).parquet(
        get_current_export_path(spark, folder)
    )
    return export_df.withColumn("month", nullif("month", lit(UNDATED_PARTITION)))
