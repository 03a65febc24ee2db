"""Run ad hoc Spark SQL or a query saved in the settings."""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.outputs import Outputs
from tillwise.settings import DEFAULT_SETTINGS, Settings
from tillwise.sources import files, tables
from tillwise.sources.workspace import materialize_in_order

# Maps SQL view names to input tables. ``transactions`` is an alias for the ledger.
_VIEWS = {
    **{name: name for name in tables.REQUIRED_COLUMNS},
    "transactions": "transaction_ledger",
}

_log = logging.getLogger(__name__)


def register_tables(
    spark: SparkSession,
    statement: str,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Register a temp view for each table that ``statement`` mentions.

    This covers the input tables in ``data_dir``, and the tables, results and streaming tables in the output directory,
    which shadow input tables of the same name. The loaded sales table is also aliased as ``retail_sales``.
    """
    lowercase_sql = statement.lower()
    output_tables = (
        Outputs(spark, settings.output_dir).stored() if settings.output_dir else {}
    )
    if settings.sales_table in output_tables:
        output_tables["retail_sales"] = output_tables[settings.sales_table]
    for view in (
        name for name in _VIEWS | output_tables if name.lower() in lowercase_sql
    ):
        if view in output_tables and output_tables[view].exists():
            output_tables[view].read().createOrReplaceTempView(view)
        elif view in _VIEWS and files.exists(
            spark, tables.get_table_path(data_dir, _VIEWS[view])
        ):
            tables.read_table(spark, data_dir, _VIEWS[view]).createOrReplaceTempView(
                view
            )


def custom_query(
    spark: SparkSession, statement: str, params: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run ``statement``, log its row count, and return the full result with row order preserved.

    ``params`` are bound to its ``:name`` parameter markers. The result is checkpointed, so counting and then using it
    runs the statement only once. Errors are logged and re-raised.
    """
    try:
        result = materialize_in_order(spark.sql(statement, dict(params or {})))
    except PySparkException as error:
        _log.error("the statement failed: %s", error)
        raise
    _log.info("the statement returned %d rows", result.count())
    return result


def run_saved_query(
    spark: SparkSession, name: str, data_dir: str, settings: Settings
) -> DataFrame:
    """Return the result of the query saved as ``name`` in ``settings``."""
    if name not in settings.saved_queries:
        raise ValueError(
            f"no query is saved as {name!r}; there are {', '.join(settings.saved_queries)}"
        )
    statement = settings.saved_queries[name]
    register_tables(spark, statement, data_dir, settings)
    return spark.sql(statement)
