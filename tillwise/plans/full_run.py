"""End-to-end pipeline from input CSV files to stored results and chart data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwise.operators.filters import filter_transactions
from tillwise.operators.joins import union_all
from tillwise.operators.reporting import CHART_INPUTS
from tillwise.operators.totals import (
    revenue,
    row_count,
    totals_by,
    with_checked_measures,
)
from tillwise.plans.analyses import run_all_analyses
from tillwise.plans.loading import load_sales_csv
from tillwise.plans.outputs import Outputs
from tillwise.plans.reports import write_chart_data
from tillwise.schema import SALE_COLUMNS
from tillwise.settings import DEFAULT_SETTINGS, Settings

_log = logging.getLogger(__name__)


def full_sales_run(
    lines: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULT_SETTINGS,
    may_refuse_all: bool = False,
) -> DataFrame:
    """Load CSV lines, filter them into ``processed_sales``, store all analyses and write the chart data.

    Returns the analysis manifest plus one row each for the loaded and processed sales. Every stage overwrites
    its output atomically, so an interrupted job is safe to rerun. If every file is rejected, the job fails
    without changing any output, unless ``may_refuse_all`` is set.
    """
    decimals = settings.money_decimals
    loaded = load_sales_csv(
        lines, outputs, settings.sales_table, decimals, may_refuse_all
    ).select(*SALE_COLUMNS)
    processed = outputs.store(
        "processed_sales", filter_transactions(loaded, settings.filters)
    )
    manifest = run_all_analyses(processed, outputs, settings)
    write_chart_data(
        {name: outputs.result(name).read() for name in CHART_INPUTS},
        outputs,
        settings.as_of,
    )
    _log.info("the run is complete in %s", outputs.root)
    return union_all(
        [
            _build_manifest_row("loaded", loaded, decimals),
            _build_manifest_row("processed", processed, decimals),
            manifest,
        ]
    )


def _build_manifest_row(name: str, sales: DataFrame, decimals: int) -> DataFrame:
    return totals_by(with_checked_measures(sales, decimals)).select(
        lit("data").alias("family"),
        lit(name).alias("result"),
        row_count().alias("row_count"),
        revenue().alias("control_total"),
    )
