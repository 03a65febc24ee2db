"""Write the sales report, chart data and weekly metrics."""

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tillwise.operators import reporting
from tillwise.operators.trends import compute_weekly_metrics
from tillwise.plans.analyses import analyse
from tillwise.plans.outputs import Outputs
from tillwise.session import run_concurrently
from tillwise.settings import DEFAULT_SETTINGS, Settings
from tillwise.sources import exports, files
from tillwise.sources.workspace import materialize

_SECTION_TITLES = {
    "overview": "Overview",
    "top_categories": "Top categories",
    "rfm": "Customer segments",
    "profitability": "Profitability",
    "conclusions": "Conclusions: best category and most valuable customers",
}

# Caption and number format for each metric, in display order.
_METRIC_FORMATS = {
    "total_records": ("Transactions", "{:,.0f}"),
    "unique_customers": ("Customers", "{:,.0f}"),
    "unique_categories": ("Categories", "{:,.0f}"),
    "total_revenue": ("Revenue", "{:,.2f}"),
    "revenue": ("Revenue", "{:,.2f}"),
    "transactions": ("Transactions", "{:,.0f}"),
    "avg_transaction": ("Mean sale", "{:,.2f}"),
    "total_items_sold": ("Units sold", "{:,.0f}"),
    "customer_count": ("Customers", "{:,.0f}"),
    "customer_share_pct": ("Share of customers", "{:.1f}%"),
    "avg_monetary": ("Mean spend", "{:,.2f}"),
    "total_cogs": ("Cost of goods", "{:,.2f}"),
    "total_profit": ("Gross profit", "{:,.2f}"),
    "overall_margin_pct": ("Gross margin", "{:.2f}%"),
    "avg_profit_per_transaction": ("Mean profit per sale", "{:,.2f}"),
}

_log = logging.getLogger(__name__)


def write_sales_report(
    sales: DataFrame,
    source_table: str,
    outputs: Outputs,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the report for ``source_table`` to a timestamped file under ``reports``, and return its metrics."""
    results = analyse(sales, reporting.REPORT_INPUTS, settings)
    # Safe to collect: there are only a few dozen metrics, regardless of table size.
    metrics = outputs.store(
        "report_highlights", reporting.report_highlights(results, settings.segments)
    )
    path = outputs.folder("reports", f"{files.unique_name('sales_report')}.txt")
    files.create_text(
        outputs.spark,
        path,
        render_report(metrics.collect(), source_table, datetime.now()),
    )
    _log.info("wrote %s", path)
    return metrics


def render_report(rows: Sequence[Row], source_table: str, created_at: datetime) -> str:
    """Render the output of :func:`tillwise.operators.reporting.report_highlights` as plain text."""
    lines = [
        "Retail sales report",
        "",
        f"Source table: {source_table}",
        f"Created: {created_at:%Y-%m-%d %H:%M:%S}",
    ]
    metric_order = list(_METRIC_FORMATS)
    for section, title in _SECTION_TITLES.items():
        lines += ["", title, "~" * len(title)]
        section_rows = sorted(
            (r for r in rows if r.section == section),
            key=lambda r: (r.rank, metric_order.index(r.metric)),
        )
        for (_, label), group in groupby(
            section_rows, key=lambda row: (row.rank, row.label)
        ):
            if section != "profitability":
                lines.append("(unknown)" if label is None else label)
            for row in group:
                caption, number_format = _METRIC_FORMATS[row.metric]
                lines.append(
                    f"  {caption:<24}{'n/a' if row.value is None else number_format.format(row.value):>24}"
                )
    return "\n".join(lines) + "\n"


def write_chart_data(
    results: Mapping[str, DataFrame], outputs: Outputs, as_of: date
) -> DataFrame:
    """Write each chart's points as CSV to ``figures/<chart>_<as_of>``, and return the points of all charts.

    The path includes the reporting date, so a rerun overwrites only that date's data.
    """
    points = materialize(reporting.chart_series(results))

    def write_chart(chart: str) -> None:
        folder = outputs.folder("figures", f"{chart}_{as_of:%Y%m%d}")
        exports.write_csv(points.filter(col("chart") == chart).coalesce(1), folder)

    run_concurrently(
        outputs.spark, [partial(write_chart, chart) for chart in reporting.CHARTS]
    )
    return points


def store_weekly_report(
    sales: DataFrame, outputs: Outputs, weeks: Collection[date] = ()
) -> DataFrame:
    """Store the weekly metrics in ``weekly_report`` and return the full table.

    If ``weeks`` is given, only the weeks containing those dates are overwritten.
    """
    if not weeks:
        return outputs.store("weekly_report", compute_weekly_metrics(sales))
    week_starts = [day - timedelta(days=day.weekday()) for day in weeks]
    is_target_week = col("week_start").isin(week_starts)
    refreshed = compute_weekly_metrics(
        sales.filter(col("sale_date") < max(week_starts) + timedelta(days=7))
    ).filter(is_target_week)
    unchanged = (
        outputs.table("weekly_report").read(like=refreshed).filter(~is_target_week)
    )
    return outputs.store("weekly_report", unchanged.unionByName(refreshed))
