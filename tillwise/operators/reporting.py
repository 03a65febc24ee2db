"""Sales report metrics and standard chart data, extracted from analysis results.

Both functions take a mapping of analysis names to results, either newly computed or loaded from storage.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    expr,
    inline,
    lit,
    row_number,
    when,
)

from tillwise.functions.money import percent
from tillwise.functions.segments import DEFAULT_RULES, SegmentRules
from tillwise.operators.joins import union_all

# Chart name -> (source analysis, label column, series columns).
CHARTS = {
    "categories_analysis": (
        "category_overview",
        "category",
        ("revenue", "transactions"),
    ),
    "sales_trends": ("monthly_sales", "month", ("revenue", "transactions")),
    "customer_segments": (
        "rfm_segments",
        "customer_segment",
        ("customer_count", "customer_share_pct"),
    ),
    "profitability_analysis": (
        "category_profit",
        "category",
        ("revenue", "total_cogs", "margin_pct"),
    ),
}
CHART_INPUTS = tuple(analysis for analysis, _, _ in CHARTS.values())
REPORT_INPUTS = ("basic_stats", "category_overview", "rfm_segments", "overall_profit")


def _with_customer_share_pct(segments: DataFrame) -> DataFrame:
    total_customers = F.sum("customer_count").over(Window.partitionBy())
    return segments.withColumn(
        "customer_share_pct", percent("customer_count", total_customers)
    )


def chart_series(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``chart``, ``series`` and ``label`` with the ``value`` to plot."""
    chart_sources = {
        **results,
        "rfm_segments": _with_customer_share_pct(results["rfm_segments"]),
    }
    return union_all(
        chart_sources[analysis].unpivot(
            [lit(chart).alias("chart"), col(label).alias("label")],
            [col(name).cast("double").alias(name) for name in series],
            "series",
            "value",
        )
        for chart, (analysis, label, series) in CHARTS.items()
    ).select("chart", "series", "label", "value")


def report_highlights(
    results: Mapping[str, DataFrame],
    rules: SegmentRules = DEFAULT_RULES,
    top_categories: int = 5,
) -> DataFrame:
    """Return one row per report metric, with ``section``, ``rank``, ``label``, ``metric`` and ``value``."""
    revenue_order = [desc("revenue"), asc_nulls_last("category")]
    overview = results["basic_stats"].withColumn("rank", lit(1))
    categories = _with_rank(
        results["category_overview"].orderBy(*revenue_order).limit(top_categories),
        revenue_order,
    )
    segments = _with_rank(
        _with_customer_share_pct(results["rfm_segments"]),
        [desc("avg_monetary"), "customer_segment"],
    )
    profit = results["overall_profit"].withColumn("rank", lit(1))

    overview_metrics = [
        name for name in results["basic_stats"].columns if name != "date_range"
    ]
    profit_metrics = [
        name
        for name in results["overall_profit"].columns
        if name != "total_transactions"
    ]
    segment_metrics = ["customer_count", "avg_monetary", "customer_share_pct"]
    is_detail = col("section") != "conclusions"
    return union_all(
        [
            _unpivot_metrics(overview, col("date_range"), overview=overview_metrics),
            _unpivot_metrics(
                categories,
                col("category"),
                top_categories=["revenue", "transactions"],
                conclusions=["revenue"],
            ).filter(is_detail | (col("rank") == 1)),
            _unpivot_metrics(
                segments,
                col("customer_segment"),
                rfm=segment_metrics,
                conclusions=["customer_count"],
            ).filter(is_detail | (col("label") == rules.best_rfm_segment)),
            _unpivot_metrics(
                profit, lit(None).cast("string"), profitability=profit_metrics
            ),
        ]
    ).withColumn("rank", when(is_detail, col("rank")).otherwise(1).cast("long"))


def _with_rank(small_df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return small_df.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def _unpivot_metrics(
    df: DataFrame, label: Column, **metrics_by_section: Sequence[str]
) -> DataFrame:
    """Unpivot each row of ``df`` into one row per section and metric in ``metrics_by_section``."""
    metric_structs = [
        expr(
            f"named_struct('section', '{section}', 'metric', '{metric}', 'value', double({metric}))"
        )
        for section, metrics in metrics_by_section.items()
        for metric in metrics
    ]
    unpivoted_df = df.select(
        "rank", label.alias("label"), inline(array(*metric_structs))
    )
    return unpivoted_df.select("section", "rank", "label", "metric", "value")
