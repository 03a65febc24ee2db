"""The twenty standard analyses, in five families, and the job that stores them."""

import logging
from collections import Counter
from collections.abc import Callable, Collection
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    zeroifnull,
)

from tillwise.functions.money import deterministic_sum
from tillwise.operators import categories, customers, overview, profitability, trends
from tillwise.operators.joins import union_all
from tillwise.operators.totals import (
    category_set,
    rollup_by,
    totals_by,
    with_checked_measures,
)
from tillwise.plans.outputs import Outputs
from tillwise.schema import SALE_COLUMNS, require_columns
from tillwise.session import run_concurrently
from tillwise.settings import DEFAULT_SETTINGS, Settings
from tillwise.sources.workspace import cached, materialize

FAMILIES = (
    "overview",
    "time_analysis",
    "categories",
    "customer_analysis",
    "profitability",
)

# One task adds up this many totals for less than it costs to shuffle them.
_SMALL_ROLLUP_ROWS = 100_000

_log = logging.getLogger(__name__)


class AnalysisFailedError(RuntimeError):
    """Some analyses could not be stored. The others were."""


@dataclass(frozen=True)
class Analysis:
    """An analysis and, if it shares one with others, the ``rollup`` of the sales that has all it needs."""

    family: str
    name: str
    compute: Callable[[DataFrame], DataFrame]
    rollup: Callable[[DataFrame], DataFrame] | None


def _by_day(sales: DataFrame) -> DataFrame:
    return totals_by(sales, "sale_date", "category", "gender").drop(
        "first_date", "last_date"
    )


def _by_product(sales: DataFrame) -> DataFrame:
    product = ("category", "price_per_unit", "cogs")
    return rollup_by(sales, *product).select(
        *product, "sale_rows", "profit_cents", "units", "price_rows"
    )


def _by_customer(sales: DataFrame) -> DataFrame:
    person = ("customer_id", "gender", "age")
    needed = (
        "sale_rows",
        "revenue_cents",
        "revenue_rows",
        "profit_cents",
        "units",
        "first_date",
        "last_date",
    )
    totals = rollup_by(
        sales,
        *person,
        categories=category_set(sales),
        uncategorized=bool_or(isnull("category")),
    )
    # Kept together by customer, these totals need no further large shuffle in the analyses that use them.
    return totals.select(*person, *needed, "categories", "uncategorized").repartition(
        "customer_id"
    )


def _append_buyer_rows(by_day: DataFrame, by_customer: DataFrame) -> DataFrame:
    """The totals by day, and a row without figures for each category, null included, that a customer bought from."""
    bought = expr("if(uncategorized, array_append(categories, NULL), categories)")
    return union_all(
        [by_day, by_customer.select("customer_id", explode(bought).alias("category"))]
    )


def standard_analyses(settings: Settings = DEFAULT_SETTINGS) -> list[Analysis]:
    """The twenty analyses, set up with the date and the segment rules of ``settings``."""

    def entry(
        family: str,
        function: Callable,
        rollup: Callable | None = None,
        **options: object,
    ) -> Analysis:
        return Analysis(family, function.__name__, partial(function, **options), rollup)

    rules = settings.segments
    return [
        entry("overview", overview.basic_stats, _by_customer),
        entry("overview", overview.category_overview, _by_day),
        entry("overview", overview.gender_breakdown, _by_day),
        entry("overview", overview.top_customers, _by_customer),
        entry("time_analysis", trends.monthly_sales, _by_day),
        entry("time_analysis", trends.weekday_sales, _by_day),
        entry("time_analysis", trends.hourly_sales),
        entry("time_analysis", trends.daily_growth, _by_day),
        entry("categories", categories.category_detail),
        entry("categories", categories.category_price_distribution, _by_product),
        entry("categories", categories.category_cross_sell, _by_customer),
        entry(
            "customer_analysis",
            customers.demographic_segments,
            _by_customer,
            rules=rules,
        ),
        entry(
            "customer_analysis",
            customers.rfm_segments,
            _by_customer,
            as_of=settings.as_of,
            rules=rules,
        ),
        entry(
            "customer_analysis",
            customers.customer_lifetime_value,
            _by_customer,
            rules=rules,
        ),
        entry(
            "customer_analysis",
            customers.value_segment_summary,
            _by_customer,
            rules=rules,
        ),
        entry("profitability", profitability.overall_profit, _by_day),
        entry("profitability", profitability.category_profit, _by_day),
        entry("profitability", profitability.monthly_profit, _by_day),
        entry("profitability", profitability.top_profitable_products, _by_product),
        entry("profitability", profitability.segment_profit, _by_customer, rules=rules),
    ]


def _select_analyses(settings: Settings, wanted: Collection[str]) -> list[Analysis]:
    analyses = standard_analyses(settings)
    if unknown := sorted(
        set(wanted) - {*FAMILIES, *(analysis.name for analysis in analyses)}
    ):
        raise ValueError(f"unknown families or analyses: {', '.join(unknown)}")
    if not wanted:
        raise ValueError("name at least one family or analysis")
    return [
        analysis
        for analysis in analyses
        if analysis.family in wanted or analysis.name in wanted
    ]


def _prepare_measures(sales: DataFrame, settings: Settings) -> DataFrame:
    checked = require_columns(sales, SALE_COLUMNS, "the sales table").select(
        *SALE_COLUMNS
    )
    return with_checked_measures(checked, settings.money_decimals)


def analyse(
    sales: DataFrame,
    wanted: Collection[str] = FAMILIES,
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[str, DataFrame]:
    """The results of the ``wanted`` families and analyses by name, without storing them."""
    analyses, sales = _select_analyses(settings, wanted), _prepare_measures(
        sales, settings
    )
    return {analysis.name: analysis.compute(sales) for analysis in analyses}


def run_all_analyses(
    sales: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULT_SETTINGS,
    wanted: Collection[str] = FAMILIES,
) -> DataFrame:
    """Store each wanted analysis as its own table, replacing the earlier one, and return the manifest.

    The manifest, which is stored too, has each result's ``row_count`` and a ``control_total`` over its double
    columns. Nineteen analyses are served by three rollups: by day, by customer and by product. The hourly sales
    read their two columns themselves, since the hour would multiply the rows of any rollup.

    A failed analysis is logged and does not stop the others; :class:`AnalysisFailedError` is raised at the end.
    """
    analyses = [
        _without_sort(analysis) for analysis in _select_analyses(settings, wanted)
    ]
    sales = _prepare_measures(sales, settings)
    with ExitStack() as caches:
        sources = _resolve_sources(analyses, sales, caches)
        steps = [
            partial(_try_to_store, analysis, sources[analysis.name], outputs)
            for analysis in analyses
        ]
        errors = run_concurrently(outputs.spark, steps)

    failures = {
        analysis.name: error
        for analysis, error in zip(analyses, errors)
        if error is not None
    }
    if stored := [analysis for analysis in analyses if analysis.name not in failures]:
        manifest = materialize(_build_manifest(stored, outputs))
        outputs.result("manifest").upsert(manifest, ["family", "result"])
    if failures:
        raise AnalysisFailedError(f"failed analyses: {', '.join(failures)}") from next(
            iter(failures.values())
        )
    return manifest


def _resolve_sources(
    analyses: Collection[Analysis], sales: DataFrame, caches: ExitStack
) -> dict[str, DataFrame]:
    """What each analysis is computed from, by its name: a rollup that several of them share, or else the sales."""
    users = Counter(analysis.rollup for analysis in analyses if analysis.rollup)
    shared = {
        rollup: caches.enter_context(cached(rollup(sales)))
        for rollup in users
        if users[rollup] > 1
    }
    # Analyses that start together on an empty cache would each set out to fill it.
    sizes = dict(
        zip(
            shared,
            run_concurrently(
                sales.sparkSession,
                [partial(_try_to_fill, own) for own in shared.values()],
            ),
        )
    )
    if 0 < sizes.get(_by_day, 0) <= _SMALL_ROLLUP_ROWS:
        shared[_by_day] = shared[_by_day].coalesce(1)
    sources = {
        analysis.name: shared.get(analysis.rollup, sales) for analysis in analyses
    }
    if _by_day in shared and _by_customer in shared:
        sources[categories.category_detail.__name__] = _append_buyer_rows(
            shared[_by_day], shared[_by_customer]
        )
    return sources


def _try_to_fill(cache: DataFrame) -> int:
    """The rows that were cached. After a failure there are none, and only the analyses that need them fail."""
    try:
        return cache.count()
    except Exception as error:
        _log.error("a shared rollup failed: %s", error)
        return 0


def _without_sort(analysis: Analysis) -> Analysis:
    """A stored table has no order, so the one result with a row per customer need not be sorted."""
    if analysis.name == customers.customer_lifetime_value.__name__:
        return replace(analysis, compute=partial(analysis.compute, ordered=False))
    return analysis


def _try_to_store(
    analysis: Analysis, source: DataFrame, outputs: Outputs
) -> Exception | None:
    try:
        outputs.result(analysis.name).replace(analysis.compute(source))
    except Exception as error:
        _log.error("analysis %s failed: %s", analysis.name, error)
        return error
    _log.info("stored %s", analysis.name)
    return None


def _build_manifest(analyses: Collection[Analysis], outputs: Outputs) -> DataFrame:
    """One line for each stored result, also an empty one, as measured on the written files."""

    def values_of(analysis: Analysis) -> DataFrame:
        """The doubles of the result in one column, and a null in ``place`` 0 to count each row by."""
        stored = outputs.result(analysis.name).read()
        values = array(
            lit(None).cast("double"),
            *(name for name, kind in stored.dtypes if kind == "double"),
        )
        return stored.select(
            lit(analysis.name).alias("result"),
            posexplode(values).alias("place", "value"),
        )

    measured = (
        union_all(map(values_of, analyses))
        .groupBy("result")
        .agg(
            count_if(col("place") == 0).alias("row_count"),
            deterministic_sum(col("value")).alias("control_total"),
        )
    )
    names = pa.table(
        {"family": [a.family for a in analyses], "result": [a.name for a in analyses]}
    )
    listed = outputs.spark.createDataFrame(names).join(measured, "result", "left")
    return listed.select(
        "family", "result", zeroifnull("row_count").alias("row_count"), "control_total"
    )
