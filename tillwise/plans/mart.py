"""Star schema of current sales for reporting tools: a fact table with customer, product and date dimensions."""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    dayofmonth,
    explode,
    expr,
    isnull,
    lit,
    month,
    quarter,
    sequence,
    unix_date,
    weekofyear,
    year,
)

from tillwise.functions.times import month_label, period_start
from tillwise.operators import versions
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import lookup_join, union_all
from tillwise.operators.ranking import with_running_totals
from tillwise.operators.totals import profit, with_measures
from tillwise.plans.outputs import Outputs
from tillwise.session import run_concurrently
from tillwise.sources.workspace import materialize

FACT_TABLE = "fact_sales"
# Maps each dimension table to its foreign key column in the fact table.
DIMENSIONS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_date": "date_key",
}

# Surrogate key of the unknown member, used for null references.
_UNKNOWN_MEMBER_KEY = 0


class MartIntegrityError(RuntimeError):
    """Raised when a fact's foreign key does not match exactly one dimension row."""


def build_sales_mart(
    sales: DataFrame,
    corrections: DataFrame,
    register: DataFrame,
    catalogue: DataFrame,
    outputs: Outputs,
) -> None:
    """Rebuild and validate the four mart tables. An interrupted job is safe to rerun.

    The fact table holds the current version of each sale, including refunds, partitioned by month. Unmatched facts
    are kept: a customer or product missing from the reference data becomes an ``inferred`` member with null
    attributes, and a null reference maps to the unknown member (key 0). Surrogate keys are assigned in ascending
    id order, so they are not stable across builds.
    """
    current_sales = versions.drop_tombstones(
        versions.get_latest_versions(versions.build_version_history(sales, corrections))
    )
    measures = ["quantity", "price_per_unit", "cogs", "total_sale", "profit"]
    with_profit = with_measures(current_sales).withColumn("profit", profit())
    date_range = Observation()
    epoch_day = unix_date("sale_date")
    facts = with_profit.select(
        "id", "sale_date", "customer_id", "product_id", *measures
    )
    facts = materialize(
        facts.observe(
            date_range, F.min(epoch_day).alias("first"), F.max(epoch_day).alias("last")
        )
    )
    register = register.select("customer_id", "gender", "age", "city")
    catalogue = catalogue.select("product_id", "product_name", "category", "list_price")
    builders = [
        partial(_build_dimension, facts, register, "customer_key"),
        partial(_build_dimension, facts, catalogue, "product_key"),
        partial(_build_date_dimension, outputs.spark, **date_range.get),
    ]

    def write_dimension(name: str, builder: partial) -> DataFrame:
        return outputs.store(name, _with_unknown_member(builder(), DIMENSIONS[name]))

    customers, products, _ = run_concurrently(
        outputs.spark,
        [partial(write_dimension, *args) for args in zip(DIMENSIONS, builders)],
    )
    keyed_facts = lookup_join(
        facts, customers.select("customer_id", "customer_key"), "customer_id"
    )
    product_keys = products.select("product_id", "product_key")
    keyed_facts = lookup_join(
        keyed_facts, product_keys, "product_id", origin=facts.select("id", "product_id")
    )
    foreign_keys = (
        coalesce(key, lit(_UNKNOWN_MEMBER_KEY)).alias(key)
        for key in DIMENSIONS.values()
    )
    month_partition = expr("CAST(date_key DIV 100 AS STRING)")
    keyed_facts = keyed_facts.withColumn("date_key", _date_key("sale_date"))
    outputs.table(FACT_TABLE, month_partition).replace(
        keyed_facts.select("id", *foreign_keys, *measures)
    )
    validate_mart(outputs)


def validate_mart(outputs: Outputs) -> None:
    """Raise :class:`MartIntegrityError` unless every stored fact matches exactly one row in each dimension."""
    fact_keys = (
        outputs.table(FACT_TABLE)
        .read()
        .unpivot([], list(DIMENSIONS.values()), "dimension", "key")
    )
    dimension_keys = (
        outputs.table(name)
        .read()
        .selectExpr(f"'{key}' AS dimension", f"{key} AS key", "1 AS member")
        for name, key in DIMENSIONS.items()
    )
    key_counts = (
        union_all([fact_keys, *dimension_keys])
        .groupBy("dimension", "key")
        .agg(
            count("member").alias("members"), count_if(isnull("member")).alias("facts")
        )
    )
    if violation := key_counts.filter("facts > 0 AND members != 1").first():
        raise MartIntegrityError(
            f"{violation.facts} facts with {violation.dimension} {violation.key} find {violation.members} members"
        )


def read_mart(outputs: Outputs) -> DataFrame:
    """Return the fact table joined with customer city, product category and both dimensions' ``inferred`` flags."""
    customers = (
        outputs.table("dim_customer")
        .read()
        .selectExpr("customer_key", "city", "inferred AS customer_inferred")
    )
    products = (
        outputs.table("dim_product")
        .read()
        .selectExpr("product_key", "category", "inferred AS product_inferred")
    )
    facts = outputs.table(FACT_TABLE).read()
    with_customers = lookup_join(facts, customers, "customer_key")
    return lookup_join(
        with_customers,
        products,
        "product_key",
        origin=facts.select("id", "product_key"),
    ).select(
        *("id", "date_key", "customer_key", "product_key", "city", "category"),
        *("customer_inferred", "product_inferred", "quantity", "total_sale", "profit"),
    )


def _build_dimension(facts: DataFrame, register: DataFrame, key: str) -> DataFrame:
    """Assign a surrogate key to each id in ``register`` or ``facts``. The id is the first column of ``register``."""
    id_column = register.columns[0]
    fact_ids = filter_not_null(facts, id_column).select(id_column).distinct()
    members = (
        filter_not_null(register, id_column)
        .withColumn("inferred", lit(False))
        .join(fact_ids, id_column, "full")
    )
    keyed_members = with_running_totals(
        members.fillna({"inferred": True}), [col(id_column)], {key: lit(1)}
    )
    return keyed_members.select(key, *register.columns, "inferred")


def _build_date_dimension(
    spark: SparkSession, first: int | None, last: int | None
) -> DataFrame:
    """Return one row per date from ``first`` to ``last`` (days since the Unix epoch), or no rows if either is None."""
    date_col = "calendar_date"
    dates = sequence(date_from_unix_date(lit(first)), date_from_unix_date(lit(last)))
    return (
        spark.range(1, numPartitions=1)
        .select(explode(dates).alias(date_col))
        .select(
            _date_key(date_col).alias("date_key"),
            date_col,
            period_start(date_col, "weekly").alias("week_start"),
            weekofyear(date_col).alias("iso_week"),
            month_label(date_col).alias("month"),
            quarter(date_col).alias("quarter"),
            year(date_col).alias("year"),
            lit(False).alias("inferred"),
        )
    )


def _date_key(date_col: str) -> Column:
    return (
        year(date_col).cast("long") * 10_000
        + month(date_col) * 100
        + dayofmonth(date_col)
    )


def _with_unknown_member(dimension: DataFrame, key: str) -> DataFrame:
    unknown = dimension.sparkSession.range(
        _UNKNOWN_MEMBER_KEY, _UNKNOWN_MEMBER_KEY + 1, numPartitions=1
    ).toDF(key)
    return union_all([dimension, unknown.withColumn("inferred", lit(False))])
