"""Pricing analytics: outliers, elasticity, price history, promotion effects and the price waterfall."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    least,
    log,
    regr_sxx,
    regr_sxy,
    struct,
    try_divide,
    when,
    year,
)

from tillwise.functions.money import (
    amount,
    cents,
    percent,
    deterministic_mean,
    deterministic_sum,
)
from tillwise.functions.refunds import is_flagged_refund, is_refund
from tillwise.functions.times import period_start
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import lookup_join
from tillwise.operators.ranking import exact_percentiles, order_statistics
from tillwise.operators.totals import margin_pct, profit, revenue, row_count, totals_by
from tillwise.sources.workspace import materialize

# Prices above or below the product median by more than this factor are treated as data entry errors.
PRICE_OUTLIER_FACTOR = 3


def price_outliers(
    sales: DataFrame, factor: float = 2, min_sales: int = 5
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's exact median price.

    Products with fewer than ``min_sales`` priced sales or a non-positive median are skipped.
    """
    priced = filter_not_null(sales, "product_id", "price_per_unit").withColumn(
        "value", cents("price_per_unit")
    )
    counts = priced.groupBy("product_id", "value").agg(count("*").alias("weight"))
    price, median = col("value"), col("median")
    medians = exact_percentiles(counts, ["product_id"], {"median": 0.5})
    valid_medians = materialize(
        medians.filter((col("weight") >= min_sales) & (median > 0)).drop("weight")
    )
    return (
        lookup_join(priced, valid_medians, "product_id", how="inner")
        .filter((price * factor < median) | (price > median * factor))
        .select(
            "id",
            "sale_date",
            "product_id",
            "price_per_unit",
            amount(median).alias("median_price"),
            when(price < median, "low").otherwise("high").alias("direction"),
        )
    )


def price_elasticity(sales: DataFrame) -> DataFrame:
    """Estimate price elasticity per category: the percent change in quantity per sale for a 1% price increase.

    Uses the within-product regression slope of log quantity on log price, which controls for cheaper products
    selling in larger quantities. The slope is computed in one pass by pooling per-product moments.
    """
    purchases = filter_not_null(sales, "category", "product_id").filter(
        (col("quantity") > 0) & (col("price_per_unit") > 0) & ~is_flagged_refund(sales)
    )
    log_price = log("price_per_unit")
    log_quantity = log("quantity")
    price_varies = F.min("price_per_unit") < F.max("price_per_unit")
    return (
        purchases.groupBy("category", "product_id")
        .agg(
            count("*").alias("sales"),
            when(price_varies, regr_sxy(log_quantity, log_price)).alias("co_moment"),
            when(price_varies, regr_sxx(log_quantity, log_price)).alias("price_moment"),
        )
        .groupBy("category")
        .agg(
            F.sum("sales").alias("observations"),
            count("*").alias("products"),
            try_divide(F.sum("co_moment"), F.sum("price_moment")).alias("elasticity"),
        )
    )


def _aggregate_product_weeks(sales: DataFrame) -> DataFrame:
    """Aggregate purchases by product and week, with the modal ``price`` in cents.

    Ties resolve to the lowest price. Free items and price outliers are excluded. Outlier detection uses the lower
    median, so given one correct price and one that is ten times too high, the correct one is kept.
    """
    paid = filter_not_null(sales, "product_id", "sale_date").filter(
        (col("price_per_unit") > 0) & ~is_refund(sales)
    )
    week = period_start("sale_date", "weekly").alias("week_start")
    per_price = totals_by(
        paid, "product_id", week, cents("price_per_unit").alias("price")
    )
    per_price = materialize(
        per_price.select(
            "product_id", "week_start", "price", "sale_rows", "units", "profit_cents"
        )
    )
    counts = per_price.groupBy("product_id", col("price").alias("value")).agg(
        F.sum("sale_rows").alias("weight")
    )
    lower_median_index = {"median": expr("(weight - 1) DIV 2")}
    medians = materialize(
        order_statistics(counts, ["product_id"], lower_median_index).drop("weight")
    )
    is_valid_price = greatest("price", "median") <= PRICE_OUTLIER_FACTOR * least(
        "price", "median"
    )
    per_price = lookup_join(per_price, medians, "product_id").filter(is_valid_price)
    modal_price = F.min(struct(-col("sale_rows"), "price"))["price"]
    return totals_by(per_price, "product_id", "week_start", price=modal_price)


def product_price_history(sales: DataFrame) -> DataFrame:
    """Derive each product's shelf price history from sales, with one row per run of weeks at the same price.

    Weeks are identified by their Monday. A week with no validly priced purchases does not end a run.
    """
    week_window, run_window = (
        Window.partitionBy("product_id").orderBy(name) for name in ("week_start", "run")
    )
    price = col("price")
    previous_price = lag("price").over(run_window)
    weeks = (
        _aggregate_product_weeks(sales)
        .withColumn("is_change", price != lag(price).over(week_window))
        .withColumn("run", count_if("is_change").over(week_window))
    )
    runs = totals_by(
        weeks,
        "product_id",
        "run",
        "price",
        first_week=F.min("week_start"),
        last_week=F.max("week_start"),
    )
    return runs.select(
        "product_id",
        "first_week",
        "last_week",
        amount(price).alias("shelf_price"),
        percent(price - previous_price, previous_price).alias("change_pct"),
        row_count().alias("transactions"),
        col("units").alias("units_sold"),
    )


def promotion_effects(
    sales: DataFrame, products: DataFrame, min_discount_pct: int = 5
) -> DataFrame:
    """Estimate the unit uplift and profit impact of promotions per catalogue category.

    A product's regular price is its most frequent weekly price that year, with ties resolved to the highest. In a
    promotion week, its price is at least ``min_discount_pct`` lower. The baseline is the mean of the regular-price
    weeks for the same product and year. Weeks without purchases have no known price and are excluded from both groups,
    so effects on slow-moving products are understated.
    """
    year_keys = ["product_id", year("week_start")]
    year_window = Window.partitionBy(*year_keys)
    price = col("price")
    regular_price = col("regular_price")
    is_promotion = 100 * (regular_price - price) >= min_discount_pct * regular_price

    def compute_baseline(metric: str) -> Column:
        return avg(when(price == regular_price, col(metric))).over(year_window)

    promotion_weeks = (
        _aggregate_product_weeks(
            filter_not_null(sales, "quantity", "cogs", "total_sale")
        )
        .repartition("product_id")
        .withColumn(
            "weeks_at_price", count("*").over(Window.partitionBy(*year_keys, price))
        )
        .withColumn(
            "regular_price",
            F.max(struct("weeks_at_price", "price")).over(year_window)["price"],
        )
        .withColumns(
            {
                "usual_units": compute_baseline("units"),
                "usual_profit": compute_baseline("profit_cents"),
            }
        )
        .filter(is_promotion)
    )
    baseline_units = deterministic_sum(col("usual_units"))
    baseline_profit = deterministic_sum(col("usual_profit"))
    return (
        promotion_weeks.join(
            products.select("product_id", "category"), "product_id", "left"
        )
        .groupBy("category")
        .agg(
            count("*").alias("offer_weeks"),
            deterministic_mean(percent(regular_price - price, regular_price)).alias(
                "avg_discount_pct"
            ),
            F.sum("units").alias("units_sold"),
            percent(F.sum("units") - baseline_units, baseline_units).alias(
                "units_uplift_pct"
            ),
            amount(F.sum("profit_cents")).alias("profit"),
            amount(F.sum("profit_cents") - baseline_profit).alias("profit_effect"),
        )
    )


def price_waterfall(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the price waterfall from list value to profit per category and quarter.

    ``list_value`` plus the shelf price, checkout coupon and refund effects equals ``revenue``.
    Products without a list price fall back to their shelf price. Sales with a null quantity or amount are excluded.
    """
    complete_sales = filter_not_null(
        sales, "quantity", "price_per_unit", "cogs", "total_sale"
    )

    def sum_excluding_refunds(value: Column) -> Column:
        return F.sum(when(is_refund(sales), 0).otherwise(value))

    per_product = totals_by(
        complete_sales,
        "category",
        period_start("sale_date", "quarterly").alias("quarter_start"),
        "product_id",
        bought=sum_excluding_refunds(col("quantity")),
        on_shelf=sum_excluding_refunds(col("quantity") * cents("price_per_unit")),
        paid=sum_excluding_refunds(cents("total_sale")),
    ).join(products.select("product_id", "list_price"), "product_id", "left")
    list_value = coalesce(col("bought") * cents("list_price"), "on_shelf")
    aggregations = {
        "listed": F.sum(list_value),
        "on_shelf": F.sum("on_shelf"),
        "paid": F.sum("paid"),
    }
    return totals_by(per_product, "category", "quarter_start", **aggregations).select(
        "category",
        "quarter_start",
        amount("listed").alias("list_value"),
        amount(col("on_shelf") - col("listed")).alias("shelf_price_effect"),
        amount(col("paid") - col("on_shelf")).alias("coupon_effect"),
        amount(col("revenue_cents") - col("paid")).alias("refund_effect"),
        revenue().alias("revenue"),
        profit().alias("profit"),
        margin_pct().alias("margin_pct"),
    )
