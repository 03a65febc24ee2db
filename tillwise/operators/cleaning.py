"""Fixes for data quality issues found by the audit, where the correct value can be derived from the sales data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collate, desc, lower, trim, when

from tillwise.functions.money import amount, cents
from tillwise.functions.refunds import is_refund
from tillwise.functions.times import parse_time_of_day
from tillwise.operators.audit import EXPECTED_AGES, EXPECTED_GENDERS
from tillwise.operators.joins import lookup_join
from tillwise.operators.ranking import top_per_group
from tillwise.operators.versions import get_latest_deliveries
from tillwise.sources.workspace import materialize


def get_canonical_spellings(df: DataFrame, column: str) -> DataFrame:
    """Map each non-blank value of ``column`` to its canonical spelling (``usual``), the most frequent variant.

    Variants differ only in case, leading or trailing spaces, or Unicode normalization form.
    """
    trimmed = trim(column)
    variants = materialize(
        df.filter(trimmed != "").groupBy(column).count()
    ).withColumns({"usual": trimmed, "folded": collate(trimmed, "UNICODE_CI")})
    spelling_counts = variants.groupBy("folded", "usual").agg(
        F.sum("count").alias("uses")
    )
    canonical_spellings = top_per_group(
        spelling_counts, ["folded"], [desc("uses"), "usual"]
    )
    return (
        variants.select(column, "folded")
        .join(canonical_spellings, "folded")
        .select(column, "usual")
    )


def clean_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate sales, standardize spellings and replace invalid values with nulls.

    Categories get their canonical spelling, genders are matched case-insensitively by name or initial, and times
    are formatted as HH:mm:ss. Missing totals are derived from quantity and price, then missing refund flags
    from the total. Existing totals are preserved, since coupons can cause legitimate differences.
    """
    normalized_gender = lower(trim("gender"))
    gender_matches = (
        when(normalized_gender.isin(name.lower(), name[0].lower()), name)
        for name in EXPECTED_GENDERS
    )
    cleaned_columns = {
        "category": col("usual"),
        "gender": coalesce(*gender_matches),
        "sale_time": parse_time_of_day(col("sale_time")),
        "age": when(col("age").between(*EXPECTED_AGES), col("age")),
        "total_sale": coalesce(
            "total_sale", amount(col("quantity") * cents("price_per_unit"))
        ),
    }
    sales_with_spellings = lookup_join(
        get_latest_deliveries(sales),
        get_canonical_spellings(sales, "category"),
        "category",
    )
    return (
        sales_with_spellings.withColumns(cleaned_columns)
        .withColumn("is_refund", is_refund(sales))
        .select(*sales.columns)
    )
