"""Predicates for identifying refunds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit


def _refund_flag(sales: DataFrame) -> Column:
    return (
        col("is_refund") if "is_refund" in sales.columns else lit(None).cast("boolean")
    )


def is_refund(sales: DataFrame) -> Column:
    """Return the refund flag or, if it is missing, whether the total is negative. Never null."""
    return coalesce(_refund_flag(sales), col("total_sale") < 0, lit(False))


def is_flagged_refund(sales: DataFrame) -> Column:
    """Check whether the row is explicitly flagged as a refund. Never null."""
    return _refund_flag(sales).eqNullSafe(True)
