"""Sales schema and required-column validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# ``sale_time`` is a string in HH:mm:ss format, and ``cogs`` is the unit cost.
SALE_TYPES = {
    "id": "bigint",
    "sale_date": "date",
    "sale_time": "string",
    "customer_id": "bigint",
    "gender": "string",
    "age": "bigint",
    "category": "string",
    "quantity": "bigint",
    "price_per_unit": "double",
    "cogs": "double",
    "total_sale": "double",
}
SALE_COLUMNS = tuple(SALE_TYPES)
MONEY_COLUMNS = ("price_per_unit", "cogs", "total_sale")

# Columns of a raw point-of-sale record, which has no cost or total yet.
TILL_COLUMNS = SALE_COLUMNS[:9]


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing all missing columns."""
    existing_columns = set(df.columns)
    missing_columns = [
        column for column in required_columns if column not in existing_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{table_name} lacks the required columns: {', '.join(missing_columns)}"
        )
    return df
