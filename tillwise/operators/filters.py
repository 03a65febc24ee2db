"""Row filters. The transaction filter is opt-in: no analysis applies it implicitly."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.functions.refunds import is_refund


@dataclass(frozen=True)
class TransactionFilter:
    """Criteria for selecting regular transactions. Both bounds on the sale total are inclusive."""

    min_transaction_value: float = 1.0
    max_transaction_value: float = 10000.0
    exclude_refunds: bool = True

    def __post_init__(self) -> None:
        if self.min_transaction_value > self.max_transaction_value:
            raise ValueError(
                "min_transaction_value must not exceed max_transaction_value"
            )


DEFAULT_FILTER = TransactionFilter()


def filter_transactions(
    sales: DataFrame, config: TransactionFilter = DEFAULT_FILTER
) -> DataFrame:
    """Keep sales whose total is within the configured bounds, optionally excluding refunds."""
    filtered = sales.filter(
        col("total_sale").between(
            config.min_transaction_value, config.max_transaction_value
        )
    )
    return filtered.filter(~is_refund(sales)) if config.exclude_refunds else filtered


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))
