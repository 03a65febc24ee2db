"""Incrementally maintain one current row per sale, and a derived profit summary, from deliveries and corrections."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tillwise.operators import versions
from tillwise.operators.profitability import monthly_category_profit
from tillwise.plans.outputs import Outputs, log_rows
from tillwise.sources.stored import UNDATED_PARTITION, partition_by_month
from tillwise.sources.workspace import cached

_log = logging.getLogger(__name__)


class CurrentSales:
    """A table of the latest version of every sale, partitioned by month of sale.

    Deletes are kept as tombstones. Without them, a late-arriving older version would restore a
    deleted sale.
    """

    def __init__(self, outputs: Outputs, name: str):
        self.table = outputs.table(name, partition_by_month("sale_date"))

    def read(self, months: set[str] | None = None) -> DataFrame:
        """Read the current sales, excluding tombstones."""
        return versions.drop_tombstones(self.table.read(months))

    def merge(self, incoming: DataFrame) -> None:
        """Merge the ``incoming`` versions atomically. Only partitions with a superseded version are rewritten."""
        if not self.table.exists():
            self.table.replace(versions.get_latest_versions(incoming))
            return
        stored = self.table.read().select(
            "id", "updated_at", "correction_id", "sale_date"
        )
        new_versions, superseded_versions = versions.diff_versions(stored, incoming)
        affected_months = self.table.partitions_of(superseded_versions)
        unchanged_versions = self.table.read(affected_months).join(
            superseded_versions.select("id"), "id", "anti"
        )
        self.table.revise(affected_months, unchanged_versions, new_versions)


def merge_sale_corrections(
    sales: DataFrame, corrections: DataFrame, outputs: Outputs
) -> DataFrame:
    """Merge deliveries and corrections into the ``current_sales`` table and return the current sales.

    Corrections that are neither an upsert nor a delete are quarantined in ``unknown_corrections``. Either input may
    contain replayed or out-of-order records, so an interrupted merge is safe to rerun.
    """
    current_sales = CurrentSales(outputs, "current_sales")
    if current_sales.table.exists():
        current_sales.merge(versions.deliveries_to_versions(sales))
    else:
        # Skip deliveries that the corrections supersede, to avoid writing their month partitions twice.
        current_sales.table.replace(
            versions.deliveries_to_versions(
                versions.get_unsuperseded_deliveries(sales, corrections)
            )
        )
    current_sales.merge(versions.corrections_to_versions(corrections))
    with cached(
        corrections.filter(~versions.is_upsert_or_delete()).distinct()
    ) as unknown_corrections:
        outputs.table("unknown_corrections").upsert(
            unknown_corrections, ["correction_id"]
        )
        log_rows("set aside", unknown_corrections.groupBy("change_kind").count())
    return current_sales.read()


def refresh_monthly_profit(batch: DataFrame, outputs: Outputs) -> DataFrame:
    """Incrementally refresh the ``monthly_category_profit`` table from a batch of deliveries and return it.

    Distinct customer counts are not additive, so the latest delivery of every sale is kept in
    ``delivered_sales`` and its changed months are re-aggregated. The summary records which version
    of that table it reflects, so a refresh also picks up changes left unprocessed by an interrupted run.
    """
    delivered_sales = CurrentSales(outputs, "delivered_sales")
    delivered_sales.merge(versions.deliveries_to_versions(batch))
    summary = outputs.table(
        "monthly_category_profit", coalesce("month", lit(UNDATED_PARTITION))
    )
    stale_months = delivered_sales.table.partitions_changed_since(
        summary.source_version() or 0
    )
    summary.replace(
        monthly_category_profit(delivered_sales.read(stale_months)),
        stale_months,
        delivered_sales.table.commit().version,
    )
    _log.info("refreshed the months: %s", ", ".join(sorted(stale_months)) or "none")
    return summary.read()
