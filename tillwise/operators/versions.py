"""Resolve duplicate deliveries and corrections of a sale to its latest version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
)

from tillwise.operators.filters import filter_not_null
from tillwise.operators.ranking import top_per_group
from tillwise.schema import SALE_COLUMNS
from tillwise.sources.workspace import materialize

# The sale columns carried by both deliveries and corrections.
SALE_STATE_COLUMNS = (*SALE_COLUMNS, "product_id", "is_refund")

_ID_RANGE_BITS = 16
_ID_RANGES = 256


def get_latest_deliveries(sales: DataFrame) -> DataFrame:
    """Deduplicate sales by id, keeping the most recently received row."""
    return top_per_group(sales, ["id"], [desc("received_at")])


def is_upsert_or_delete() -> Column:
    """Return whether a correction's ``change_kind`` is exactly ``upsert`` or ``delete``. Never null."""
    return coalesce(col("change_kind").isin("upsert", "delete"), lit(False))


def deliveries_to_versions(sales: DataFrame) -> DataFrame:
    """Convert delivered sales to versions, using ``received_at`` as the version timestamp."""
    return sales.select(
        *SALE_STATE_COLUMNS,
        col("received_at").alias("updated_at"),
        lit(None).cast("long").alias("correction_id"),
        lit(False).alias("is_deleted"),
    )


def corrections_to_versions(corrections: DataFrame) -> DataFrame:
    """Convert upserts and deletes to versions, using ``corrected_at`` as the version timestamp."""
    return corrections.filter(is_upsert_or_delete()).select(
        *SALE_STATE_COLUMNS,
        col("corrected_at").alias("updated_at"),
        "correction_id",
        (col("change_kind") == "delete").alias("is_deleted"),
    )


def build_version_history(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Union deliveries and corrections, batch or streaming, into one version history."""
    return deliveries_to_versions(sales).unionByName(
        corrections_to_versions(corrections)
    )


def get_latest_versions(versions: DataFrame, per: str | None = None) -> DataFrame:
    """Return the latest version of each sale, including tombstones. ``per`` is an optional extra grouping column.

    On timestamp ties, corrections take precedence over deliveries, and higher correction ids over lower ones.
    The result is therefore unaffected by arrival order and duplicates.
    """
    latest_first = [desc("updated_at"), desc_nulls_last("correction_id")]
    return top_per_group(versions, ["id", per] if per else ["id"], latest_first)


def get_unsuperseded_deliveries(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the latest delivery of each sale, unless one of the ``corrections`` supersedes it."""
    # A correction needs an id to match a sale, and a correction_id to be distinguishable from a delivery.
    valid_corrections = filter_not_null(corrections, "id", "correction_id")
    latest_deliveries = get_latest_versions(
        build_version_history(sales, valid_corrections)
    ).filter(isnull("correction_id"))
    return latest_deliveries.select(
        *SALE_STATE_COLUMNS, col("updated_at").alias("received_at")
    )


def diff_versions(
    stored: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the latest ``incoming`` versions to upsert and the current ``stored`` versions that they supersede.

    Versions that are already stored, or older than a stored one, are in neither result. ``stored`` needs only ``id``,
    ``updated_at`` and ``correction_id``; the superseded versions are returned with all of its columns.
    """
    latest_incoming = materialize(get_latest_versions(incoming))
    precedence = struct("updated_at", "correction_id")
    latest_stored = get_latest_versions(filter_by_batch_ids(stored, latest_incoming))
    latest_stored = latest_stored.select(
        "id", precedence.alias("to_beat"), struct("*").alias("holder")
    )
    is_newer = isnull("holder") | (precedence > col("to_beat"))
    changes = materialize(
        latest_incoming.join(latest_stored, "id", "left")
        .filter(is_newer)
        .drop("to_beat")
    )
    return changes.drop("holder"), changes.filter(isnotnull("holder")).select(
        "holder.*"
    )


def filter_by_batch_ids(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter a large ``stored`` table to the rows whose id appears in ``batch``.

    Ids tend to increase over time, so range predicates built from the batch enable data skipping, even between a
    very old id and the newest. Spark then broadcasts the ids if there are few, which avoids shuffling the table.
    """
    id_ranges = batch.groupBy(id_range_bucket()).agg(F.min("id"), F.max("id")).collect()
    range_predicate = " OR ".join(
        f"id >= {min_id} AND id <= {max_id}"
        for _, min_id, max_id in id_ranges
        if min_id is not None
    )
    return stored.filter(range_predicate or "false").join(
        batch.select("id"), "id", "semi"
    )


def id_range_bucket() -> Column:
    """Return the bucket of a row's id range. Bucket numbers wrap around to cap the bucket count for sparse ids."""
    return pmod(shiftright("id", _ID_RANGE_BITS), lit(_ID_RANGES))


def drop_tombstones(latest_versions: DataFrame) -> DataFrame:
    """Return the sales whose latest version is not a delete, with that version's timestamp."""
    return latest_versions.filter(~col("is_deleted")).select(
        *SALE_STATE_COLUMNS, "updated_at"
    )
