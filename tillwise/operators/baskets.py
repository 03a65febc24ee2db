"""Market baskets and exact product co-occurrence counts.

A basket is the set of products that one customer bought at one date and time. Pair enumeration is quadratic
in basket size, so baskets are handled in size tiers:

* Ordinary baskets have a bounded row count. Each is stored as an array and its pairs are enumerated directly.
* Bulk baskets keep one row per product and are paired with a block join distributed across the cluster.
  Identical bulk baskets are deduplicated and stored with a copy count.
* Huge baskets are the largest bulk baskets. Each product's largest few are excluded from pair enumeration; their
  counts are added afterwards by looking up candidate pairs found in other baskets.

No basket is dropped or truncated, and the size thresholds do not affect results.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import Lookup, fits_broadcast, lookup_join, union_all
from tillwise.operators.ranking import top_per_group
from tillwise.session import get_shuffle_partitions
from tillwise.sources.workspace import materialize

MAX_ORDINARY_ROWS = 100
# Below this many products, enumerating a basket's pairs is cheaper than looking them up.
MIN_HUGE_BASKET_SIZE = 1000

_VISIT_KEYS = ("customer_id", "sale_date", "sale_time")
_PAIR_KEYS = ["product_id", "partner_id"]
_ITEM_KEYS = ["basket", "product_id"]
_PARTNER_KEYS = ["basket", "partner_id"]
_PRODUCTS_PER_BLOCK = 500


@dataclass(frozen=True)
class Baskets:
    """The baskets in a sales table, split by size.

    ``ordinary`` has one row per ``basket`` with its ``products``. ``bulk`` has the columns ``basket``,
    ``product_id``, ``basket_size`` and ``copies``, and is ``None`` if there are no bulk baskets.
    """

    ordinary: DataFrame
    bulk: DataFrame | None
    min_huge_size: int = MIN_HUGE_BASKET_SIZE

    @classmethod
    def of(
        cls,
        sales: DataFrame,
        max_ordinary_rows: int = MAX_ORDINARY_ROWS,
        min_huge_size: int = MIN_HUGE_BASKET_SIZE,
    ) -> "Baskets":
        items = filter_not_null(sales, *_VISIT_KEYS, "product_id").select(
            *_VISIT_KEYS, "product_id"
        )
        bulk_visits = materialize(
            items.groupBy(*_VISIT_KEYS)
            .count()
            .filter(col("count") > max_ordinary_rows)
            .drop("count")
        )
        bulk = None
        if not bulk_visits.isEmpty():
            visit_lookup = Lookup(items, _VISIT_KEYS, fits_broadcast(bulk_visits))
            items = visit_lookup.join(bulk_visits, "anti")
            bulk_items = visit_lookup.join(bulk_visits, "semi").select(
                struct(*_VISIT_KEYS).alias("basket"), "product_id"
            )
            bulk = _deduplicate_baskets(
                bulk_items.distinct().withColumn("copies", lit(1))
            )
        return cls(_collect_product_arrays(items, *_VISIT_KEYS), bulk, min_huge_size)

    def count(self) -> int:
        """Return the total number of baskets."""
        if self.bulk is None:
            return self.ordinary.count()
        return (
            self.ordinary.count()
            + self.bulk.select("basket", "copies")
            .distinct()
            .agg(F.sum("copies"))
            .first()[0]
        )

    @cached_property
    def per_product(self) -> DataFrame:
        """Basket count (``baskets``) and total co-occurrence count (``companions``) per product."""
        items = self.ordinary.selectExpr(
            "explode(products) AS product_id", "size(products) AS basket_size"
        )
        items = items.withColumn("copies", lit(1))
        if self.bulk is not None:
            items = items.unionByName(self.bulk.drop("basket"))
        cooccurrence_count = F.sum((col("basket_size") - 1) * col("copies")).alias(
            "companions"
        )
        return materialize(
            items.groupBy("product_id").agg(
                F.sum("copies").alias("baskets"), cooccurrence_count
            )
        )

    @cached_property
    def ordinary_links(self) -> DataFrame:
        """Ordinary basket count (``shared``) per ``product_id`` and ``partner_id`` pair, in both directions."""
        return add_reversed_pairs(materialize(self._count_pairs(bulk=None)))

    def frequent_pairs(self, min_shared: int, min_overlap_pct: int = 0) -> DataFrame:
        """Return pairs ``product_id < partner_id`` that co-occur in at least ``min_shared`` baskets (``shared``).

        Their Jaccard similarity must also be at least ``min_overlap_pct`` percent. ``baskets`` and ``partner_baskets``
        hold each product's basket count. Infrequent products are pruned before pairing, and bulk basket pairs whose
        counts differ too much to qualify are filtered out before the shuffle.
        """
        frequent_products = self.per_product.filter(
            col("baskets") >= min_shared
        ).select("product_id", "baskets")
        pairs = materialize(
            self._only(frequent_products)._frequent_pairs(min_shared, min_overlap_pct)
        )
        pair_stats = lookup_join(pairs, frequent_products, "product_id")
        pair_stats = lookup_join(
            pair_stats,
            frequent_products.toDF("partner_id", "partner_baskets"),
            "partner_id",
        )
        union_size = col("baskets") + col("partner_baskets") - col("shared")
        similar_pairs = pair_stats.filter(
            100 * col("shared") >= min_overlap_pct * union_size
        )
        return similar_pairs.select(*_PAIR_KEYS, "baskets", "partner_baskets", "shared")

    def partner_counts(self) -> DataFrame:
        """Count each product's ``partners``: the distinct other products it shares at least one basket with.

        Products in exactly the same bulk baskets have the same bulk partners, so one representative is used per group.
        Its largest bulk basket is counted by size, so only partners outside that basket need to be enumerated.
        """
        if self.bulk is None:
            return self.ordinary_links.groupBy("product_id").agg(
                F.count("*").alias("partners")
            )
        fingerprints = self.bulk.groupBy("product_id").agg(
            _fingerprint("basket").alias("kind")
        )
        representatives = fingerprints.groupBy("kind").agg(
            F.min("product_id").alias("leader"), F.count("*").alias("alike")
        )
        representative_map = materialize(
            lookup_join(fingerprints, materialize(representatives), "kind").drop("kind")
        )
        items = materialize(
            lookup_join(
                self.bulk,
                representative_map.filter("product_id = leader"),
                "product_id",
                how="inner",
            )
        )
        basket_sizes = items.groupBy("basket").agg(
            F.count("*").alias("basket_size"), F.sum("alike").alias("products")
        )
        items = materialize(
            lookup_join(items.drop("basket_size"), basket_sizes, "basket")
        )

        largest_baskets = materialize(
            top_per_group(items, ["product_id"], [desc("basket_size"), "basket"])
        )
        largest_basket_keys = largest_baskets.select(*_ITEM_KEYS)
        partners = items.select("basket", col("product_id").alias("partner_id"))
        bulk_pairs = _pair_bulk_items(
            items.join(largest_baskets, _ITEM_KEYS, "anti"), items, "alike"
        ).select(*_PAIR_KEYS, "partner_alike")
        bulk_pairs = materialize(bulk_pairs.distinct())
        pairs_outside_largest = lookup_join(
            bulk_pairs, largest_basket_keys, "product_id"
        ).join(partners, _PARTNER_KEYS, "anti")
        bulk_partner_counts = (
            pairs_outside_largest.selectExpr(
                "product_id AS leader", "partner_alike AS partners"
            )
            .union(largest_baskets.selectExpr("product_id", "products - 1"))
            .groupBy("leader")
            .agg(F.sum("partners").alias("partners"))
        )

        edges = self.ordinary_links.withColumn("own_id", col("product_id"))
        for join_key in _PAIR_KEYS:
            edges = lookup_join(
                edges,
                representative_map.selectExpr(f"product_id AS {join_key}", "leader"),
                join_key,
            )
            edges = edges.drop(join_key).withColumnRenamed("leader", join_key)
        edges_outside_largest = lookup_join(
            materialize(edges), largest_basket_keys, "product_id"
        ).join(partners, _PARTNER_KEYS, "anti")
        return (
            edges_outside_largest.join(bulk_pairs, _PAIR_KEYS, "anti")
            .selectExpr("own_id AS product_id", "1 AS partners")
            .union(
                lookup_join(
                    representative_map, materialize(bulk_partner_counts), "leader"
                ).select("product_id", "partners")
            )
            .groupBy("product_id")
            .agg(F.sum("partners").alias("partners"))
            .filter(col("partners") > 0)
        )

    def _only(self, products: DataFrame) -> "Baskets":
        """Filter basket contents to ``products``. Bulk rows also gain that table's other columns."""
        items = self.ordinary.filter(size("products") > 1).select(
            "basket", explode("products").alias("product_id")
        )
        ordinary = _collect_product_arrays(
            lookup_join(items, products, "product_id", how="semi"), "basket"
        )
        if self.bulk is None:
            return Baskets(ordinary, None)
        bulk = lookup_join(
            self.bulk.drop("basket_size"), products, "product_id", how="inner"
        )
        return Baskets(ordinary, _deduplicate_baskets(bulk), self.min_huge_size)

    def _frequent_pairs(self, min_shared: int, min_overlap_pct: int) -> DataFrame:
        """Find frequent pairs by prefix filtering, deferring each product's largest huge baskets.

        Fewer than ``min_shared`` baskets, including copies, are deferred per product, so every frequent pair still
        co-occurs in a remaining basket. The deferred baskets are then checked only for those candidate pairs.
        """
        is_deferrable = (col("basket_size") >= self.min_huge_size) & (
            col("copies") < min_shared
        )
        huge_baskets = None if self.bulk is None else self.bulk.filter(is_deferrable)
        if huge_baskets is None or huge_baskets.isEmpty():
            return self._count_pairs(self.bulk, min_overlap_pct).filter(
                col("shared") >= min_shared
            )
        exploded_copies = huge_baskets.withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        )
        largest_baskets = top_per_group(
            exploded_copies,
            ["product_id"],
            [desc("basket_size"), "basket", "copy"],
            min_shared - 1,
        )
        deferred_items = materialize(largest_baskets.filter("copy = copies"))
        candidate_pairs = materialize(
            self._count_pairs(
                self.bulk.join(deferred_items, _ITEM_KEYS, "anti"), min_overlap_pct
            )
        )
        basket_list = collect_list(struct("basket", "copies")).alias("aside")
        deferred_by_product = materialize(
            deferred_items.groupBy("product_id").agg(basket_list)
        )
        pairs_to_verify = union_all(
            lookup_join(
                candidate_pairs,
                deferred_by_product.withColumnRenamed("product_id", join_key),
                join_key,
                how="inner",
            ).select(*_PAIR_KEYS, "shared", inline("aside"))
            for join_key in _PAIR_KEYS
        )
        updated_counts = (
            pairs_to_verify.distinct()
            .join(huge_baskets, _ITEM_KEYS, "semi")
            .join(
                huge_baskets.select(*_ITEM_KEYS).toDF(*_PARTNER_KEYS),
                _PARTNER_KEYS,
                "semi",
            )
            .groupBy(*_PAIR_KEYS)
            .agg((F.max("shared") + F.sum("copies")).alias("shared"))
        )
        frequent_pairs = candidate_pairs.unionByName(updated_counts).filter(
            col("shared") >= min_shared
        )
        return frequent_pairs.groupBy(*_PAIR_KEYS).agg(F.max("shared").alias("shared"))

    def _count_pairs(
        self, bulk: DataFrame | None, min_overlap_pct: int = 0
    ) -> DataFrame:
        """Count co-occurrences per pair ``product_id < partner_id`` in ordinary baskets and the given ``bulk`` rows."""
        items = self.ordinary.withColumn("product_id", explode("products"))
        cooccurrences = items.selectExpr(
            "product_id", "explode(products) AS partner_id", "1L AS copies"
        )
        cooccurrences = cooccurrences.filter(col("product_id") < col("partner_id"))
        if bulk is not None:
            count_columns = ("baskets", "partner_baskets")
            has_similar_counts = 100 * least(
                *count_columns
            ) >= min_overlap_pct * greatest(*count_columns)
            bulk_pairs = _pair_bulk_items(bulk, None, "baskets").filter(
                has_similar_counts
            )
            cooccurrences = cooccurrences.union(
                bulk_pairs.select(least(*_PAIR_KEYS), greatest(*_PAIR_KEYS), "copies")
            )
        return cooccurrences.groupBy(*_PAIR_KEYS).agg(F.sum("copies").alias("shared"))


def add_reversed_pairs(pairs: DataFrame) -> DataFrame:
    """Return product pair counts in both directions."""
    return pairs.union(pairs.select("partner_id", "product_id", "shared"))


def _collect_product_arrays(items: DataFrame, *keys: str) -> DataFrame:
    baskets = items.groupBy(*keys).agg(collect_set("product_id").alias("products"))
    return materialize(
        baskets.select(monotonically_increasing_id().alias("basket"), "products")
    )


def _fingerprint(column: str) -> Column:
    """Aggregate a set of distinct values in ``column`` into an order-independent 128-bit hash."""
    return struct(
        *(
            bit_xor(xxhash64(lit(half), column)).alias(half)
            for half in ("upper", "lower")
        )
    )


def _deduplicate_baskets(items: DataFrame) -> DataFrame:
    """Deduplicate baskets with identical products, summing their ``copies`` and adding ``basket_size``."""
    items = materialize(items)
    unique_baskets = (
        items.groupBy("basket", "copies")
        .agg(
            F.count("*").alias("basket_size"),
            _fingerprint("product_id").alias("content"),
        )
        .groupBy("basket_size", "content")
        .agg(F.min("basket").alias("basket"), F.sum("copies").alias("copies"))
    )
    return materialize(
        lookup_join(
            items.drop("copies"),
            materialize(unique_baskets.drop("content")),
            "basket",
            how="inner",
        )
    )


def _pair_bulk_items(
    items: DataFrame, partners: DataFrame | None, extra_column: str
) -> DataFrame:
    """Pair bulk ``items`` with ``partners`` in the same basket, joining in blocks of a few hundred products per side.

    If ``partners`` is ``None``, the items are self-joined and each pair appears once, in either order. Both sides
    retain ``extra_column``, with the partner's prefixed by ``partner_``.
    """
    num_blocks = ceil(col("basket_size") / _PRODUCTS_PER_BLOCK)
    block_id = pmod(xxhash64("product_id"), num_blocks)
    first_block = lit(0)
    last_block = num_blocks - 1
    pair_filter = col("product_id") != col("partner_id")
    column_blocks = row_blocks = sequence(first_block, last_block)
    if partners is None:
        partners = items
        column_blocks = sequence(block_id, last_block)
        row_blocks = sequence(first_block, block_id)
        pair_filter = (col("row") < col("column")) | (
            col("product_id") < col("partner_id")
        )
    left = items.select(
        *_ITEM_KEYS,
        "copies",
        extra_column,
        block_id.alias("row"),
        explode(column_blocks).alias("column"),
    )
    right = partners.select(*_ITEM_KEYS, extra_column, explode(row_blocks), block_id)
    right = right.toDF(*_PARTNER_KEYS, f"partner_{extra_column}", "row", "column")
    # The join output is much larger than its input, so fix the partition count to prevent AQE coalescing.
    join_keys = ["basket", "row", "column"]
    num_partitions = get_shuffle_partitions(items.sparkSession)
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys).hint("merge"), join_keys)
        .filter(pair_filter)
    )
