"""Co-purchase analysis: product pair affinity, product groups and centrality."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillwise.operators.baskets import Baskets
from tillwise.operators.graphs import connected_components, flow_along
from tillwise.operators.joins import Lookup, fits_broadcast, lookup_join
from tillwise.sources.workspace import discard, materialize

_ITERATIONS_PER_CHECKPOINT = 4


def product_pair_affinity(baskets: Baskets, min_shared: int = 3) -> DataFrame:
    """Compute support and lift for product pairs that co-occur in at least ``min_shared`` baskets."""
    total_baskets = lit(float(baskets.count()))
    shared_baskets = col("baskets_both")
    pairs = baskets.frequent_pairs(min_shared).toDF(
        "product_a", "product_b", "baskets_a", "baskets_b", "baskets_both"
    )
    return pairs.withColumns(
        {
            "support": shared_baskets / total_baskets,
            "lift": shared_baskets
            * total_baskets
            / col("baskets_a")
            / col("baskets_b"),
        }
    )


def product_groups(
    baskets: Baskets, min_shared: int = 3, min_overlap_pct: int = 5
) -> DataFrame:
    """Group products by connected component of the co-purchase graph.

    Two products have an edge if they share at least ``min_shared`` baskets and their Jaccard similarity is at
    least ``min_overlap_pct`` percent. The group ID is the lowest product ID in the group.
    """
    edges = baskets.frequent_pairs(min_shared, min_overlap_pct).select(
        "product_id", "partner_id"
    )
    non_root_members = connected_components(edges).toDF("product_id", "group_id")
    groups = non_root_members.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members = lookup_join(non_root_members, groups, "group_id").unionByName(
        groups.withColumn("product_id", col("group_id"))
    )
    return baskets.per_product.join(members, "product_id", "left").select(
        "product_id",
        coalesce("group_id", "product_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def product_centrality(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for products, with edges weighted by the number of shared baskets.

    In each iteration a product splits its rank evenly across its co-occurrences in all baskets. Bulk baskets
    use a hub node instead of pairwise edges: every member contributes to the hub and receives the hub's total,
    and a negative self-loop cancels its own contribution.
    """
    products = materialize(
        baskets.per_product.join(baskets.partner_counts(), "product_id").drop("baskets")
    )
    can_broadcast = fits_broadcast(products)
    uniform_rank = 1 / max(products.count(), 1)

    def normalize_weights(weighted_edges: DataFrame) -> DataFrame:
        """Divide each edge weight by the total outgoing weight of its source product."""
        edges_with_totals = Lookup(
            weighted_edges.toDF("product_id", "target", "weight"),
            ["product_id"],
            can_broadcast,
        ).join(products, "inner")
        return edges_with_totals.selectExpr(
            "product_id AS source", "target", "weight / companions AS weight"
        )

    with ExitStack() as stack:
        edges, bulk = baskets.ordinary_links, baskets.bulk
        if bulk is not None:
            self_loop_weights = bulk.groupBy("product_id").agg(
                F.sum("copies").alias("copies")
            )
            edges = edges.union(
                self_loop_weights.selectExpr("product_id", "product_id", "-copies")
            )
            propagate_to_hubs = stack.enter_context(
                flow_along(
                    normalize_weights(bulk.select("product_id", "basket", "copies")),
                    can_broadcast,
                )
            )
            hub_edges = bulk.selectExpr(
                "basket AS source", "product_id AS target", "1 AS weight"
            )
            propagate_from_hubs = stack.enter_context(
                flow_along(hub_edges, fits_broadcast(bulk.groupBy("basket").count()))
            )
        propagate_to_partners = stack.enter_context(
            flow_along(normalize_weights(edges), can_broadcast)
        )

        ranks = last_checkpoint = products.select(
            col("product_id").alias("node"), lit(uniform_rank).alias("value")
        )
        for remaining in reversed(range(iterations)):
            contributions = propagate_to_partners(ranks)
            if bulk is not None:
                contributions = contributions.union(
                    propagate_from_hubs(propagate_to_hubs(ranks))
                )
                contributions = contributions.groupBy("node").agg(
                    F.sum("value").alias("value")
                )
            ranks = contributions.withColumn(
                "value", (1 - damping) * uniform_rank + damping * col("value")
            )
            if not can_broadcast or remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                ranks = materialize(ranks)
                discard(last_checkpoint)
                last_checkpoint = ranks
    degrees = products.select("product_id", col("partners").alias("linked_products"))
    return degrees.join(ranks.toDF("product_id", "centrality"), "product_id")
