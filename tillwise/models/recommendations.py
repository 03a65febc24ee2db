"""Top-N product recommendations for each customer.

A product's score is its popularity plus the stronger of two personalized signals:

* category affinity (``taste``): its popularity within its category, times the customer's product count there;
* co-purchase strength (``company``): how often it shares other people's baskets with the customer's products.

The exact top products are found without scoring every product for every customer. A product with no co-purchase
signal can only qualify near the top of a popularity ranking (``shelf``), either for one category or for all
products. Since purchased products are excluded, each ranking only needs scanning to a depth of the customer's
product count in it plus the number of recommendations. Co-occurrences are counted exactly, regardless of basket
size; see :mod:`tillwise.operators.baskets` for the cost with bulk baskets.

The resulting candidates have many times more rows than the sales. Their count is estimated before they are
generated, so that partition sizes stay bounded.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillwise.operators.baskets import Baskets, add_reversed_pairs
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import lookup_join, union_all
from tillwise.operators.ranking import top_per_group, with_running_totals
from tillwise.operators.series import repeat_rows
from tillwise.session import run_concurrently, estimate_num_partitions
from tillwise.sources.workspace import materialize

_ALL_PRODUCTS = "all"

# Skew threshold: few customers have more products than this. It only affects how rows are routed, not the results.
_MAX_TYPICAL_PRODUCTS = 1000


@dataclass(frozen=True)
class ScoringConfig:
    """Weights and thresholds for scoring products."""

    # Global popularity is weighted as this many of the customer's own purchases.
    popularity_weight: float = 15
    # Minimum shared basket count and strength for a co-purchase pair. A product's strengths sum to at most 1,
    # so it has no more than 1 / min_strength related products.
    min_shared_baskets: int = 3
    min_strength: float = 0.02
    # Pseudocount of baskets with no co-purchases, which shrinks the strengths of rarely sold products.
    prior_baskets: int = 10


@dataclass(frozen=True)
class _Candidates:
    """Candidate customer-product ``rows`` and their estimated count."""

    rows: DataFrame
    size: int


def _get_purchase_history(
    sales: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Return the sales up to ``cutoff`` and their distinct customer-product pairs."""
    history = filter_not_null(sales, "customer_id", "product_id").filter(
        col("sale_date") <= cutoff
    )
    return history, materialize(history.select("customer_id", "product_id").distinct())


def recommend_products(
    sales: DataFrame,
    cutoff: date,
    offers: int = 5,
    rules: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Recommend the top ``offers`` unpurchased products per customer, using only sales up to ``cutoff``."""
    history, owned = _get_purchase_history(sales, cutoff)
    steps = [
        partial(_rank_products_by_popularity, history, owned),
        partial(_compute_co_purchase_pairs, history, rules),
    ]
    rankings, pairs = run_concurrently(sales.sparkSession, steps)
    products = rankings.filter(col("shelf") != _ALL_PRODUCTS)
    owned_counts = materialize(
        _join_product_buyers(
            owned, products.select("product_id", "shelf"), 2 * owned.count()
        )
        .withColumn("shelf", explode(array("shelf", lit(_ALL_PRODUCTS))))
        .groupBy("customer_id", "shelf")
        .agg(count("*").alias("owned"))
    )
    popular = _get_popular_candidates(owned_counts, rankings, offers)
    co_purchased = _get_co_purchase_candidates(
        owned, _collect_related_products(pairs, products), products
    )
    category_affinity = when(
        col("shelf") != _ALL_PRODUCTS, col("owned") * col("shelf_share")
    )
    candidates = union_all(
        [popular.rows.withColumn("taste", category_affinity), co_purchased.rows]
    )
    personalized_score = greatest(
        F.max("taste"), F.sum("strength").cast("double"), lit(0.0)
    )
    score = rules.popularity_weight * F.max("popularity") + personalized_score
    return _select_top_new_products(
        _Candidates(candidates, popular.size + co_purchased.size),
        owned,
        owned_counts,
        score,
        offers,
    )


def _join_product_buyers(
    owned: DataFrame, per_product: DataFrame, estimated_rows: int
) -> DataFrame:
    """Join ``per_product`` to each product's buyers, with enough partitions for ``estimated_rows`` output rows."""
    num_partitions = estimate_num_partitions(owned.sparkSession, estimated_rows)
    return lookup_join(
        owned.repartition(num_partitions, *owned.columns),
        per_product,
        "product_id",
        how="inner",
        tasks=num_partitions,
    )


def _get_popular_candidates(
    owned_counts: DataFrame, rankings: DataFrame, offers: int
) -> _Candidates:
    """Return the top ``owned + offers`` products for each customer and ranking.

    Nearly all candidates are in the head of a ranking, which is joined separately so long rankings cause no shuffle.
    """
    depth = col("owned") + offers
    is_head = col("place") <= _MAX_TYPICAL_PRODUCTS
    estimated_rows = owned_counts.agg(F.sum(depth)).first()[0] or 0
    ranks = explode(sequence(lit(1), least(depth, lit(_MAX_TYPICAL_PRODUCTS))))
    head = owned_counts.repartition(
        estimate_num_partitions(owned_counts.sparkSession, estimated_rows),
        "customer_id",
        "shelf",
    ).withColumn("place", ranks)
    tail = repeat_rows(
        owned_counts.filter(depth > _MAX_TYPICAL_PRODUCTS), depth, "place"
    ).filter(~is_head)
    candidates = [
        lookup_join(head, rankings.filter(is_head), "shelf", "place", how="inner"),
        lookup_join(tail, rankings.filter(~is_head), "shelf", "place", how="inner"),
    ]
    return _Candidates(union_all(candidates), estimated_rows)


def _get_co_purchase_candidates(
    owned: DataFrame, related: DataFrame, products: DataFrame
) -> _Candidates:
    """Return the ``related`` products for every product that each customer has purchased."""
    per_purchase = (
        related.join(products, "product_id")
        .agg(F.sum(F.size("company") * col("popularity")))
        .first()[0]
    )
    num_purchases = owned.count()
    estimated_rows = round(num_purchases * (per_purchase or 0))
    return _Candidates(
        _join_product_buyers(owned, related, max(estimated_rows, num_purchases)).select(
            "customer_id", inline("company")
        ),
        estimated_rows,
    )


def _select_top_new_products(
    candidates: _Candidates,
    owned: DataFrame,
    owned_counts: DataFrame,
    score: Column,
    offers: int,
) -> DataFrame:
    """Select each customer's top ``offers`` unpurchased products by the aggregate ``score`` over ``candidates``.

    A typical customer is scored and ranked in one task. To limit skew, larger customers are salted by product hash
    into buckets of typical size, and only each bucket's top products reach the final ranking.
    """
    is_large = (col("shelf") == _ALL_PRODUCTS) & (col("owned") > _MAX_TYPICAL_PRODUCTS)
    bucket_counts = owned_counts.filter(is_large).select(
        "customer_id", ceil(col("owned") / _MAX_TYPICAL_PRODUCTS).alias("parts")
    )
    scored = (
        lookup_join(
            union_all([candidates.rows, owned.withColumn("is_owned", lit(True))]),
            bucket_counts,
            "customer_id",
        )
        .withColumn("part", zeroifnull(pmod(xxhash64("product_id"), "parts")))
        .repartition(
            estimate_num_partitions(
                owned.sparkSession, candidates.size + owned.count()
            ),
            "customer_id",
            "part",
        )
        .groupBy("customer_id", "part", "product_id")
        .agg(score.alias("score"), F.max("is_owned").alias("is_owned"))
        .filter(isnull("is_owned"))
    )
    sort_order = [desc("score"), "product_id"]
    top_per_bucket = top_per_group(scored, ["customer_id", "part"], sort_order, offers)
    top_per_customer = top_per_group(
        top_per_bucket, ["customer_id"], sort_order, offers, "offer_rank"
    )
    return top_per_customer.select("customer_id", "offer_rank", "product_id", "score")


def _rank_products_by_popularity(history: DataFrame, owned: DataFrame) -> DataFrame:
    """Compute each product's rank (``place``) and buyer share, both in its most frequent category and overall."""
    primary_categories = (
        history.groupBy("product_id", "category")
        .count()
        .groupBy("product_id")
        .agg(F.max(struct("count", "category"))["category"].alias("category"))
    )
    category_key = concat_ws(":", lit("category"), "category")
    buyer_counts = (
        owned.groupBy("product_id")
        .agg(count("*").alias("buyers"))
        .join(primary_categories, "product_id")
        .select(
            "product_id",
            "buyers",
            explode(array(category_key, lit(_ALL_PRODUCTS))).alias("shelf"),
        )
    )
    buyers = col("buyers")
    sort_order = [buyers.desc(), asc("product_id")]
    ranked = with_running_totals(
        buyer_counts, sort_order, {"place": lit(1), "bought": buyers}, ["shelf"]
    )
    popularity = try_divide(buyers, lit(owned.count())).alias("popularity")
    buyer_share = (buyers / col("bought_overall")).alias("shelf_share")
    return materialize(
        ranked.select("shelf", "place", "product_id", popularity, buyer_share)
    )


def _compute_co_purchase_pairs(history: DataFrame, rules: ScoringConfig) -> DataFrame:
    """Return co-purchase pairs with their ``strength``: the share of the product's baskets containing the partner.

    A product's strengths are normalized if they would sum to more than 1, so only a few pairs can be strong.
    """
    baskets = Baskets.of(history)
    frequent = baskets.frequent_pairs(rules.min_shared_baskets)
    pairs = add_reversed_pairs(
        materialize(frequent.select("product_id", "partner_id", "shared"))
    )
    scales = materialize(
        union_all([pairs, baskets.per_product])
        .groupBy("product_id")
        .agg(
            (greatest(F.sum("baskets"), F.sum("shared")) + rules.prior_baskets).alias(
                "scale"
            )
        )
    )
    # Cast to decimal so that sums of strengths are independent of row order.
    strength = (col("shared") / col("scale")).cast("decimal(7,6)")
    return (
        lookup_join(pairs, scales, "product_id")
        .withColumn("strength", strength)
        .filter(strength >= rules.min_strength)
    )


def _collect_related_products(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Collect each product's co-purchased products into a small array, with their popularity and strength."""
    related_product = struct(
        col("partner_id").alias("product_id"), "popularity", "strength"
    )
    return materialize(
        lookup_join(
            pairs,
            products.selectExpr("product_id AS partner_id", "popularity"),
            "partner_id",
        )
        .groupBy("product_id")
        .agg(collect_list(related_product).alias("company"))
    )


def recommendation_quality(
    recommendations: DataFrame, sales: DataFrame, cutoff: date, offers: int = 5
) -> DataFrame:
    """Count recommendations and ``hits``: recommended products that the customer purchased after the cutoff.

    ``hits_of_bestsellers`` is the baseline from recommending each customer's unpurchased products with the most buyers.
    """
    join_keys = ["customer_id", "product_id"]
    holdout = (
        filter_not_null(sales, *join_keys)
        .filter(col("sale_date") > cutoff)
        .select(*join_keys)
        .distinct()
    )
    holdout = materialize(holdout.withColumn("hit", lit(True)))
    metrics = recommendations.join(holdout, join_keys, "left").agg(
        count("*").alias("offers"), count("hit").alias("hits")
    )
    baseline_hits = (
        _recommend_bestsellers(_get_purchase_history(sales, cutoff)[1], offers)
        .join(holdout, join_keys)
        .agg(count("*"))
        .scalar()
    )
    return metrics.withColumn("hits_of_bestsellers", baseline_hits)


def _recommend_bestsellers(owned: DataFrame, offers: int) -> DataFrame:
    buyer_counts = owned.groupBy("product_id").count()
    ranking = with_running_totals(
        buyer_counts, [desc("count"), asc("product_id")], {"place": lit(1)}
    )
    global_key = lit(_ALL_PRODUCTS).alias("shelf")
    owned_counts = materialize(
        owned.groupBy("customer_id").agg(global_key, count("*").alias("owned"))
    )
    popular = _get_popular_candidates(
        owned_counts,
        materialize(ranking.select(global_key, "place", "product_id")),
        offers,
    )
    return _select_top_new_products(
        popular, owned, owned_counts, -F.min("place"), offers
    )
