-- The products that chains of strong links connect.
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner_id
    FROM {{product_pair_affinity}}
    WHERE 20 * baskets_both >= baskets_a + baskets_b - baskets_both
),
reached AS (
    SELECT product_id, product_id AS origin
    FROM retail_sales
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL AND sale_time IS NOT NULL AND product_id IS NOT NULL
    UNION
    SELECT partner_id, origin FROM reached JOIN links USING (product_id) WHERE origin < partner_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY ALL)
