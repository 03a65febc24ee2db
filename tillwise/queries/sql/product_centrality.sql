-- Twenty iterations of PageRank, with links weighted by shared baskets.
WITH RECURSIVE items AS (
    SELECT DISTINCT (customer_id, sale_date, sale_time) AS basket, product_id
    FROM retail_sales
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL AND sale_time IS NOT NULL AND product_id IS NOT NULL
),
links AS (
    SELECT a.product_id, b.product_id AS partner_id,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM items AS a
    JOIN items AS b ON a.basket = b.basket AND a.product_id <> b.product_id
    GROUP BY 1, 2
),
even_share AS (SELECT 1 / nullif(count(DISTINCT product_id), 0) FROM links),
ranks AS (
    SELECT product_id, 0 AS iteration, count(*) AS linked_products, (FROM even_share) AS centrality
    FROM links
    GROUP BY product_id
    UNION ALL
    SELECT partner_id, iteration + 1, count(*), 0.15 * (FROM even_share) + 0.85 * sum(centrality * share)
    FROM ranks
    JOIN links USING (product_id)
    WHERE iteration < 20
    GROUP BY partner_id, iteration
)
SELECT product_id, linked_products, centrality FROM ranks WHERE iteration = 20
