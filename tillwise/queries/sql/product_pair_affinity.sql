-- The pairs of products that share at least three baskets.
WITH items AS (
    SELECT DISTINCT (customer_id, sale_date, sale_time) AS basket, product_id
    FROM retail_sales
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL AND sale_time IS NOT NULL AND product_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) AS baskets_both,
       count(*) / (SELECT count(DISTINCT basket) FROM items) AS support,
       count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) AS lift
FROM counted AS a
JOIN counted AS b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 3
