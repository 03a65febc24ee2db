-- Shared customers, confidence and lift of every pair of categories.
WITH buyers AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS customers
    FROM (SELECT DISTINCT customer_id, category FROM retail_sales)
    WHERE customer_id IS NOT NULL AND category IS NOT NULL
)
SELECT a.category AS category_a, b.category AS category_b,
       a.customers AS customers_a, b.customers AS customers_b,
       count(*) AS customers_both,
       count(*) / a.customers AS confidence_a_to_b,
       count(*) / b.customers AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT customer_id) FROM buyers) / (a.customers * b.customers) AS lift
FROM buyers AS a
JOIN buyers AS b ON a.customer_id = b.customer_id AND a.category < b.category
GROUP BY 1, 2, 3, 4
