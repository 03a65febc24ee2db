-- Products ranked by revenue, in the classes that bring its first 80%, the next 15% and the rest.
SELECT product_id,
       total::DOUBLE AS revenue,
       row_number() OVER best_first AS revenue_rank,
       100 * (sum(total) OVER best_first)::DOUBLE / (sum(total) OVER ())::DOUBLE AS cumulative_share_pct,
       CASE WHEN sum(total) OVER best_first - total < 0.80 * sum(total) OVER () THEN 'A'
            WHEN sum(total) OVER best_first - total < 0.95 * sum(total) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT product_id, sum(total_sale::DECIMAL(18, 2)) AS total FROM retail_sales GROUP BY ALL)
WHERE product_id IS NOT NULL AND total > 0
WINDOW best_first AS (ORDER BY total DESC, product_id)
