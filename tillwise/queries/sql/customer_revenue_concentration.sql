-- Customers ranked by spend, with the share of revenue up to each rank.
SELECT customer_id,
       spend::DOUBLE AS total_spent,
       row_number() OVER best_first AS spend_rank,
       (sum(spend) OVER best_first)::DOUBLE AS cumulative_spent,
       100 * cumulative_spent / (sum(spend) OVER ())::DOUBLE AS revenue_share_pct,
       100 * spend_rank / count(*) OVER () AS customer_share_pct
FROM (SELECT customer_id, sum(total_sale::DECIMAL(18, 2)) AS spend FROM retail_sales GROUP BY ALL)
WHERE customer_id IS NOT NULL AND spend > 0
WINDOW best_first AS (ORDER BY spend DESC, customer_id)
