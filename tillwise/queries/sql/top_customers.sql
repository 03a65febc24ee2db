-- The ten customers who spent the most.
SELECT customer_id,
       count(*) AS transaction_count,
       sum(total_sale::DECIMAL(18, 2))::DOUBLE AS total_spent,
       avg(total_sale::DECIMAL(18, 2)) AS avg_per_transaction,
       string_agg(DISTINCT category, ', ' ORDER BY category) AS categories_bought
FROM retail_sales
GROUP BY customer_id
ORDER BY total_spent DESC NULLS LAST, customer_id NULLS LAST
LIMIT 10
