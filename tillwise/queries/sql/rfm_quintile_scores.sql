-- Scores from the share of customers who do strictly worse.
SELECT customer_id,
       DATE '2024-12-31' - max(sale_date) AS recency_days,
       count(*) AS frequency,
       sum(total_sale::DECIMAL(18, 2))::DOUBLE AS monetary,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS monetary_score
FROM retail_sales
WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL AND total_sale IS NOT NULL
GROUP BY customer_id
