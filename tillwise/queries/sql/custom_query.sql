-- Per category, the customers who spent more there than its mean customer.
SELECT category,
       count(*) AS customers,
       avg(spend) AS avg_spend,
       count(*) FILTER (is_above) AS above_average,
       coalesce(sum(spend) FILTER (is_above), 0)::DOUBLE AS above_average_revenue
FROM (
    SELECT category, sum(total_sale::DECIMAL(18, 2)) AS spend,
           spend * count(*) OVER peers > sum(spend) OVER peers AS is_above
    FROM retail_sales
    WHERE customer_id IS NOT NULL AND total_sale IS NOT NULL
    GROUP BY category, customer_id
    WINDOW peers AS (PARTITION BY category)
)
GROUP BY category
