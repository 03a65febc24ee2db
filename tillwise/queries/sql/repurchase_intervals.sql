-- The days between a customer's purchases from one category.
SELECT category,
       count(DISTINCT customer_id) AS repeat_customers,
       count(*) AS intervals,
       avg(days) AS avg_days,
       quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.9) AS p90_days
FROM (
    SELECT customer_id, category,
           sale_date - lag(sale_date) OVER (PARTITION BY customer_id, category ORDER BY sale_date) AS days
    FROM retail_sales
    WHERE customer_id IS NOT NULL AND category IS NOT NULL AND sale_date IS NOT NULL
      AND coalesce(is_refund, total_sale < 0) IS NOT TRUE
    GROUP BY customer_id, category, sale_date
)
WHERE days IS NOT NULL
GROUP BY ALL
