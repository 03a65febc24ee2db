-- The customers who bought within 1, 30 and 90 days of every day.
WITH visits AS (
    SELECT DISTINCT customer_id, sale_date
    FROM retail_sales
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM visits
)
SELECT calendar_date,
       count(DISTINCT customer_id) FILTER (sale_date = calendar_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (sale_date > calendar_date - 30) AS active_30d,
       count(DISTINCT customer_id) AS active_90d
FROM calendar
LEFT JOIN visits ON sale_date BETWEEN calendar_date - 89 AND calendar_date
GROUP BY ALL
