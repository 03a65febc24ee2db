-- The Kaplan-Meier curve of the days from a customer's first purchase to their second.
WITH purchases AS (
    SELECT customer_id, sale_date, min(sale_date) OVER (PARTITION BY customer_id) AS first_day,
           max(sale_date) OVER () AS last_day
    FROM retail_sales
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL AND NOT coalesce(is_refund, total_sale < 0, false)
),
waits AS (
    SELECT min(sale_date) FILTER (sale_date > first_day) AS second_day,
           coalesce(second_day, last_day) - first_day AS days
    FROM purchases
    GROUP BY customer_id, first_day, last_day
),
steps AS (
    SELECT days, count(second_day) AS returned, count(*) - count(second_day) AS not_observed_longer,
           (SELECT count(*) FROM waits AS other WHERE other.days >= waits.days) AS waiting
    FROM waits
    GROUP BY days
)
SELECT days, waiting, returned, not_observed_longer,
       100 - 100 * product((waiting - returned) / waiting) OVER (ORDER BY days) AS returned_pct
FROM steps
ORDER BY days
