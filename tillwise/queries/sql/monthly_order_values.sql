-- The number, size and value of each month's orders.
SELECT strftime(sale_date, '%Y-%m') AS month,
       count(*) AS orders,
       avg(lines) AS avg_lines,
       avg(cents) / 100 AS avg_order_value,
       quantile_cont(cents, 0.5) / 100 AS median_order_value,
       quantile_cont(cents, 0.9) / 100 AS p90_order_value
FROM (
    SELECT sale_date, count(*) AS lines, sum(round(total_sale * 100)) AS cents
    FROM retail_sales
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL AND sale_time IS NOT NULL AND total_sale IS NOT NULL
      AND NOT coalesce(is_refund, total_sale < 0)
    GROUP BY customer_id, sale_date, sale_time
)
GROUP BY ALL
ORDER BY month
