-- The seconds from each sale to its arrival, per month.
SELECT strftime(sale_date, '%Y-%m') AS month,
       count(*) AS deliveries,
       100 * avg((received_at::DATE > sale_date)::INTEGER) AS late_pct,
       quantile_cont(delay, 0.5) AS median_seconds,
       quantile_cont(delay, 0.95) AS p95_seconds,
       quantile_cont(delay, 0.99) AS p99_seconds,
       max(delay) AS max_seconds
FROM (
    SELECT *, trunc((epoch_us(received_at) - epoch_us(sale_date + try_cast(sale_time AS TIME))) / 1e6) AS delay
    FROM retail_sales
    WHERE sale_date IS NOT NULL AND regexp_full_match(sale_time, '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
)
GROUP BY ALL
ORDER BY month
