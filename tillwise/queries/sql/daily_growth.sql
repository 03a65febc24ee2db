-- Daily revenue against the last seven trading days.
SELECT sale_date,
       takings::DOUBLE AS daily_revenue,
       sales AS daily_transactions,
       (sum(takings) OVER (days ROWS 6 PRECEDING))::DOUBLE / 7 AS revenue_7day_avg,
       (lag(takings, 7) OVER days)::DOUBLE AS revenue_week_ago
FROM (SELECT sale_date, sum(total_sale::DECIMAL(18, 2)) AS takings, count(*) AS sales FROM retail_sales GROUP BY ALL)
WINDOW days AS (ORDER BY sale_date NULLS LAST)
ORDER BY sale_date NULLS LAST
