-- Each category's revenue on every calendar day.
WITH dated AS (FROM retail_sales WHERE sale_date IS NOT NULL),
calendar AS (
    SELECT category,
           unnest((SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM dated))::DATE
               AS calendar_date
    FROM (SELECT DISTINCT category FROM dated)
),
days AS (
    SELECT c.category, calendar_date, count(sale_date) AS transactions,
           coalesce(sum(total_sale::DECIMAL(18, 2)), 0) AS total
    FROM calendar AS c
    LEFT JOIN dated AS s ON s.category IS NOT DISTINCT FROM c.category AND sale_date = calendar_date
    GROUP BY ALL
)
SELECT category, calendar_date, transactions,
       total::DOUBLE AS revenue,
       CASE WHEN row_number() OVER series > 6 THEN avg(total) OVER (series ROWS 6 PRECEDING) END
           AS revenue_7day_avg,
       (lag(total, 7) OVER series)::DOUBLE AS revenue_week_ago
FROM days
WINDOW series AS (PARTITION BY category ORDER BY calendar_date)
