-- Each category's monthly revenue against the month and the year before.
WITH months AS (
    SELECT category, date_trunc('month', sale_date) AS start, sum(total_sale::DECIMAL(18, 2)) AS total
    FROM retail_sales
    WHERE sale_date IS NOT NULL AND total_sale IS NOT NULL
    GROUP BY ALL
)
SELECT m.category,
       strftime(m.start, '%Y-%m') AS month,
       m.total::DOUBLE AS revenue,
       pm.total::DOUBLE AS revenue_prev_month,
       py.total::DOUBLE AS revenue_prev_year,
       CASE WHEN pm.total > 0 THEN 100 * (m.total - pm.total)::DOUBLE / pm.total::DOUBLE END AS mom_pct,
       CASE WHEN py.total > 0 THEN 100 * (m.total - py.total)::DOUBLE / py.total::DOUBLE END AS yoy_pct,
       (sum(m.total) OVER (PARTITION BY m.category, year(m.start) ORDER BY m.start))::DOUBLE AS revenue_ytd
FROM months AS m
LEFT JOIN months AS pm ON pm.category IS NOT DISTINCT FROM m.category AND pm.start = m.start - INTERVAL 1 MONTH
LEFT JOIN months AS py ON py.category IS NOT DISTINCT FROM m.category AND py.start = m.start - INTERVAL 1 YEAR
