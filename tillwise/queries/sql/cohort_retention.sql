-- Each month's new customers through all later months.
WITH sales AS (
    SELECT *, date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id)) AS cohort
    FROM retail_sales
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
),
grid AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort, (SELECT max(sale_date) FROM sales))))
               AS months_since
    FROM (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
),
months AS (
    SELECT grid.*, count(DISTINCT customer_id) AS active_customers,
           coalesce(sum(total_sale::DECIMAL(18, 2)), 0) AS total
    FROM grid
    LEFT JOIN sales ON sales.cohort = grid.cohort AND date_diff('month', sales.cohort, sale_date) = months_since
    GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, months_since, cohort_size, active_customers,
       100 * active_customers / cohort_size AS retention_pct,
       total::DOUBLE AS revenue,
       (sum(total) OVER (PARTITION BY cohort ORDER BY months_since))::DOUBLE / cohort_size
           AS cumulative_revenue_per_customer
FROM months
