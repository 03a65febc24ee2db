-- The figures of every Monday-to-Sunday week.
WITH sales AS (
    SELECT *, date_trunc('week', sale_date)::DATE AS week_start,
           min(sale_date) OVER (PARTITION BY customer_id) AS first_purchase
    FROM (SELECT *, total_sale::DECIMAL(18, 2) AS total, cogs::DECIMAL(18, 2) * quantity AS cost FROM retail_sales)
    WHERE sale_date IS NOT NULL
),
weeks AS (
    SELECT week_start,
           count(*) AS transactions,
           sum(total)::DOUBLE AS total_revenue,
           avg(total) AS average_order_value,
           sum(total - cost)::DOUBLE AS profit,
           count(DISTINCT customer_id) AS unique_customers,
           count(DISTINCT customer_id) FILTER (sale_date = first_purchase) AS new_customers
    FROM sales
    GROUP BY ALL
),
leaders AS (
    SELECT week_start, category AS top_category
    FROM sales
    WHERE category IS NOT NULL AND total IS NOT NULL
    GROUP BY week_start, category
    QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY sum(total) DESC, category) = 1
)
SELECT weeks.*, top_category,
       100 * (weeks.total_revenue - previous.total_revenue) / nullif(previous.total_revenue, 0)
           AS revenue_change_pct
FROM weeks
LEFT JOIN leaders USING (week_start)
LEFT JOIN weeks AS previous ON previous.week_start = weeks.week_start - 7
