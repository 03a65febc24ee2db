-- Profit by month and category, rebuilt in full from the last delivery of every sale.
SELECT strftime(sale_date, '%Y-%m') AS month,
       category,
       count(*) AS transaction_count,
       count(DISTINCT customer_id) AS unique_customers,
       sum(total)::DOUBLE AS revenue,
       sum(cost)::DOUBLE AS total_cogs,
       sum(total - cost)::DOUBLE AS profit,
       100 * profit / nullif(revenue, 0) AS margin_pct
FROM (
    SELECT *, total_sale::DECIMAL(18, 2) AS total, cogs::DECIMAL(18, 2) * quantity AS cost
    FROM retail_sales
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
)
GROUP BY month, category
