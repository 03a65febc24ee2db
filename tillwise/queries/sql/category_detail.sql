-- Volume, price, reach and profit per category.
SELECT category,
       count(*) AS transaction_count,
       sum(total)::DOUBLE AS total_revenue,
       avg(total) AS avg_transaction_value,
       sum(quantity)::BIGINT AS total_quantity,
       avg(quantity) AS avg_quantity_per_transaction,
       avg(price_per_unit::DECIMAL(18, 2)) AS avg_price_per_unit,
       count(DISTINCT customer_id) AS unique_customers,
       sum(total - cost)::DOUBLE AS total_profit,
       100 * total_profit / nullif(total_revenue, 0) AS profit_margin_pct
FROM (SELECT *, total_sale::DECIMAL(18, 2) AS total, cogs::DECIMAL(18, 2) * quantity AS cost FROM retail_sales)
GROUP BY category
ORDER BY total_revenue DESC NULLS LAST, category NULLS LAST
