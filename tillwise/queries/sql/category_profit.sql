-- Revenue, cost, profit and margin per category.
SELECT category,
       sum(total)::DOUBLE AS revenue,
       sum(cost)::DOUBLE AS total_cogs,
       sum(total - cost)::DOUBLE AS profit,
       100 * profit / nullif(revenue, 0) AS margin_pct,
       avg(total - cost) AS avg_profit_per_transaction,
       count(*) AS transaction_count
FROM (SELECT *, total_sale::DECIMAL(18, 2) AS total, cogs::DECIMAL(18, 2) * quantity AS cost FROM retail_sales)
GROUP BY category
ORDER BY profit DESC NULLS LAST, category NULLS LAST
