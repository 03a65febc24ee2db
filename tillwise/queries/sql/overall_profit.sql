-- Total revenue, cost, gross profit and margin.
SELECT sum(total)::DOUBLE AS total_revenue,
       sum(cost)::DOUBLE AS total_cogs,
       sum(total - cost)::DOUBLE AS total_profit,
       100 * total_profit / nullif(total_revenue, 0) AS overall_margin_pct,
       avg(total - cost) AS avg_profit_per_transaction,
       count(*) AS total_transactions
FROM (SELECT *, total_sale::DECIMAL(18, 2) AS total, cogs::DECIMAL(18, 2) * quantity AS cost FROM retail_sales)
