-- Revenue, cost, profit and margin per calendar month.
SELECT strftime(sale_date, '%Y-%m') AS month,
       sum(total)::DOUBLE AS revenue,
       sum(cost)::DOUBLE AS total_cogs,
       sum(total - cost)::DOUBLE AS profit,
       100 * profit / nullif(revenue, 0) AS margin_pct,
       count(*) AS transaction_count
FROM (SELECT *, total_sale::DECIMAL(18, 2) AS total, cogs::DECIMAL(18, 2) * quantity AS cost FROM retail_sales)
GROUP BY month
ORDER BY month NULLS LAST
