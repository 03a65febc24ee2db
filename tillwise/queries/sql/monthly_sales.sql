-- Transactions, revenue and units per calendar month.
SELECT strftime(sale_date, '%Y-%m') AS month,
       count(*) AS transactions,
       sum(total_sale::DECIMAL(18, 2))::DOUBLE AS revenue,
       avg(total_sale::DECIMAL(18, 2)) AS avg_transaction,
       sum(quantity)::BIGINT AS items_sold
FROM retail_sales
GROUP BY ALL
ORDER BY month NULLS LAST
