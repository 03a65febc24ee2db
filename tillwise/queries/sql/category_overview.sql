-- Transactions, revenue and units per category.
SELECT category,
       count(*) AS transactions,
       sum(total_sale::DECIMAL(18, 2))::DOUBLE AS revenue,
       avg(total_sale::DECIMAL(18, 2)) AS avg_transaction,
       sum(quantity)::BIGINT AS items_sold
FROM retail_sales
GROUP BY category
ORDER BY revenue DESC NULLS LAST, category NULLS LAST
