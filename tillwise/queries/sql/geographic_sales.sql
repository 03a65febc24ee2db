-- Transactions, revenue and customers per city of the buyer.
SELECT city,
       count(*) AS transactions,
       sum(total_sale::DECIMAL(18, 2))::DOUBLE AS revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM retail_sales
LEFT JOIN retail_customers USING (customer_id)
GROUP BY city
