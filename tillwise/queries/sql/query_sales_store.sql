-- The loaded sales per month and value tier of their customer.
WITH retail_sales AS {{load_sales_csv}}
SELECT value_segment, strftime(sale_date, '%Y-%m') AS month, count(*) AS transactions,
       count(DISTINCT [sales.customer_id]) AS customers, sum(total_sale::DECIMAL(18, 2))::DOUBLE AS revenue
FROM retail_sales AS sales
JOIN {{customer_lifetime_value}} AS tiers ON sales.customer_id IS NOT DISTINCT FROM tiers.customer_id
GROUP BY ALL
