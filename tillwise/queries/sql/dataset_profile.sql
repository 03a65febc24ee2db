-- A one-row profile of the sales.
SELECT count(*) AS row_count,
       min(sale_date) AS first_date,
       max(sale_date) AS last_date,
       count(DISTINCT customer_id) AS unique_customers,
       sum(total_sale::DECIMAL(18, 2))::DOUBLE AS total_sales,
       avg(age) AS mean_age,
       avg(total_sale::DECIMAL(18, 2)) AS mean_transaction
FROM retail_sales
