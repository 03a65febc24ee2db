-- What each month's folder holds.
SELECT strftime(sale_date, '%Y-%m') AS month,
       count(*) AS row_count,
       min(sale_date) AS first_date,
       max(sale_date) AS last_date,
       sum(total_sale::DECIMAL(18, 2))::DOUBLE AS revenue
FROM retail_sales
GROUP BY ALL
