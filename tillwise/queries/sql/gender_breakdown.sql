-- Transactions, revenue and mean age per gender.
SELECT gender,
       count(*) AS transactions,
       sum(total_sale::DECIMAL(18, 2))::DOUBLE AS revenue,
       avg(age) AS avg_age
FROM retail_sales
GROUP BY gender
