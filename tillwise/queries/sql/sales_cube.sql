-- Sales, profit and customers by month, category and gender, with all subtotals.
SELECT grouping(month, category, gender)::BIGINT AS total_level, month, category, gender,
       count(*) AS transactions,
       sum(total_sale::DECIMAL(18, 2))::DOUBLE AS revenue,
       sum(total_sale::DECIMAL(18, 2) - cogs::DECIMAL(18, 2) * quantity)::DOUBLE AS profit,
       count(DISTINCT customer_id) AS unique_customers
FROM (SELECT *, strftime(sale_date, '%Y-%m') AS month FROM retail_sales)
GROUP BY CUBE (month, category, gender)
HAVING count(*) > 0
