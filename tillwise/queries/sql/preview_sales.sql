-- The five sales with the lowest ids.
SELECT id, sale_date, sale_time, customer_id, gender, age, category, quantity, price_per_unit, cogs, total_sale
FROM retail_sales
ORDER BY id, received_at
LIMIT 5
