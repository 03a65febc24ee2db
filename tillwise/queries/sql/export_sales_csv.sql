-- The sales after a trip through CSV, which has no empty text apart from null.
SELECT * REPLACE (nullif(sale_time, '') AS sale_time, nullif(gender, '') AS gender, nullif(category, '') AS category)
FROM retail_sales
