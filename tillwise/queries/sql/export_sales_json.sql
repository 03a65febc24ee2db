-- The sales after a trip through JSON, which changes nothing.
SELECT * FROM retail_sales
