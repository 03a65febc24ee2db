-- The sales from 1.00 to 10000.00 that are no refunds.
SELECT *
FROM retail_sales
WHERE total_sale BETWEEN 1 AND 10000 AND is_refund IS NOT TRUE
