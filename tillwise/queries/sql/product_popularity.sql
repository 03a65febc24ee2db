-- The twenty products that sold the most units.
SELECT product_id, product_name, p.category,
       sum(quantity)::BIGINT AS units_sold,
       sum(total_sale::DECIMAL(18, 2))::DOUBLE AS revenue,
       count(*) AS transactions
FROM retail_sales
LEFT JOIN retail_products AS p USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY ALL
ORDER BY units_sold DESC NULLS LAST, product_id
LIMIT 20
