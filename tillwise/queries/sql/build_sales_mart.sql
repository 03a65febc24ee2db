-- The current sales with the keys and some attributes of their customer, product and date.
WITH facts AS {{merge_sale_corrections}},
customers AS (
    SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key, city,
           register.customer_id IS NULL AS customer_inferred
    FROM (SELECT DISTINCT customer_id FROM facts WHERE customer_id IS NOT NULL)
    FULL JOIN retail_customers AS register USING (customer_id)
),
products AS (
    SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_key, category,
           catalogue.product_id IS NULL AS product_inferred
    FROM (SELECT DISTINCT product_id FROM facts WHERE product_id IS NOT NULL)
    FULL JOIN retail_products AS catalogue USING (product_id)
)
SELECT id, coalesce(strftime(sale_date, '%Y%m%d')::BIGINT, 0) AS date_key,
       coalesce(customer_key, 0) AS customer_key, coalesce(product_key, 0) AS product_key, city, products.category,
       coalesce(customer_inferred, false) AS customer_inferred, coalesce(product_inferred, false) AS product_inferred,
       quantity, total_sale, (total_sale::DECIMAL(18, 2) - cogs::DECIMAL(18, 2) * quantity)::DOUBLE AS profit
FROM facts
LEFT JOIN customers USING (customer_id)
LEFT JOIN products USING (product_id)
