-- The sales priced below half or above twice their product's median.
SELECT id, sale_date, product_id, price_per_unit,
       middle / 100 AS median_price,
       if(cents < middle, 'low', 'high') AS direction
FROM (
    SELECT *, round(price_per_unit * 100) AS cents,
           median(cents) OVER (PARTITION BY product_id) AS middle,
           count(*) OVER (PARTITION BY product_id) AS prices
    FROM retail_sales
    WHERE product_id IS NOT NULL AND price_per_unit IS NOT NULL
)
WHERE prices >= 5 AND middle > 0 AND cents NOT BETWEEN middle / 2 AND middle * 2
