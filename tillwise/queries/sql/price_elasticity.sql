-- The slope of log quantity on log price within products, per category.
SELECT category,
       count(*) AS observations,
       count(DISTINCT product_id) AS products,
       CASE WHEN bool_or(price_varies) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM (
    SELECT category, product_id,
           ln(price_per_unit) - avg(ln(price_per_unit)) OVER product AS x,
           ln(quantity) - avg(ln(quantity)) OVER product AS y,
           price_per_unit > min(price_per_unit) OVER product AS price_varies
    FROM retail_sales
    WHERE category IS NOT NULL AND product_id IS NOT NULL
      AND quantity > 0 AND price_per_unit > 0 AND is_refund IS NOT TRUE
    WINDOW product AS (PARTITION BY category, product_id)
)
GROUP BY category
