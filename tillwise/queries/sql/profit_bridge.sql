-- Each category's change in profit from 2023 to 2024, by volume, price, cost and range.
WITH years AS (
    SELECT category, product_id, year(sale_date) AS year,
           sum(quantity)::DOUBLE AS q,
           sum(total_sale::DECIMAL(18, 2))::DOUBLE / q AS p,
           sum(cogs::DECIMAL(18, 2) * quantity)::DOUBLE / q AS c
    FROM retail_sales
    WHERE product_id IS NOT NULL AND cogs IS NOT NULL AND total_sale IS NOT NULL
      AND quantity > 0 AND is_refund IS NOT TRUE
    GROUP BY 1, 2, 3
)
SELECT coalesce(a.category, b.category) AS category,
       coalesce(sum(a.q * (a.p - a.c)), 0) AS profit_2023,
       coalesce(sum(b.q * (b.p - b.c)), 0) AS profit_2024,
       coalesce(sum((b.q - a.q) * (a.p - a.c)), 0) AS volume_effect,
       coalesce(sum(b.q * (b.p - a.p)), 0) AS price_effect,
       coalesce(sum(b.q * (a.c - b.c)), 0) AS cost_effect,
       sum(CASE WHEN a.q IS NULL THEN b.q * (b.p - b.c) WHEN b.q IS NULL THEN -a.q * (a.p - a.c) ELSE 0 END)
           AS range_effect
FROM (FROM years WHERE year = 2023) AS a
FULL JOIN (FROM years WHERE year = 2024) AS b
    ON a.category IS NOT DISTINCT FROM b.category AND a.product_id = b.product_id
GROUP BY 1
