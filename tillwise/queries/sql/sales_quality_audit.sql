-- How many sales break each expectation.
WITH rules AS (
    SELECT unnest(['missing_value', 'repeated_id', 'bad_time', 'age_out_of_range', 'unknown_gender',
                   'total_mismatch', 'unlisted_category', 'unknown_customer', 'unknown_product']) AS rule
),
checks AS (
    SELECT id,
           sale_date IS NULL OR sale_time IS NULL OR customer_id IS NULL OR gender IS NULL OR age IS NULL
               OR category IS NULL OR quantity IS NULL OR price_per_unit IS NULL OR cogs IS NULL
               OR total_sale IS NULL AS missing_value,
           count(*) OVER (PARTITION BY id) > 1 AS repeated_id,
           NOT regexp_full_match(sale_time, '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d') AS bad_time,
           age < 18 OR age > 80 AS age_out_of_range,
           gender NOT IN ('Male', 'Female') AS unknown_gender,
           total_sale::DECIMAL(18, 2) <> quantity * price_per_unit::DECIMAL(18, 2) AS total_mismatch,
           category IS NOT NULL AND category NOT IN (SELECT category FROM category_margins) AS unlisted_category,
           customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM retail_customers)
               AS unknown_customer,
           product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM retail_products)
               AS unknown_product
    FROM retail_sales
),
failures AS (FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE id) INTO NAME rule VALUE fails) WHERE fails)
SELECT rule,
       count(fails) AS failed_rows,
       100 * count(fails) / nullif((SELECT count(*) FROM retail_sales), 0) AS failed_pct,
       min(id) AS first_id
FROM rules
LEFT JOIN failures USING (rule)
GROUP BY rule
