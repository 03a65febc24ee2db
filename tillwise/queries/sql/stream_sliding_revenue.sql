-- Takings per city in spans of an hour that start every quarter of an hour.
WITH timed AS (
    SELECT DISTINCT ON (id) *, sale_date + try_cast(sale_time AS TIME) AS moment
    FROM till_sales
    WHERE sale_date IS NOT NULL AND regexp_full_match(sale_time, '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
)
SELECT window_start, city, count(*) AS transactions,
       sum(quantity * price_per_unit::DECIMAL(18, 2))::DOUBLE AS revenue
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, moment) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM timed
)
LEFT JOIN retail_customers USING (customer_id)
GROUP BY ALL
