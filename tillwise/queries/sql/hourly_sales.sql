-- Sales per hour of the day.
SELECT CASE WHEN regexp_full_match(sale_time, '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN lpad(split_part(sale_time, ':', 1), 2, '0') END AS hour,
       count(*) AS transactions,
       sum(total_sale::DECIMAL(18, 2))::DOUBLE AS revenue,
       avg(total_sale::DECIMAL(18, 2)) AS avg_transaction
FROM retail_sales
GROUP BY ALL
ORDER BY hour NULLS LAST
