-- Moves between RFM segments from one quarter end to the next.
WITH seen AS (
    SELECT *, unnest(generate_series(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 3 MONTH))::DATE - 1 AS as_of
    FROM retail_sales
    WHERE customer_id IS NOT NULL
),
standings AS (
    SELECT customer_id, as_of, as_of - max(sale_date) AS days, count(*) AS sales,
           sum(total_sale::DECIMAL(18, 2)) AS spend
    FROM seen
    WHERE sale_date <= as_of
    GROUP BY customer_id, as_of
),
moves AS (
    SELECT as_of,
           3 + len([bound FOR bound IN [30, 60, 90, 180] IF days <= bound])
             + len([bound FOR bound IN [3, 5, 7, 10] IF sales >= bound])
             + len([bound FOR bound IN [100, 200, 500, 1000] IF spend >= bound]) AS score,
           CASE WHEN score >= 13 THEN 'Champions'
                WHEN score >= 11 THEN 'Loyal Customers'
                WHEN score >= 9 THEN 'Potential Loyalists'
                WHEN score >= 7 THEN 'New Customers'
                ELSE 'Lost Customers' END AS to_segment,
           lag(to_segment) OVER (PARTITION BY customer_id ORDER BY as_of) AS from_segment
    FROM standings
)
SELECT as_of, from_segment, to_segment, count(*) AS customer_count
FROM moves
WHERE as_of > DATE '2022-12-31'
GROUP BY ALL
