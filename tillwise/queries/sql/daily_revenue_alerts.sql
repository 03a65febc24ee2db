-- The days on which a category's revenue departs sharply from that of the eight same weekdays before.
WITH sold AS (
    SELECT category, sale_date AS calendar_date, sum(total_sale::DECIMAL(18, 2) * 100)::BIGINT AS cents
    FROM retail_sales
    WHERE category IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT category, calendar_date, coalesce(cents, 0) AS cents
    FROM (SELECT DISTINCT category FROM sold)
    CROSS JOIN (
        SELECT unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE AS calendar_date
        FROM sold
    )
    LEFT JOIN sold USING (category, calendar_date)
),
compared AS (
    SELECT today.*, earlier.cents AS earlier_cents,
           median(earlier.cents) OVER (PARTITION BY today.category, today.calendar_date) AS expected
    FROM (SELECT *, unnest([7, 14, 21, 28, 35, 42, 49, 56]) AS back FROM days) AS today
    JOIN days AS earlier ON earlier.category = today.category AND earlier.calendar_date = today.calendar_date - back
)
SELECT category, calendar_date, cents / 100 AS revenue, expected / 100 AS expected_revenue,
       median(abs(earlier_cents - expected)) / 100 AS usual_deviation, if(cents > expected, 'high', 'low') AS direction
FROM compared
GROUP BY category, calendar_date, cents, expected
HAVING count(*) = 8 AND (cents = 0 AND min(earlier_cents) > 0
                         OR abs(cents - expected) > 5 * nullif(median(abs(earlier_cents - expected)), 0))
