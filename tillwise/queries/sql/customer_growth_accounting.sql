-- Each month's customers and revenue against those of the month before.
WITH active AS (
    SELECT customer_id, date_trunc('month', sale_date)::DATE AS start,
           coalesce(sum(total_sale::DECIMAL(18, 2)), 0) AS spent
    FROM retail_sales
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
),
months AS (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH))::DATE AS start FROM active),
moves AS (
    SELECT start, coalesce(spent, 0) - coalesce(spent_before, 0) AS change,
           CASE WHEN spent IS NULL THEN 'lapsed' WHEN spent_before IS NOT NULL THEN 'retained'
                WHEN start = min(start) OVER (PARTITION BY customer_id) THEN 'new' ELSE 'reactivated' END AS kind
    FROM active
    FULL JOIN (SELECT customer_id, (start + INTERVAL 1 MONTH)::DATE AS start, spent AS spent_before FROM active)
        USING (customer_id, start)
)
SELECT strftime(start, '%Y-%m') AS month,
       count(*) FILTER (kind <> 'lapsed') AS active_customers,
       count(*) FILTER (kind = 'new') AS new_customers,
       count(*) FILTER (kind = 'retained') AS retained_customers,
       count(*) FILTER (kind = 'reactivated') AS reactivated_customers,
       count(*) FILTER (kind = 'lapsed') AS lapsed_customers,
       coalesce(sum(change), 0)::DOUBLE AS revenue_change,
       coalesce(sum(change) FILTER (kind = 'new'), 0)::DOUBLE AS new_effect,
       coalesce(sum(change) FILTER (kind = 'retained'), 0)::DOUBLE AS retained_effect,
       coalesce(sum(change) FILTER (kind = 'reactivated'), 0)::DOUBLE AS reactivated_effect,
       coalesce(sum(change) FILTER (kind = 'lapsed'), 0)::DOUBLE AS lapsed_effect
FROM months
LEFT JOIN moves USING (start)
GROUP BY ALL
