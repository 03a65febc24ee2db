-- The likely cause of each disagreement between sales and ledger.
WITH sold AS (
    SELECT customer_id, sale_date AS day, bool_or(total_sale IS NULL) AS has_blank,
           sum(total_sale::DECIMAL(18, 2)) FILTER (delivery = 1) AS due
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC) AS delivery FROM retail_sales)
    GROUP BY ALL
),
booked AS (
    SELECT customer_id, transaction_date AS day, bool_or(total_amount IS NULL) AS has_blank,
           sum(DISTINCT total_amount::DECIMAL(18, 2)) AS each_once
    FROM transaction_ledger
    GROUP BY ALL
),
days AS (
    SELECT d.*, coalesce(due, 0) - ledger_amount::DECIMAL(18, 2) AS rest,
           coalesce(due, 0) = coalesce(each_once, 0) AS agrees_once, s.has_blank OR b.has_blank AS has_blank
    FROM {{reconcile_ledger}} AS d
    LEFT JOIN sold AS s
        ON s.customer_id IS NOT DISTINCT FROM d.customer_id AND s.day IS NOT DISTINCT FROM d.business_date
    LEFT JOIN booked AS b
        ON b.customer_id IS NOT DISTINCT FROM d.customer_id AND b.day IS NOT DISTINCT FROM d.business_date
)
SELECT d.customer_id, d.business_date, d.difference, d.rest::DOUBLE AS open_difference,
       CASE WHEN d.customer_id IS NULL OR d.business_date IS NULL THEN 'unassigned'
            WHEN d.rest = 0 AND d.difference <> 0 THEN 'resent_sales'
            WHEN d.rest <> 0 AND d.agrees_once THEN 'booked_twice'
            WHEN d.rest <> 0 AND -d.rest IN (earlier.rest, later.rest) THEN 'booked_on_other_day'
            WHEN d.ledger_rows = 0 THEN 'payment_missing'
            WHEN d.sales_rows = 0 THEN 'sale_missing'
            WHEN d.has_blank THEN 'amount_missing'
            WHEN abs(d.rest) <= 1 THEN 'small_difference'
            ELSE 'unexplained' END AS cause
FROM days AS d
LEFT JOIN days AS earlier ON earlier.customer_id = d.customer_id AND earlier.business_date = d.business_date - 1
LEFT JOIN days AS later ON later.customer_id = d.customer_id AND later.business_date = d.business_date + 1
