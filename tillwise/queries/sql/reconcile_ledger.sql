-- The customer days on which sales and ledger disagree.
WITH sold AS (
    SELECT customer_id, sale_date AS day, count(*) AS entries,
           coalesce(sum(total_sale::DECIMAL(18, 2)), 0) AS total
    FROM retail_sales
    GROUP BY ALL
),
booked AS (
    SELECT customer_id, transaction_date AS day, count(*) AS entries,
           coalesce(sum(total_amount::DECIMAL(18, 2)), 0) AS total
    FROM transaction_ledger
    GROUP BY ALL
)
SELECT coalesce(s.customer_id, b.customer_id) AS customer_id,
       coalesce(s.day, b.day) AS business_date,
       coalesce(s.entries, 0) AS sales_rows,
       coalesce(b.entries, 0) AS ledger_rows,
       coalesce(s.total, 0)::DOUBLE AS sales_amount,
       coalesce(b.total, 0)::DOUBLE AS ledger_amount,
       (coalesce(s.total, 0) - coalesce(b.total, 0))::DOUBLE AS difference,
       CASE WHEN b.entries IS NULL THEN 'sales_only' WHEN s.entries IS NULL THEN 'ledger_only'
            ELSE 'amount_differs' END AS status
FROM sold AS s
FULL JOIN booked AS b ON s.customer_id IS NOT DISTINCT FROM b.customer_id AND s.day IS NOT DISTINCT FROM b.day
WHERE s.total IS DISTINCT FROM b.total
