-- The ledger's total per calendar month.
SELECT date_trunc('month', transaction_date)::DATE AS month,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS monthly_revenue
FROM transaction_ledger
GROUP BY ALL
ORDER BY month NULLS LAST
