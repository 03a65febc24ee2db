-- The ten customers who paid the most according to the ledger.
SELECT customer_id, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_spent
FROM transaction_ledger
GROUP BY ALL
ORDER BY total_spent DESC NULLS LAST, customer_id NULLS LAST
LIMIT 10
