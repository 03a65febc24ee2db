-- Every customer's last purchase, frequency, spend and segment.
SELECT customer_id,
       DATE '2024-12-31' - days_since_last_purchase::INTEGER AS last_purchase,
       transaction_frequency, monetary_value, rfm_total, customer_segment
FROM {{rfm_scores}}
