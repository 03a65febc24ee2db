-- The size and the mean behaviour of each RFM segment.
SELECT customer_segment,
       count(*) AS customer_count,
       avg(days_since_last_purchase) AS avg_recency,
       avg(transaction_frequency) AS avg_frequency,
       avg(monetary_value::DECIMAL(18, 2)) AS avg_monetary,
       avg(COLUMNS('.*_score')) AS 'avg_\0'
FROM {{rfm_scores}}
GROUP BY ALL
ORDER BY avg_monetary DESC NULLS LAST, customer_segment
