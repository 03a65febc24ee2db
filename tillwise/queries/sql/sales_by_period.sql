-- The sales figures of every day, week, month, quarter and year.
SELECT period, period_start,
       count(*) AS transactions,
       sum(total_sale::DECIMAL(18, 2))::DOUBLE AS revenue,
       avg(total_sale::DECIMAL(18, 2)) AS avg_transaction,
       sum(quantity)::BIGINT AS items_sold
FROM (
    SELECT total_sale, quantity,
           unnest(['daily', 'weekly', 'monthly', 'quarterly', 'yearly']) AS period,
           date_trunc(unnest(['day', 'week', 'month', 'quarter', 'year']), sale_date)::DATE AS period_start
    FROM retail_sales
)
GROUP BY ALL
