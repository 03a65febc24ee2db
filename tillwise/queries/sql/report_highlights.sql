-- The figures of the sales report.
WITH categories AS (
    SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, category NULLS LAST) AS rank
    FROM {{category_overview}}
),
segments AS (
    SELECT *, row_number() OVER (ORDER BY avg_monetary DESC NULLS LAST, customer_segment) AS rank,
           100 * customer_count / sum(customer_count) OVER () AS share
    FROM {{rfm_segments}}
)
SELECT 'overview' AS section, 1 AS rank, date_range AS label,
       unnest(['total_records', 'unique_customers', 'unique_categories',
               'total_revenue', 'avg_transaction', 'total_items_sold']) AS metric,
       unnest([total_records, unique_customers, unique_categories,
               total_revenue, avg_transaction, total_items_sold]) AS value
FROM {{basic_stats}}
UNION ALL
SELECT 'top_categories', rank, category, unnest(['revenue', 'transactions']), unnest([revenue, transactions])
FROM categories WHERE rank <= 5
UNION ALL
SELECT 'rfm', rank, customer_segment, unnest(['customer_count', 'avg_monetary', 'customer_share_pct']),
       unnest([customer_count, avg_monetary, share])
FROM segments
UNION ALL
SELECT 'profitability', 1, NULL,
       unnest(['total_revenue', 'total_cogs', 'total_profit', 'overall_margin_pct', 'avg_profit_per_transaction']),
       unnest([total_revenue, total_cogs, total_profit, overall_margin_pct, avg_profit_per_transaction])
FROM {{overall_profit}}
UNION ALL
SELECT 'conclusions', 1, category, 'revenue', revenue FROM categories WHERE rank = 1
UNION ALL
SELECT 'conclusions', 1, customer_segment, 'customer_count', customer_count
FROM segments WHERE customer_segment = 'Champions'
