-- The points of the four standard charts.
SELECT 'categories_analysis' AS chart, unnest(['revenue', 'transactions']) AS series,
       category AS label, unnest([revenue, transactions]) AS value
FROM {{category_overview}}
UNION ALL
SELECT 'sales_trends', unnest(['revenue', 'transactions']), month, unnest([revenue, transactions])
FROM {{monthly_sales}}
UNION ALL
SELECT 'customer_segments', unnest(['customer_count', 'customer_share_pct']),
       customer_segment, unnest([customer_count, 100 * customer_count / sum(customer_count) OVER ()])
FROM {{rfm_segments}}
UNION ALL
SELECT 'profitability_analysis', unnest(['revenue', 'total_cogs', 'margin_pct']),
       category, unnest([revenue, total_cogs, margin_pct])
FROM {{category_profit}}
