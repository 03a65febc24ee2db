-- For each of the twenty analyses, its number of rows and the sum of all its doubles.
WITH results (family, result, content) AS (
    SELECT 'overview', 'basic_stats', list(to_json(r)) FROM {{basic_stats}} AS r
    UNION ALL
    SELECT 'overview', 'category_overview', list(to_json(r)) FROM {{category_overview}} AS r
    UNION ALL
    SELECT 'overview', 'gender_breakdown', list(to_json(r)) FROM {{gender_breakdown}} AS r
    UNION ALL
    SELECT 'overview', 'top_customers', list(to_json(r)) FROM {{top_customers}} AS r
    UNION ALL
    SELECT 'time_analysis', 'monthly_sales', list(to_json(r)) FROM {{monthly_sales}} AS r
    UNION ALL
    SELECT 'time_analysis', 'weekday_sales', list(to_json(r)) FROM {{weekday_sales}} AS r
    UNION ALL
    SELECT 'time_analysis', 'hourly_sales', list(to_json(r)) FROM {{hourly_sales}} AS r
    UNION ALL
    SELECT 'time_analysis', 'daily_growth', list(to_json(r)) FROM {{daily_growth}} AS r
    UNION ALL
    SELECT 'categories', 'category_detail', list(to_json(r)) FROM {{category_detail}} AS r
    UNION ALL
    SELECT 'categories', 'category_price_distribution', list(to_json(r)) FROM {{category_price_distribution}} AS r
    UNION ALL
    SELECT 'categories', 'category_cross_sell', list(to_json(r)) FROM {{category_cross_sell}} AS r
    UNION ALL
    SELECT 'customer_analysis', 'demographic_segments', list(to_json(r)) FROM {{demographic_segments}} AS r
    UNION ALL
    SELECT 'customer_analysis', 'rfm_segments', list(to_json(r)) FROM {{rfm_segments}} AS r
    UNION ALL
    SELECT 'customer_analysis', 'customer_lifetime_value', list(to_json(r)) FROM {{customer_lifetime_value}} AS r
    UNION ALL
    SELECT 'customer_analysis', 'value_segment_summary', list(to_json(r)) FROM {{value_segment_summary}} AS r
    UNION ALL
    SELECT 'profitability', 'overall_profit', list(to_json(r)) FROM {{overall_profit}} AS r
    UNION ALL
    SELECT 'profitability', 'category_profit', list(to_json(r)) FROM {{category_profit}} AS r
    UNION ALL
    SELECT 'profitability', 'monthly_profit', list(to_json(r)) FROM {{monthly_profit}} AS r
    UNION ALL
    SELECT 'profitability', 'top_profitable_products', list(to_json(r)) FROM {{top_profitable_products}} AS r
    UNION ALL
    SELECT 'profitability', 'segment_profit', list(to_json(r)) FROM {{segment_profit}} AS r
)
SELECT family, result,
       coalesce(len(content), 0) AS row_count,
       list_sum([
           cell::DOUBLE FOR cell IN json_extract(to_json(content), '$[*].*') IF json_type(cell) = 'DOUBLE'
       ]) AS control_total
FROM results
