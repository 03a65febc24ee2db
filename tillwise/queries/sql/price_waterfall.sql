-- From list value to profit, per category and quarter.
WITH lines AS (
    SELECT s.category, date_trunc('quarter', sale_date)::DATE AS quarter_start,
           coalesce(is_refund, total_sale < 0) AS refunded,
           quantity * coalesce(list_price, price_per_unit)::DECIMAL(18, 2) AS listed,
           quantity * price_per_unit::DECIMAL(18, 2) AS on_shelf,
           total_sale::DECIMAL(18, 2) AS total,
           total - quantity * cogs::DECIMAL(18, 2) AS gain
    FROM retail_sales AS s
    LEFT JOIN retail_products USING (product_id)
    WHERE on_shelf IS NOT NULL AND gain IS NOT NULL
)
SELECT category, quarter_start,
       sum(if(refunded, 0, listed))::DOUBLE AS list_value,
       sum(if(refunded, 0, on_shelf - listed))::DOUBLE AS shelf_price_effect,
       sum(if(refunded, 0, total - on_shelf))::DOUBLE AS coupon_effect,
       sum(if(refunded, total, 0))::DOUBLE AS refund_effect,
       sum(total)::DOUBLE AS revenue,
       sum(gain)::DOUBLE AS profit,
       100 * profit / nullif(revenue, 0) AS margin_pct
FROM lines
GROUP BY category, quarter_start
