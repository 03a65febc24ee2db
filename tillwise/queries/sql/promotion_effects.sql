-- Each category's offer weeks against the regular weeks of the same products and years.
WITH purchases AS (
    SELECT product_id, date_trunc('week', sale_date)::DATE AS week, price_per_unit::DECIMAL(18, 2) AS price, quantity,
           total_sale::DECIMAL(18, 2) - cogs::DECIMAL(18, 2) * quantity AS gain
    FROM retail_sales
    WHERE product_id IS NOT NULL AND sale_date IS NOT NULL AND price_per_unit > 0 AND gain IS NOT NULL
      AND NOT coalesce(is_refund, total_sale < 0)
    WINDOW own AS (PARTITION BY product_id)
    QUALIFY price <= 3 * quantile_disc(price, 0.5) OVER own AND 3 * price >= quantile_disc(price, 0.5) OVER own
),
weeks AS (
    SELECT product_id, year(week) AS year, first(price ORDER BY uses DESC, price) AS price,
           sum(quantity) AS units, sum(gain) AS gain
    FROM (SELECT *, count(*) OVER (PARTITION BY product_id, week, price) AS uses FROM purchases)
    GROUP BY product_id, week
),
regular AS (
    SELECT product_id, year, price AS regular_price, avg(units) AS usual_units, avg(gain) AS usual_gain
    FROM weeks
    GROUP BY product_id, year, price
    QUALIFY row_number() OVER (PARTITION BY product_id, year ORDER BY count(*) DESC, price DESC) = 1
)
SELECT category, count(*) AS offer_weeks,
       avg(100 * (regular_price - price)::DOUBLE / regular_price::DOUBLE) AS avg_discount_pct,
       sum(units)::BIGINT AS units_sold,
       100 * (sum(units) - sum(usual_units)) / nullif(sum(usual_units), 0) AS units_uplift_pct,
       sum(gain)::DOUBLE AS profit,
       fsum(gain::DOUBLE - usual_gain) AS profit_effect
FROM weeks
JOIN regular USING (product_id, year)
LEFT JOIN retail_products USING (product_id)
WHERE price <= 0.95 * regular_price
GROUP BY category
