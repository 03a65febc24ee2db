-- Each product's runs of weeks with the same commonest price.
WITH purchases AS (
    SELECT product_id, date_trunc('week', sale_date)::DATE AS week, price_per_unit::DECIMAL(18, 2) AS price, quantity
    FROM retail_sales
    WHERE product_id IS NOT NULL AND sale_date IS NOT NULL AND price_per_unit > 0
      AND NOT coalesce(is_refund, total_sale < 0, false)
    WINDOW own AS (PARTITION BY product_id)
    QUALIFY price <= 3 * quantile_disc(price, 0.5) OVER own AND 3 * price >= quantile_disc(price, 0.5) OVER own
),
weeks AS (
    SELECT product_id, week, first(price ORDER BY uses DESC, price) AS price, count(*) AS sales, sum(quantity) AS units
    FROM (SELECT *, count(*) OVER (PARTITION BY product_id, week, price) AS uses FROM purchases)
    GROUP BY product_id, week
),
runs AS (
    SELECT product_id, price, min(week) AS first_week, max(week) AS last_week, sum(sales) AS sales, sum(units) AS units,
           lag(price) OVER (PARTITION BY product_id ORDER BY min(week)) AS previous
    FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY week)
                  - row_number() OVER (PARTITION BY product_id, price ORDER BY week) AS weeks_at_other_prices
        FROM weeks
    )
    GROUP BY product_id, price, weeks_at_other_prices
)
SELECT product_id, first_week, last_week, price::DOUBLE AS shelf_price,
       100 * (price - previous)::DOUBLE / previous::DOUBLE AS change_pct,
       sales::BIGINT AS transactions, units::BIGINT AS units_sold
FROM runs
