-- Each customer's sales grouped into trips that end after a pause of more than 30 minutes.
WITH timed AS (
    SELECT DISTINCT ON (id) *, sale_date + try_cast(sale_time AS TIME) AS moment
    FROM till_sales
    WHERE sale_date IS NOT NULL AND regexp_full_match(sale_time, '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
),
starts AS (
    SELECT customer_id, moment AS session_start
    FROM timed
    QUALIFY (moment <= lag(moment) OVER (PARTITION BY customer_id ORDER BY moment) + INTERVAL 30 MINUTE)
        IS NOT TRUE
)
SELECT timed.customer_id, session_start,
       max(moment) AS session_end,
       count(*) AS transactions,
       sum(quantity)::BIGINT AS items,
       sum(quantity * price_per_unit::DECIMAL(18, 2))::DOUBLE AS order_value
FROM timed
ASOF JOIN starts ON starts.customer_id = timed.customer_id AND moment >= session_start
GROUP BY ALL
