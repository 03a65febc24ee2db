-- Each sale once, with uniform spellings and without impossible values.
WITH spellings AS (
    SELECT trim(category) AS usual, lower(nfc_normalize(trim(category))) AS folded
    FROM retail_sales
    WHERE trim(category) <> ''
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY folded ORDER BY count(*) DESC, usual) = 1
),
latest AS (
    SELECT * REPLACE (coalesce(total_sale, (quantity * price_per_unit::DECIMAL(18, 2))::DOUBLE) AS total_sale)
    FROM retail_sales
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
)
SELECT latest.* REPLACE (
    CASE WHEN regexp_full_match(sale_time, '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d') THEN lpad(sale_time, 8, '0') END
        AS sale_time,
    CASE WHEN lower(trim(gender)) IN ('m', 'male') THEN 'Male'
         WHEN lower(trim(gender)) IN ('f', 'female') THEN 'Female' END AS gender,
    CASE WHEN age BETWEEN 18 AND 80 THEN age END AS age,
    usual AS category,
    coalesce(is_refund, total_sale < 0, false) AS is_refund
)
FROM latest
LEFT JOIN spellings ON folded = lower(nfc_normalize(trim(category)))
