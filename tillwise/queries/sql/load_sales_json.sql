-- The valid elements of the JSON deliveries.
WITH arrays AS (
    SELECT file_name, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS elements
    FROM sales_json_files
),
typed AS (
    SELECT file_name, record_no, e,
           try_cast(regexp_extract(e -> 'id', '^-?\d+$') AS BIGINT) AS id,
           try_cast(regexp_extract(e ->> 'sale_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS sale_date,
           lpad(nullif(regexp_extract(e ->> 'sale_time', '^([01]?\d|2[0-3]):[0-5]\d:[0-5]\d$'), ''), 8, '0')
               AS sale_time,
           try_cast(regexp_extract(e -> 'customer_id', '^-?\d+$') AS BIGINT) AS customer_id,
           CASE WHEN json_type(e -> 'gender') = 'VARCHAR' THEN e ->> 'gender' END AS gender,
           try_cast(regexp_extract(e -> 'age', '^-?\d+$') AS BIGINT) AS age,
           CASE WHEN json_type(e -> 'category') = 'VARCHAR' THEN e ->> 'category' END AS category,
           try_cast(regexp_extract(e -> 'quantity', '^-?\d+$') AS BIGINT) AS quantity,
           try_cast((e -> 'price_per_unit')::VARCHAR AS DOUBLE) AS price_per_unit,
           try_cast((e -> 'cogs')::VARCHAR AS DOUBLE) AS cogs,
           try_cast((e -> 'total_sale')::VARCHAR AS DOUBLE) AS total_sale
    FROM (SELECT file_name, unnest(elements) AS e, generate_subscripts(elements, 1) AS record_no FROM arrays)
    WHERE json_type(e) = 'OBJECT'
)
SELECT * EXCLUDE e
FROM typed
WHERE list_bool_and([
    ((e ->> name) IS NULL) = ((to_json(typed) ->> name) IS NULL)
    FOR name IN ['id', 'sale_date', 'sale_time', 'customer_id', 'gender', 'age', 'category', 'quantity',
                 'price_per_unit', 'cogs', 'total_sale']
])
