-- The records of the flawless CSV deliveries.
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
        if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2])
        FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')
    ] END AS fields
    FROM sales_csv_lines
),
records AS (
    SELECT [
        nullif(line.fields[list_position(header.fields, name)], '')
        FOR name IN ['id', 'sale_date', 'sale_time', 'customer_id', 'gender', 'age', 'category', 'quantity',
                     'price_per_unit', 'cogs', 'total_sale']
    ] AS v
    FROM split AS line
    JOIN split AS header USING (file_name)
    JOIN {{stream_csv_folder}} USING (file_name)
    WHERE status = 'loaded' AND header.line_no = 1 AND line.line_no <> 1 AND line.line_text <> ''
)
SELECT v[1]::BIGINT AS id, v[2]::DATE AS sale_date, lpad(v[3], 8, '0') AS sale_time, v[4]::BIGINT AS customer_id,
       v[5] AS gender, v[6]::BIGINT AS age, v[7] AS category, v[8]::BIGINT AS quantity,
       v[9]::DOUBLE AS price_per_unit, v[10]::DOUBLE AS cogs, v[11]::DOUBLE AS total_sale
FROM records
