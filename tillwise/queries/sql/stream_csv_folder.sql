-- The load log: every CSV file is loaded or refused as a whole.
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
        if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2])
        FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')
    ] END AS fields
    FROM sales_csv_lines
),
accepted AS (
    SELECT file_name, list_position(fields, 'total_sale') AS total_at
    FROM split
    WHERE line_no = 1 AND fields IS NOT NULL AND list_bool_and([
        len([name FOR name IN fields IF name = wanted]) = 1
        FOR wanted IN ['id', 'sale_date', 'sale_time', 'customer_id', 'gender', 'age', 'category', 'quantity',
                       'price_per_unit', 'cogs', 'total_sale']
    ]) AND file_name NOT IN (SELECT file_name FROM {{quarantine_csv_lines}})
)
SELECT file_name,
       if(total_at IS NULL, 'refused', 'loaded') AS status,
       count(*) FILTER (line_no <> 1 AND line_text <> '') AS record_count,
       if(total_at IS NULL, 0, record_count) AS loaded_rows,
       sum(try_cast(fields[total_at] AS DECIMAL(18, 2)))::DOUBLE AS revenue
FROM split
LEFT JOIN accepted USING (file_name)
GROUP BY file_name, total_at
