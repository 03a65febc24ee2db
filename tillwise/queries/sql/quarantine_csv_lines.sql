-- The bad records of the CSV deliveries, each with the first reason that applies.
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
        if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2])
        FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')
    ] END AS fields
    FROM sales_csv_lines
),
headers AS (
    SELECT file_name, fields AS names
    FROM split
    WHERE line_no = 1 AND fields IS NOT NULL AND list_bool_and([
        len([name FOR name IN fields IF name = wanted]) = 1
        FOR wanted IN ['id', 'sale_date', 'sale_time', 'customer_id', 'gender', 'age', 'category', 'quantity',
                       'price_per_unit', 'cogs', 'total_sale']
    ])
),
records AS (
    SELECT *, [
        names[place] FOR place IN generate_series(1, len(fields)) IF fields[place] <> '' AND NOT CASE
            WHEN names[place] IN ('id', 'customer_id', 'age', 'quantity')
                THEN regexp_full_match(fields[place], '[+-]?\d+') AND try_cast(fields[place] AS BIGINT) NOTNULL
            WHEN names[place] IN ('price_per_unit', 'cogs', 'total_sale')
                THEN regexp_full_match(fields[place], '[+-]?(\d+\.?\d*|\.\d+)')
            WHEN names[place] = 'sale_date'
                THEN regexp_full_match(fields[place], '\d{4}-\d\d-\d\d')
                     AND (try_cast(fields[place] AS DATE) >= DATE '0001-01-01') IS TRUE
            WHEN names[place] = 'sale_time'
                THEN regexp_full_match(fields[place], '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
            ELSE true END
    ] AS unfit
    FROM split
    LEFT JOIN headers USING (file_name)
    WHERE line_no <> 1 AND line_text <> ''
)
SELECT file_name, line_no,
       CASE WHEN names IS NULL THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM len(names) THEN 'malformed'
            WHEN len(unfit) > 0 THEN 'bad_value' END AS reason,
       CASE WHEN reason = 'bad_value' THEN unfit[1] END AS column_name,
       line_text
FROM records
WHERE reason IS NOT NULL
