-- The narrowest type of every column of every CSV delivery.
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
        nullif(if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2]), '')
        FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')
    ] END AS fields
    FROM sales_csv_lines
    WHERE line_text <> ''
),
cells AS (
    SELECT file_name, line_no, len(fields) AS width, generate_subscripts(fields, 1) AS column_position,
           unnest(fields) AS value
    FROM split
),
headers AS (SELECT file_name, width, column_position, value AS column_name FROM cells WHERE line_no = 1)
SELECT file_name, column_position, column_name,
       CASE WHEN bool_and(regexp_full_match(value, '[+-]?\d+') AND (value ISNULL OR try_cast(value AS BIGINT) NOTNULL))
                THEN 'BIGINT'
            WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)')) THEN 'DOUBLE'
            WHEN bool_and(regexp_full_match(value, '\d{4}-\d\d-\d\d')
                          AND (value ISNULL OR (try_cast(value AS DATE) >= DATE '0001-01-01') IS TRUE)) THEN 'DATE'
            WHEN bool_and(regexp_full_match(value, '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')) THEN 'TIME'
            ELSE 'VARCHAR' END AS column_type,
       count(line_no) - count(value) AS null_count, count(value) AS value_count
FROM headers
LEFT JOIN (FROM cells WHERE line_no <> 1) USING (file_name, width, column_position)
GROUP BY file_name, column_position, column_name
