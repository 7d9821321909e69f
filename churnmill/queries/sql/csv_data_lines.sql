-- The CSV lines that are neither blank nor their file's header, split into fields.
SELECT file_name, line_no, line_text,
       [CASE WHEN field LIKE '"%"' THEN field[2:-2] ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS fields
FROM customer_csv
WHERE trim(line_text, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1
