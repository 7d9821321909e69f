SELECT file_name, line_no,
       CASE WHEN lower(fields[1]) = 'customerid' THEN 'stray_header'
            WHEN len(fields) < 21 THEN 'too_few_fields'
            WHEN len(fields) > 21 THEN 'too_many_fields'
            WHEN NOT list_bool_and([regexp_full_match(fields[place], ' *([+-]?(\d+\.?\d*|\.\d+))? *')
                                    FOR place IN [3, 6, 19, 20]]) THEN 'bad_number'
       END AS reason,
       len(fields)::INT AS n_fields, line_text
FROM (${csv_data_lines})
WHERE reason IS NOT NULL
