SELECT update_id, coalesce(COLUMNS(* EXCLUDE (update_id)), ''),
       (16 - list_count(list_value(*COLUMNS(* EXCLUDE (update_id)))))::INT AS n_filled
FROM (SELECT DISTINCT update_id, customerid, ${category_columns} FROM customer_updates)
