-- Every cell of the flat register, with its column's place and its row's raw key.
SELECT raw_key, column_name, position, cell
FROM (SELECT nu_notificacao AS raw_key, * FROM flat_register)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE raw_key)))
JOIN register_columns USING (column_name)
