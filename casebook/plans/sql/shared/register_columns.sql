SELECT column_name, (row_number() OVER ())::INTEGER AS position
FROM (DESCRIBE flat_register)
