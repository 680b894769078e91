SELECT row_number() OVER (ORDER BY v) AS id_vacina, * FROM vacina v
