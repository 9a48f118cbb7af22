-- Each distinct stripped, lower-cased term of each code.
SELECT code_system, code, lower(trim(term, E' \t\r\n')) AS term,
       bool_or(added_on IS NULL OR added_on < DATE '2024-01-01') AS is_old
FROM terminology WHERE trim(term, E' \t\r\n') <> '' GROUP BY ALL
