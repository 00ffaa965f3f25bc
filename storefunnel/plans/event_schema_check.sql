-- Types of the columns the analyses need, per events table.
-- DuckDB SQL over the store tables registered as views under their names.
WITH required(column_name, required_type, ord) AS (
    VALUES ('event_type', 'string', 1), ('category_code', 'string', 2), ('brand', 'string', 3), ('price', 'double', 4)
),
tables(table_name) AS (VALUES ('store_events'), ('foreign_clean_events')),
found AS (
    SELECT table_name, column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
                WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS found_type
    FROM information_schema.columns
)
SELECT t.table_name, q.column_name, q.required_type, f.found_type,
       coalesce(f.found_type = q.required_type, false) AS ok
FROM tables t JOIN required q ON true
LEFT JOIN found f ON f.table_name = t.table_name AND f.column_name = q.column_name
