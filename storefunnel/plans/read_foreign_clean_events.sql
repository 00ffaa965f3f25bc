-- Events cleaned by another engine in the cleaned-events schema.
-- DuckDB SQL over the store tables registered as views under their names.
SELECT CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC')
            THEN timezone('UTC', try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC')) END AS event_time,
       event_type, category_code, brand, price
FROM foreign_clean_events
