-- Raw text rows that fail type checks, with the first failing column.
-- DuckDB SQL over the store tables registered as views under their names.
WITH trimmed AS (
    SELECT *, NULLIF(trim(event_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS t_event_time, NULLIF(trim(event_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS t_event_type, NULLIF(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS t_product_id, NULLIF(trim(category_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS t_category_id, NULLIF(trim(category_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS t_category_code, NULLIF(trim(brand, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS t_brand, NULLIF(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS t_price, NULLIF(trim(user_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS t_user_id, NULLIF(trim(user_session, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS t_user_session
    FROM event_text_rows
),
body AS (
    SELECT * FROM trimmed
    WHERE NOT coalesce(t_event_time = 'event_time' AND t_event_type = 'event_type' AND t_product_id = 'product_id' AND t_category_id = 'category_id' AND t_category_code = 'category_code' AND t_brand = 'brand' AND t_price = 'price' AND t_user_id = 'user_id' AND t_user_session = 'user_session', false)
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(t_event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC')
             THEN timezone('UTC', try_strptime(t_event_time, '%Y-%m-%d %H:%M:%S UTC')) END AS v_event_time,
        CASE WHEN regexp_full_match(t_product_id, '-?[0-9]+') THEN TRY_CAST(t_product_id AS BIGINT) END AS v_product_id,
        CASE WHEN regexp_full_match(t_category_id, '-?[0-9]+') THEN TRY_CAST(t_category_id AS BIGINT) END AS v_category_id,
        CASE WHEN regexp_full_match(t_price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t_price AS DOUBLE) END AS v_price,
        CASE WHEN regexp_full_match(t_user_id, '-?[0-9]+') THEN TRY_CAST(t_user_id AS BIGINT) END AS v_user_id
    FROM body
),
judged AS (
    SELECT *,
        CASE WHEN t_event_time IS NOT NULL AND v_event_time IS NULL THEN 'event_time'
             WHEN t_product_id IS NOT NULL AND v_product_id IS NULL THEN 'product_id'
             WHEN t_category_id IS NOT NULL AND v_category_id IS NULL THEN 'category_id'
             WHEN t_price IS NOT NULL AND v_price IS NULL THEN 'price'
             WHEN t_user_id IS NOT NULL AND v_user_id IS NULL THEN 'user_id' END AS reject_column
    FROM typed
),
accepted AS (
    SELECT v_event_time AS event_time, t_event_type AS event_type, v_product_id AS product_id,
           v_category_id AS category_id, t_category_code AS category_code, t_brand AS brand,
           v_price AS price, v_user_id AS user_id, t_user_session AS user_session
    FROM judged WHERE reject_column IS NULL
)
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session, reject_column FROM judged WHERE reject_column IS NOT NULL
