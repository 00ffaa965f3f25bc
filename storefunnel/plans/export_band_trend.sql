-- Mean rate per price band over the exported price-band report.
-- DuckDB SQL over the store tables registered as views under their names.
-- NaN is found on the text form: DuckDB folds isnan() on a Parquet column away using column statistics.
WITH banded AS (
    SELECT CASE WHEN price IS NULL OR lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') THEN NULL
         WHEN price <= 20 THEN '0-20' WHEN price <= 50 THEN '21-50' WHEN price <= 100 THEN '51-100'
         WHEN price <= 200 THEN '101-200' WHEN price <= 500 THEN '201-500' ELSE '500+' END AS price_range,
           split_part(category_code, '.', 1) AS top_level_category, event_type
    FROM foreign_clean_events WHERE event_type IN ('view', 'cart')
),
counts AS (
    SELECT price_range, top_level_category, CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS v, CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS c
    FROM banded GROUP BY price_range, top_level_category
),
export AS (
    SELECT price_range, top_level_category, CAST(NULLIF(v, 0) AS BIGINT) AS views,
           CASE WHEN v = 0 THEN 0.0 WHEN c = 0 THEN NULL ELSE CAST(c AS DOUBLE) / CAST(v AS DOUBLE) END
               AS conversion_rate
    FROM counts
)
SELECT CAST(list_position(['0-20', '21-50', '51-100', '101-200', '201-500', '500+'], price_range) AS BIGINT) AS band_order, price_range,
       CAST(count(conversion_rate) AS BIGINT) AS categories,
       avg(conversion_rate) AS mean_rate,
       CASE WHEN count(conversion_rate) >= 2
            THEN stddev_samp(conversion_rate) / sqrt(CAST(count(conversion_rate) AS DOUBLE)) END AS mean_rate_error
FROM export WHERE conversion_rate IS NOT NULL
GROUP BY price_range
ORDER BY band_order
