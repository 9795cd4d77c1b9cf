-- Every value of the nine exports as text, with the first column of its row.
WITH finite_geolocation AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(geolocation_lat) THEN geolocation_lat + 0.0 END AS geolocation_lat,
        CASE WHEN isfinite(geolocation_lng) THEN geolocation_lng + 0.0 END AS geolocation_lng
    )
    FROM raw_geolocation
)
SELECT 'raw_customers' AS table_name, *
FROM (SELECT file_row::VARCHAR AS row_ref, COLUMNS(*)::VARCHAR FROM raw_customers)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_ref))))
UNION ALL
SELECT 'raw_sellers' AS table_name, *
FROM (SELECT file_row::VARCHAR AS row_ref, COLUMNS(*)::VARCHAR FROM raw_sellers)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_ref))))
UNION ALL
SELECT 'raw_products' AS table_name, *
FROM (SELECT file_row::VARCHAR AS row_ref, COLUMNS(*)::VARCHAR FROM raw_products)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_ref))))
UNION ALL
SELECT 'category_translation' AS table_name, *
FROM (SELECT file_row::VARCHAR AS row_ref, COLUMNS(*)::VARCHAR FROM category_translation)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_ref))))
UNION ALL
SELECT 'raw_geolocation' AS table_name, *
FROM (SELECT file_row::VARCHAR AS row_ref, COLUMNS(*)::VARCHAR FROM finite_geolocation)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_ref))))
UNION ALL
SELECT 'raw_orders' AS table_name, *
FROM (SELECT file_row::VARCHAR AS row_ref, COLUMNS(*)::VARCHAR FROM raw_orders)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_ref))))
UNION ALL
SELECT 'raw_order_items' AS table_name, *
FROM (SELECT order_id::VARCHAR AS row_ref, COLUMNS(*)::VARCHAR FROM raw_order_items)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_ref))))
UNION ALL
SELECT 'raw_order_payments' AS table_name, *
FROM (SELECT order_id::VARCHAR AS row_ref, COLUMNS(*)::VARCHAR FROM raw_order_payments)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_ref))))
UNION ALL
SELECT 'raw_order_reviews' AS table_name, *
FROM (SELECT review_id::VARCHAR AS row_ref, COLUMNS(*)::VARCHAR FROM raw_order_reviews)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_ref))))
