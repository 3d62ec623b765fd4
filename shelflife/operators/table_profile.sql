WITH c AS (
  SELECT CAST(count(*) AS BIGINT) AS raw_rows,
         CAST(count(*) FILTER (WHERE length(date_collected) = 10 AND length(label_date) = 10) AS BIGINT) AS cleaned_rows
  FROM discarded_items
), raw_columns(position, column_name, data_type) AS (
  VALUES
    (1, 'id', 'bigint'),
    (2, 'date_collected', 'string'),
    (3, 'retailer_type', 'string'),
    (4, 'retailer_detail', 'string'),
    (5, 'food_type', 'string'),
    (6, 'food_detail', 'string'),
    (7, 'label_type', 'string'),
    (8, 'label_language', 'string'),
    (9, 'label_date', 'string'),
    (10, 'approximate_dollar_value', 'double'),
    (11, 'image_id', 'string'),
    (12, 'collection_lat', 'double'),
    (13, 'collection_long', 'double'),
    (14, 'label_explanation', 'string')
), cleaned_columns(position, column_name, data_type) AS (
  VALUES
    (1, 'date_collected', 'date'),
    (2, 'retailer_type', 'string'),
    (3, 'retailer_detail', 'string'),
    (4, 'food_type', 'string'),
    (5, 'food_detail', 'string'),
    (6, 'label_type', 'string'),
    (7, 'label_language', 'string'),
    (8, 'label_date', 'date'),
    (9, 'approximate_dollar_value', 'double'),
    (10, 'collection_lat', 'double'),
    (11, 'collection_long', 'double'),
    (12, 'no_days_untill_expire', 'int')
)
SELECT 'raw' AS stage, position, column_name, data_type, raw_rows AS row_count, 14 AS column_count
FROM raw_columns, c
UNION ALL
SELECT 'cleaned', position, column_name, data_type, cleaned_rows, 12
FROM cleaned_columns, c
