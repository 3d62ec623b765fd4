SELECT
  CASE WHEN regexp_full_match(date_collected, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_collected AS DATE) END AS date_collected,
  retailer_type, retailer_detail, food_type, food_detail, label_type, label_language,
  CASE WHEN regexp_full_match(label_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(label_date AS DATE) END AS label_date,
  approximate_dollar_value, collection_lat, collection_long, label_explanation
FROM discarded_items
