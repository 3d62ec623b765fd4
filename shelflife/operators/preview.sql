SELECT CAST(row_number() OVER (ORDER BY id ASC NULLS LAST, date_collected ASC NULLS FIRST,
    retailer_type ASC NULLS FIRST, retailer_detail ASC NULLS FIRST, food_type ASC NULLS FIRST,
    food_detail ASC NULLS FIRST, label_type ASC NULLS FIRST, label_language ASC NULLS FIRST,
    label_date ASC NULLS FIRST, approximate_dollar_value ASC NULLS FIRST, image_id ASC NULLS FIRST,
    collection_lat ASC NULLS FIRST, collection_long ASC NULLS FIRST, label_explanation ASC NULLS FIRST) AS INTEGER) AS position,
  id, date_collected, retailer_type, retailer_detail, food_type, food_detail, label_type, label_language, label_date, approximate_dollar_value, image_id, collection_lat, collection_long, label_explanation
FROM discarded_items
ORDER BY position
LIMIT 5
