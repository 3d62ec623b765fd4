WITH cleaned AS (
  SELECT
    CASE WHEN regexp_full_match(date_collected, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_collected AS DATE) END AS date_collected,
    array_to_string(list_transform(string_split(retailer_type, ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') AS retailer_type,
    retailer_detail,
    array_to_string(list_transform(string_split(food_type, ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') AS food_type,
    array_to_string(list_transform(string_split(food_detail, ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') AS food_detail,
    label_type,
    label_language,
    CASE WHEN regexp_full_match(label_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(label_date AS DATE) END AS label_date,
    approximate_dollar_value,
    collection_lat,
    collection_long
  FROM discarded_items
  WHERE length(date_collected) = 10 AND length(label_date) = 10
), clean_items AS (
  SELECT *, CAST(date_diff('day', date_collected, label_date) AS INTEGER) AS no_days_untill_expire
  FROM cleaned
)
SELECT * FROM clean_items
