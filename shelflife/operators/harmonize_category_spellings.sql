WITH cleaned AS (
  SELECT
    row_number() OVER () AS item,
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
), spelt AS (
  SELECT 'retailer_type' AS name, retailer_type AS value FROM cleaned
  UNION ALL SELECT 'food_type', food_type FROM cleaned
  UNION ALL SELECT 'food_detail', food_detail FROM cleaned
), counted AS (
  SELECT name, value, trim(regexp_replace(lower(value), '[\s-]+', ' ', 'g')) AS category, count(*) AS items
  FROM spelt WHERE value IS NOT NULL GROUP BY ALL
), preferred AS (
  SELECT name, category, value
  FROM counted
  QUALIFY row_number() OVER (PARTITION BY name, category ORDER BY items DESC, value) = 1
), spelling AS (
  SELECT counted.name, counted.value, preferred.value AS preferred
  FROM counted JOIN preferred USING (name, category)
)
SELECT date_collected, r.preferred AS retailer_type, retailer_detail, t.preferred AS food_type,
  d.preferred AS food_detail, label_type, label_language, label_date, approximate_dollar_value,
  collection_lat, collection_long,
  CAST(date_diff('day', date_collected, label_date) AS INTEGER) AS no_days_untill_expire
FROM cleaned
LEFT JOIN spelling r ON r.name = 'retailer_type' AND r.value = retailer_type
LEFT JOIN spelling t ON t.name = 'food_type' AND t.value = food_type
LEFT JOIN spelling d ON d.name = 'food_detail' AND d.value = food_detail
