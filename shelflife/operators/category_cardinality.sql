WITH profiled AS (
  SELECT * FROM discarded_items
  WHERE length(trim(date_collected, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))) = 10 AND length(trim(label_date, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))) = 10
), long AS (
  UNPIVOT profiled
  ON retailer_type, retailer_detail, food_type, food_detail, label_type, label_language, label_explanation
  INTO NAME column_name VALUE value
), counts AS (
  SELECT column_name, value, count(*) AS rows, count(id) AS id_count
  FROM long
  GROUP BY column_name, value
), totals AS (
  SELECT column_name, sum(rows) AS column_rows, count(*) AS cardinality
  FROM counts
  GROUP BY column_name
)
SELECT column_name, CAST(cardinality AS BIGINT) AS cardinality FROM totals
