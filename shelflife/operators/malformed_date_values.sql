WITH long AS (
  SELECT 'date_collected' AS column_name, date_collected AS raw_value FROM discarded_items
  UNION ALL
  SELECT 'label_date', label_date FROM discarded_items
)
SELECT column_name, raw_value, CAST(count(*) AS BIGINT) AS rows
FROM long
WHERE raw_value IS NOT NULL AND (CASE WHEN regexp_full_match(raw_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(raw_value AS DATE) END) IS NULL
GROUP BY 1, 2
