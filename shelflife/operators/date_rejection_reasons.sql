WITH long AS (
  SELECT 'date_collected' AS column_name, date_collected AS v FROM discarded_items
  UNION ALL
  SELECT 'label_date', label_date FROM discarded_items
)
SELECT column_name,
  CASE WHEN v IS NULL THEN 'null'
       WHEN length(v) <> 10 THEN 'wrong_length'
       WHEN (CASE WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(v AS DATE) END) IS NULL THEN 'unparseable'
       ELSE 'valid' END AS reason,
  CAST(count(*) AS BIGINT) AS rows
FROM long
GROUP BY 1, 2
