WITH parsed AS (
  SELECT id,
    CASE WHEN regexp_full_match(date_collected, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_collected AS DATE) END AS date_collected,
    CASE WHEN regexp_full_match(label_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(label_date AS DATE) END AS label_date
  FROM discarded_items
  WHERE length(date_collected) = 10 AND length(label_date) = 10
)
SELECT id, date_collected, label_date,
  CAST(date_diff('day', date_collected, label_date) AS INTEGER) AS no_days_untill_expire
FROM parsed
