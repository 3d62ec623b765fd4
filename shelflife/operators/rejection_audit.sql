SELECT CAST(count(*) AS BIGINT) AS rows_in,
  CAST(count(*) FILTER (WHERE length(date_collected) = 10 AND length(label_date) = 10) AS BIGINT) AS rows_kept,
  CAST(count(*) - count(*) FILTER (WHERE length(date_collected) = 10 AND length(label_date) = 10) AS BIGINT) AS rows_rejected
FROM discarded_items
