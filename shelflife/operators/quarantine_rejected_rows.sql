WITH checked AS (
  SELECT *,
    coalesce(length(date_collected) = 10, false) AS ok_collected,
    coalesce(length(label_date) = 10, false) AS ok_label
  FROM discarded_items
)
SELECT * EXCLUDE (ok_collected, ok_label),
  CASE WHEN NOT ok_collected AND NOT ok_label THEN 'both'
       WHEN NOT ok_collected THEN 'date_collected'
       ELSE 'label_date' END AS reject_reason
FROM checked
WHERE NOT (ok_collected AND ok_label)
