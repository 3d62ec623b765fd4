WITH statuses(status) AS (VALUES ('missing'), ('zero'), ('negative'), ('high'), ('ok')),
classified AS (
  SELECT CASE
    WHEN approximate_dollar_value IS NULL OR isnan(approximate_dollar_value) THEN 'missing'
    WHEN approximate_dollar_value = 0 THEN 'zero'
    WHEN approximate_dollar_value < 0 THEN 'negative'
    WHEN approximate_dollar_value > 100.0 THEN 'high'
    ELSE 'ok' END AS status
  FROM discarded_items
),
g AS (SELECT status, count(*) AS items FROM classified GROUP BY status),
n AS (SELECT count(*) AS all_items FROM discarded_items)
SELECT s.status, CAST(coalesce(g.items, 0) AS BIGINT) AS items,
  CAST(coalesce(g.items, 0) AS DOUBLE) / n.all_items * 100 AS pct
FROM statuses s LEFT JOIN g USING (status), n
