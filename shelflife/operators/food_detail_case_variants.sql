WITH s AS (
  SELECT array_to_string(list_transform(string_split(food_detail, ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') AS merged, food_detail AS raw, count(*) AS n
  FROM discarded_items
  WHERE food_detail IS NOT NULL
  GROUP BY 1, 2
)
SELECT merged AS food_detail, CAST(count(*) AS INTEGER) AS spellings,
  list_sort(list(raw)) AS raw_values, CAST(sum(n) AS BIGINT) AS rows
FROM s
GROUP BY merged
HAVING count(*) >= 2
