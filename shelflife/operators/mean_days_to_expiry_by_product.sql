SELECT food_detail, CAST(count(*) AS BIGINT) AS dated_items,
  avg(no_days_untill_expire) AS mean_days,
  min(no_days_untill_expire) AS min_days, max(no_days_untill_expire) AS max_days
FROM published_items
WHERE food_detail IS NOT NULL AND no_days_untill_expire IS NOT NULL
GROUP BY food_detail
