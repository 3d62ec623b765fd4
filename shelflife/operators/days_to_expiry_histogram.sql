SELECT no_days_untill_expire, CAST(count(*) AS BIGINT) AS items
FROM published_items WHERE no_days_untill_expire IS NOT NULL GROUP BY 1
