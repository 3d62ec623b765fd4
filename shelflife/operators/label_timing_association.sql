WITH factors(factor) AS (
  VALUES ('label_type'), ('label_language'), ('food_type'), ('retailer_type')
), long AS (
  UNPIVOT (
    SELECT sign(no_days_untill_expire) AS timing, label_type, label_language, food_type, retailer_type
    FROM published_items WHERE no_days_untill_expire IS NOT NULL
  ) ON label_type, label_language, food_type, retailer_type INTO NAME factor VALUE value
), by_value AS (SELECT factor, value, count(*) AS r FROM long GROUP BY ALL),
by_timing AS (SELECT factor, timing, count(*) AS c FROM long GROUP BY ALL),
cells AS (SELECT factor, value, timing, count(*) AS o FROM long GROUP BY ALL),
sizes AS (
  SELECT factor, count(*) AS n, count(DISTINCT value) - 1 AS v, count(DISTINCT timing) - 1 AS t
  FROM long GROUP BY factor
), chi AS (
  SELECT factor, sum((coalesce(o, 0) - r * c / n) ** 2 / (r * c / n)) AS chi_square
  FROM by_value JOIN by_timing USING (factor) JOIN sizes USING (factor)
  LEFT JOIN cells USING (factor, value, timing)
  GROUP BY factor
)
SELECT factor, coalesce(n, 0) AS items, CAST(chi_square AS DOUBLE) AS chi_square, CAST(v * t AS INTEGER) AS degrees_of_freedom,
  CASE WHEN v * t > 0 THEN sqrt(chi_square / (n * least(v, t))) END AS cramers_v
FROM factors LEFT JOIN sizes USING (factor) LEFT JOIN chi USING (factor)
