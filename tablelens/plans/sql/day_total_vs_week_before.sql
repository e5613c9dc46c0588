-- Each store's day total beside its total on the same weekday a week earlier.
WITH reports AS (
  SELECT DISTINCT report_id, store_id, business_day, gross_sales
  FROM {register_days}
),
day_totals AS (
  SELECT store_id, business_day,
         coalesce(sum(nanvl(gross_sales, CAST(NULL AS DOUBLE))), 0D) AS value
  FROM reports
  GROUP BY store_id, business_day
)
SELECT t.store_id, t.business_day, t.value,
       p.value AS prior_value,
       t.value - p.value AS change
FROM day_totals t
LEFT JOIN day_totals p
  ON p.store_id = t.store_id AND p.business_day = date_sub(t.business_day, 7)
