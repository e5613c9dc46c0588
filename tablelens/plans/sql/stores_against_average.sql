-- Every store with its total, whether it beats the average store total
-- (over stores with reports) and whether it has any report at all.
WITH reports AS (
  SELECT DISTINCT report_id, store_id, gross_sales
  FROM {register_days}
),
totals AS (
  SELECT store_id,
         coalesce(sum(nanvl(gross_sales, CAST(NULL AS DOUBLE))), 0D) AS total
  FROM reports
  GROUP BY store_id
)
SELECT s.store_id,
       t.total,
       coalesce(t.total > (SELECT avg(total) FROM totals), false) AS above_average,
       EXISTS (SELECT 1 FROM {register_days} r WHERE r.store_id = s.store_id) AS has_reports
FROM {stores} s
LEFT JOIN totals t ON s.store_id = t.store_id
