-- Date, string, math and null functions over each distinct report.
SELECT
  report_id,
  date_format(business_day, 'yyyy-MM') AS month_text,
  date_format(business_day, 'EEE') AS weekday,
  replace(lower(register), '-', '') AS register_lc,
  CASE WHEN gross_sales IS NULL OR isnan(gross_sales) THEN CAST(NULL AS DOUBLE)
       ELSE round(gross_sales - coalesce(returns_amount, 0D), 2) END AS net,
  timestampdiff(HOUR, CAST(business_day AS TIMESTAMP_NTZ), reported_at) AS lag_hours,
  try_divide(transactions, nullif(visitors, 0)) AS per_visit
FROM (
  SELECT DISTINCT report_id, business_day, register, gross_sales, returns_amount,
                  reported_at, transactions, visitors
  FROM {register_days}
)
