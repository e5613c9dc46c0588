-- Reports ranked 11 to 20 by gross sales (ties by report id).
SELECT report_id, store_id, gross_sales
FROM (
  SELECT DISTINCT report_id, store_id, gross_sales
  FROM {register_days}
  WHERE gross_sales IS NOT NULL AND NOT isnan(gross_sales)
)
ORDER BY gross_sales DESC, report_id ASC
LIMIT 10 OFFSET 10
