-- Registers with more than 100 reports: distinct stores, promo sales
-- (NaN counts as missing) and the sorted list of stores they served.
SELECT
  register,
  count(*) AS n_reports,
  CAST(size(collect_set(store_id)) AS BIGINT) AS n_stores,
  sum(nanvl(gross_sales, CAST(NULL AS DOUBLE))) FILTER (WHERE promo) AS promo_sales,
  array_join(transform(array_sort(collect_set(store_id)), x -> CAST(x AS STRING)), ',') AS store_list
FROM {register_days}
GROUP BY register
HAVING count(*) > 100
