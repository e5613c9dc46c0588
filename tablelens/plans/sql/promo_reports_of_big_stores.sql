-- Promo reports of the first-series stores in the first half of 2024,
-- with a size band from the store's floor area (no area: online store).
SELECT DISTINCT
  r.report_id,
  s.store_code,
  r.business_day,
  CASE
    WHEN s.floor_area_m2 IS NULL THEN 'online'
    WHEN s.floor_area_m2 >= 1000 THEN 'large'
    ELSE 'small'
  END AS size_band
FROM {register_days} r
JOIN {stores} s ON r.store_id = s.store_id
WHERE r.promo = true
  AND r.business_day BETWEEN DATE'2024-01-01' AND DATE'2024-06-30'
  AND s.store_code LIKE 'ST-0%'
  AND r.visitors IS NOT NULL
  AND r.gross_sales IS NOT NULL AND NOT isnan(r.gross_sales)
