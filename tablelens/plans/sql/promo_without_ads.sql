-- Store-days with a promo but no ad spend, and store-days with ad spend but no promo.
WITH promo AS (
  SELECT DISTINCT store_id, business_day FROM {register_days} WHERE promo = true
),
ads AS (
  SELECT DISTINCT store_id, business_day FROM {register_days}
  WHERE nanvl(ad_spend, CAST(NULL AS DOUBLE)) > 0
)
SELECT store_id, business_day, 'promo_only' AS side
FROM (SELECT * FROM promo EXCEPT SELECT * FROM ads)
UNION ALL
SELECT store_id, business_day, 'ads_only' AS side
FROM (SELECT * FROM ads EXCEPT SELECT * FROM promo)
