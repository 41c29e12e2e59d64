WITH d AS (SELECT 'diners.zone_id' AS child, 'zones.zone_id' AS parent,
             (SELECT count(DISTINCT zone_id) FROM diners WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM zones)) AS v
  UNION ALL SELECT 'diners.work_zone_id', 'zones.zone_id',
             (SELECT count(DISTINCT work_zone_id) FROM diners WHERE work_zone_id IS NOT NULL AND work_zone_id NOT IN (SELECT zone_id FROM zones))
  UNION ALL SELECT 'restaurants.zone_id', 'zones.zone_id',
             (SELECT count(DISTINCT zone_id) FROM restaurants WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM zones))
  UNION ALL SELECT 'food_orders.zone_id', 'zones.zone_id',
             (SELECT count(DISTINCT zone_id) FROM food_orders WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM zones))
  UNION ALL SELECT 'diners.referred_by_user_id', 'diners.user_id',
             (SELECT count(DISTINCT referred_by_user_id) FROM diners WHERE referred_by_user_id IS NOT NULL AND referred_by_user_id NOT IN (SELECT user_id FROM diners))
  UNION ALL SELECT 'food_orders.user_id', 'diners.user_id',
             (SELECT count(DISTINCT user_id) FROM food_orders WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM diners))
  UNION ALL SELECT 'app_events.user_id', 'diners.user_id',
             (SELECT count(DISTINCT user_id) FROM app_events WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM diners))
  UNION ALL SELECT 'user_subscriptions.user_id', 'diners.user_id',
             (SELECT count(DISTINCT user_id) FROM user_subscriptions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM diners))
  UNION ALL SELECT 'menu_products.restaurant_id', 'restaurants.restaurant_id',
             (SELECT count(DISTINCT restaurant_id) FROM menu_products WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants))
  UNION ALL SELECT 'food_orders.restaurant_id', 'restaurants.restaurant_id',
             (SELECT count(DISTINCT restaurant_id) FROM food_orders WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants))
  UNION ALL SELECT 'catering_orders.restaurant_id', 'restaurants.restaurant_id',
             (SELECT count(DISTINCT restaurant_id) FROM catering_orders WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants))
  UNION ALL SELECT 'order_lines.product_id', 'menu_products.product_id',
             (SELECT count(DISTINCT product_id) FROM order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM menu_products))
  UNION ALL SELECT 'order_lines.order_id', 'food_orders.order_id',
             (SELECT count(DISTINCT order_id) FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM food_orders))
  UNION ALL SELECT 'food_orders.promo_code_id', 'promo_codes.promo_code_id',
             (SELECT count(DISTINCT promo_code_id) FROM food_orders WHERE promo_code_id IS NOT NULL AND promo_code_id NOT IN (SELECT promo_code_id FROM promo_codes))
  UNION ALL SELECT 'user_subscriptions.plan_id', 'subscription_plans.plan_id',
             (SELECT count(DISTINCT plan_id) FROM user_subscriptions WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM subscription_plans))
)
SELECT child, parent, v AS violations, CASE WHEN v = 0 THEN 'ok' ELSE 'failed' END AS status FROM d
UNION ALL SELECT 'deliveries.order_id', 'food_orders.order_id', NULL::BIGINT, 'skipped'
