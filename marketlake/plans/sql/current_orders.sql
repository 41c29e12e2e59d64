SELECT order_id, user_id, restaurant_id, driver_id, zone_id, created_at, status, subtotal, delivery_fee, discount_amount,
       tip_amount, total, promo_code_id, is_subscription_order, platform, payment_method, estimated_delivery_mins,
       actual_delivery_mins, updated_at
FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
