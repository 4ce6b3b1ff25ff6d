-- Got a box in schedule 2403, per user and period with deliveries.
SELECT b.internal_user_id AS user_id, p.promo_period, BOOL_OR(b.delivery_schedule_name = '2403') AS ordered_ds
FROM order_boxes b JOIN (VALUES ('promo_period', DATE '2024-01-14'), ('post_promo_period', DATE '2024-01-28'), ('long_term', DATE '2024-03-31')) AS p(promo_period, end_date) ON b.delivery_date BETWEEN DATE '2024-01-08' AND p.end_date
WHERE b.status IS NOT NULL AND b.status <> 'canceled' AND b.delivery_schedule_type = 'normal'
GROUP BY 1, 2
