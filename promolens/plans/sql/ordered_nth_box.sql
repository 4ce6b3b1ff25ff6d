-- Received the n-th box (n = 2, 3), per user and period with boxes.
WITH sd AS (
  SELECT b.internal_user_id AS user_id, p.promo_period, b.delivery_schedule_name, MIN(b.delivery_date) AS d
  FROM order_boxes b JOIN (VALUES ('promo_period', DATE '2024-01-14'), ('post_promo_period', DATE '2024-01-28'), ('long_term', DATE '2024-03-31')) AS p(promo_period, end_date) ON b.delivery_date BETWEEN DATE '2024-01-08' AND p.end_date
  WHERE b.status IS NOT NULL AND b.status <> 'canceled' AND b.delivery_schedule_type = 'normal'
  GROUP BY 1, 2, 3),
dates AS (SELECT DISTINCT user_id, promo_period, d FROM sd),
boxes AS (SELECT DISTINCT box_id, internal_user_id, delivery_date, nth_delivery FROM order_boxes
          WHERE status IS NOT NULL AND status <> 'canceled'),
ns AS (SELECT * FROM (VALUES (2), (3)) AS t(n))
SELECT dt.user_id, dt.promo_period, CAST(ns.n AS INTEGER) AS n,
       COALESCE(BOOL_OR(bx.nth_delivery = ns.n), false) AS ordered
FROM dates dt CROSS JOIN ns
LEFT JOIN boxes bx ON bx.internal_user_id = dt.user_id AND bx.delivery_date = dt.d
GROUP BY 1, 2, 3
