-- Boxes, gross order value and dessert boxes per user and period.
WITH sd AS (
  SELECT b.internal_user_id AS user_id, p.promo_period, b.delivery_schedule_name, MIN(b.delivery_date) AS d
  FROM order_boxes b JOIN (VALUES ('promo_period', DATE '2024-01-14'), ('post_promo_period', DATE '2024-01-28'), ('long_term', DATE '2024-03-31')) AS p(promo_period, end_date) ON b.delivery_date BETWEEN DATE '2024-01-08' AND p.end_date
  WHERE b.status IS NOT NULL AND b.status <> 'canceled' AND b.delivery_schedule_type = 'normal'
  GROUP BY 1, 2, 3),
dates AS (SELECT DISTINCT user_id, promo_period, d FROM sd),
boxes AS (SELECT DISTINCT box_id, internal_user_id, delivery_date, gov, dessert_plates FROM order_boxes
          WHERE status IS NOT NULL AND status <> 'canceled')
SELECT dt.user_id, dt.promo_period,
       CAST(COUNT(DISTINCT dt.d) AS BIGINT) AS total_boxes_ordered,
       CAST(COALESCE(SUM(bx.gov), 0) AS DECIMAL(28,2)) AS gov,
       CAST(COUNT(DISTINCT CASE WHEN bx.dessert_plates > 0 THEN bx.box_id END) AS BIGINT) AS desserts_ordered
FROM dates dt LEFT JOIN boxes bx ON bx.internal_user_id = dt.user_id AND bx.delivery_date = dt.d
GROUP BY 1, 2
