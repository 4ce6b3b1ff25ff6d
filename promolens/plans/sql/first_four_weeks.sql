-- Boxes in the first four weeks from the first delivery; an order in week four.
WITH sd AS (
  SELECT internal_user_id AS user_id, delivery_schedule_name, MIN(delivery_date) AS d
  FROM order_boxes
  WHERE delivery_date BETWEEN DATE '2024-01-08' AND DATE '2024-03-31'
    AND status IS NOT NULL AND status <> 'canceled' AND delivery_schedule_type = 'normal'
  GROUP BY 1, 2),
dates AS (SELECT DISTINCT user_id, d FROM sd),
c AS (SELECT user_id, MIN(d) AS f FROM dates GROUP BY 1),
w AS (SELECT dates.user_id, (date_diff('day', c.f - CAST(dayofweek(c.f) AS INTEGER), dates.d - CAST(dayofweek(dates.d) AS INTEGER)) // 7) AS wk
      FROM dates JOIN c USING (user_id))
SELECT user_id, CAST(COUNT(*) FILTER (WHERE wk < 4) AS BIGINT) AS num_boxes_first_4_weeks,
       COALESCE(BOOL_OR(wk = 3), false) AS ordered_week_4
FROM w GROUP BY 1
