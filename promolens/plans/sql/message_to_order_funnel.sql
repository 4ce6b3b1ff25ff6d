WITH sent AS (
  SELECT campaign, target_name, user_id, min(sent_at) AS clock FROM message_sends
  WHERE status = 'delivered' AND user_id IS NOT NULL GROUP BY ALL),
orders AS (
  SELECT DISTINCT internal_user_id AS user_id, ordered_at FROM box_order_times JOIN order_boxes USING (box_id)
  WHERE delivery_schedule_type = 'normal' AND status <> 'canceled'),
visits AS (
  SELECT campaign, target_name, s.user_id, any_value(clock) AS clock, count(event) AS events,
    min(client_timestamp) FILTER (event = 'Checkout Started') AS checkout
  FROM sent s LEFT JOIN web_track_events w ON w.user_id = s.user_id AND client_timestamp BETWEEN clock AND clock + INTERVAL 672 HOUR GROUP BY ALL)
SELECT campaign, target_name, count(*) AS recipients, count(*) FILTER (events > 0) AS visited, count(checkout) AS checked_out,
  count(*) FILTER (EXISTS (SELECT 1 FROM orders o WHERE o.user_id = v.user_id AND ordered_at BETWEEN checkout AND clock + INTERVAL 672 HOUR)) AS ordered
FROM visits v GROUP BY ALL
