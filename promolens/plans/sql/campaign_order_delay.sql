WITH sent AS (
  SELECT campaign, target_name, user_id, min(sent_at) AS clock FROM message_sends
  WHERE status = 'delivered' AND user_id IS NOT NULL GROUP BY ALL),
orders AS (
  SELECT DISTINCT internal_user_id AS user_id, ordered_at FROM box_order_times JOIN order_boxes USING (box_id)
  WHERE delivery_schedule_type = 'normal' AND status <> 'canceled'),
delays AS (
  SELECT campaign, target_name, s.user_id, epoch_us(min(ordered_at)) - epoch_us(any_value(clock)) AS us
  FROM sent s LEFT JOIN orders o ON o.user_id = s.user_id AND ordered_at BETWEEN clock AND clock + INTERVAL 672 HOUR GROUP BY ALL)
SELECT campaign, target_name, count(*) AS recipients, count(*) FILTER (us <= 86400000000) AS ordered_1_day,
  count(*) FILTER (us <= 604800000000) AS ordered_7_days, count(us) AS ordered_28_days, median(us / 3600000000) AS median_hours
FROM delays GROUP BY ALL
