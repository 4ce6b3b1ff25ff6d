-- Earliest valid delivery in the window per user.
SELECT internal_user_id AS user_id, MIN(delivery_date) AS first_delivery_date
FROM order_boxes
WHERE delivery_date BETWEEN DATE '2024-01-08' AND DATE '2024-03-31'
  AND status IS NOT NULL AND status <> 'canceled' AND delivery_schedule_type = 'normal'
GROUP BY 1
