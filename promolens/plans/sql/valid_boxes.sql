-- Boxes that count as ordered in the standard window.
SELECT * FROM order_boxes
WHERE delivery_date BETWEEN DATE '2024-01-08' AND DATE '2024-03-31'
  AND status IS NOT NULL AND status <> 'canceled' AND delivery_schedule_type = 'normal'
