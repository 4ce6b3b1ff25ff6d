-- One row per box and data-quality problem.
WITH c AS (
  SELECT box_id, 'duplicate' AS "check" FROM order_boxes GROUP BY box_id HAVING COUNT(*) > 1
  UNION SELECT box_id, 'null_status' FROM order_boxes WHERE status IS NULL
  UNION SELECT box_id, 'unknown_status' FROM order_boxes WHERE status IS NOT NULL AND status NOT IN ('shipped', 'canceled', 'skipped', 'pending')
  UNION SELECT box_id, 'null_gov' FROM order_boxes WHERE gov IS NULL
  UNION SELECT box_id, 'null_dessert_plates' FROM order_boxes WHERE dessert_plates IS NULL
  UNION SELECT box_id, 'missing_nth' FROM order_boxes WHERE delivery_schedule_type = 'normal' AND nth_delivery IS NULL
  UNION SELECT box_id, 'off_schedule' FROM order_boxes
        WHERE lpad(CAST(isoyear(delivery_date) % 100 AS VARCHAR), 2, '0') || lpad(CAST(week(delivery_date) AS VARCHAR), 2, '0')
              <> delivery_schedule_name)
SELECT box_id, "check" FROM c
