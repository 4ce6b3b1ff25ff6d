-- Box volume, status counts, users and shipped revenue per schedule and type.
WITH b AS (SELECT DISTINCT * FROM order_boxes)
SELECT delivery_schedule_name, delivery_schedule_type, CAST(COUNT(*) AS BIGINT) AS boxes,
       CAST(COUNT(*) FILTER (WHERE status = 'shipped') AS BIGINT) AS shipped,
       CAST(COUNT(*) FILTER (WHERE status = 'canceled') AS BIGINT) AS canceled,
       CAST(COUNT(*) FILTER (WHERE status = 'skipped') AS BIGINT) AS skipped,
       CAST(COUNT(*) FILTER (WHERE status IS NULL) AS BIGINT) AS null_status,
       CAST(COUNT(DISTINCT internal_user_id) AS BIGINT) AS users,
       CAST(COALESCE(SUM(gov) FILTER (WHERE status = 'shipped'), 0) AS DECIMAL(28,2)) AS shipped_gov
FROM b GROUP BY 1, 2
