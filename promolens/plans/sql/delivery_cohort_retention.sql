-- Users of each first-delivery week (Monday weeks) with boxes k weeks later.
WITH b AS (SELECT DISTINCT box_id, internal_user_id AS user_id, delivery_date FROM order_boxes
           WHERE status IS NOT NULL AND status <> 'canceled' AND delivery_schedule_type = 'normal'),
uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', delivery_date) AS DATE) AS wk FROM b),
c AS (SELECT user_id, MIN(wk) AS cohort_week FROM uw GROUP BY 1),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, uw.wk) // 7 AS INTEGER) AS week_offset,
       CAST(COUNT(*) AS BIGINT) AS users, CAST(ANY_VALUE(s.cohort_size) AS BIGINT) AS cohort_size
FROM uw JOIN c USING (user_id) JOIN s USING (cohort_week)
WHERE date_diff('day', c.cohort_week, uw.wk) // 7 BETWEEN 0 AND 12
GROUP BY 1, 2
