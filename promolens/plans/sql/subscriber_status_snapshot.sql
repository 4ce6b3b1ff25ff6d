-- Active and inactive subscribers at each month end (New York dates).
WITH days AS (SELECT CAST(d AS DATE) - 1 AS snapshot_date FROM range(DATE '2023-08-01', DATE '2024-08-01', INTERVAL 1 MONTH) t(d)),
ranked AS (
  SELECT s.snapshot_date, c.user_id, c.change_type,
         ROW_NUMBER() OVER (PARTITION BY s.snapshot_date, c.user_id ORDER BY c.created_at DESC, c.change_type DESC NULLS LAST) AS rn
  FROM membership_changes c JOIN days s ON CAST(timezone('America/New_York', timezone('UTC', c.created_at)) AS DATE) <= s.snapshot_date)
SELECT snapshot_date, CAST(COUNT(*) FILTER (WHERE change_type IN (0, 1, 4)) AS BIGINT) AS active,
       CAST(COUNT(*) FILTER (WHERE change_type IS NULL OR change_type NOT IN (0, 1, 4)) AS BIGINT) AS inactive
FROM ranked WHERE rn = 1 GROUP BY 1
