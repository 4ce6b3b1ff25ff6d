-- Rows and the largest lag per source and lateness bucket.
WITH l AS (
  SELECT 'web' AS source, epoch_us(received_at) - epoch_us(client_timestamp) AS lag FROM web_track_events
  UNION ALL SELECT 'app', epoch_us(received_at) - epoch_us(client_timestamp) FROM app_events)
SELECT source, CASE WHEN lag < 0 THEN 'negative' WHEN lag < 60000000 THEN 'under_1m' WHEN lag < 3600000000 THEN 'under_1h'
                    WHEN lag < 86400000000 THEN 'under_1d' WHEN lag < 864000000000 THEN 'under_10d' ELSE 'later' END AS bucket,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(trunc(MAX(lag) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY 1, 2
