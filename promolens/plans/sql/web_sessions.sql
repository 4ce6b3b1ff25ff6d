-- Sessions of signed-in users split by more than 30 minutes of inactivity.
WITH e AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
                          FROM web_track_events WHERE user_id IS NOT NULL) WHERE rn = 1),
f AS (SELECT *, CASE WHEN LAG(client_timestamp) OVER (PARTITION BY user_id ORDER BY client_timestamp) IS NULL
                       OR client_timestamp - LAG(client_timestamp) OVER (PARTITION BY user_id ORDER BY client_timestamp) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_session FROM e),
s AS (SELECT *, SUM(new_session) OVER (PARTITION BY user_id ORDER BY client_timestamp ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, MIN(client_timestamp) AS session_start, MAX(client_timestamp) AS session_end,
       CAST(COUNT(*) AS BIGINT) AS events, CAST(COUNT(*) FILTER (WHERE event = 'Subscription Plan Changed') AS BIGINT) AS plan_changes
FROM s GROUP BY user_id, sid
