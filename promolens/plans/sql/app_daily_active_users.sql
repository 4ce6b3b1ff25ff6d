-- Daily distinct app users and events per platform and for both.
SELECT CAST(client_timestamp AS DATE) AS day, platform, CAST(COUNT(DISTINCT external_user_id) AS BIGINT) AS users,
       CAST(COUNT(DISTINCT app_event_id) AS BIGINT) AS events
FROM app_events WHERE external_user_id IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT CAST(client_timestamp AS DATE), 'all', CAST(COUNT(DISTINCT external_user_id) AS BIGINT), CAST(COUNT(DISTINCT app_event_id) AS BIGINT)
FROM app_events WHERE external_user_id IS NOT NULL GROUP BY 1
