-- The ten signed-in users with the most distinct web events.
WITH u AS (SELECT user_id, COUNT(DISTINCT event_id) AS events FROM web_track_events WHERE user_id IS NOT NULL GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, CAST(events AS BIGINT) AS events,
       events / (SELECT SUM(events) FROM u) AS share
FROM u ORDER BY events DESC, user_id LIMIT 10
