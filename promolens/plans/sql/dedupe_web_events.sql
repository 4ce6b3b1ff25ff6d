-- First received copy of each web event.
SELECT event_id, user_id, event, client_timestamp, received_at, properties FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM web_track_events) WHERE rn = 1
