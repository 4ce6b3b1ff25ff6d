-- Plan-change candidates (name trimmed, any case; first received copy) with the reason they are unusable.
WITH c AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
                          FROM web_track_events WHERE lower(trim(event)) = 'subscription plan changed') WHERE rn = 1),
v AS (SELECT *, CASE WHEN json_valid(properties) AND json_type(properties) = 'OBJECT' THEN CAST(properties AS JSON) END AS j FROM c)
SELECT event_id, user_id, client_timestamp,
  CASE WHEN event <> 'Subscription Plan Changed' THEN 'bad_name'
       WHEN j IS NULL THEN 'broken_json'
       WHEN json_extract_string(j, '$.new_plan_dinners') IS NULL OR json_extract_string(j, '$.new_plan_servings') IS NULL
         OR json_extract_string(j, '$.old_plan_dinners') IS NULL OR json_extract_string(j, '$.old_plan_servings') IS NULL THEN 'missing_field'
       WHEN NOT (regexp_full_match(json_extract_string(j, '$.new_plan_dinners'), '[0-9]+')
             AND regexp_full_match(json_extract_string(j, '$.new_plan_servings'), '[0-9]+')
             AND regexp_full_match(json_extract_string(j, '$.old_plan_dinners'), '[0-9]+')
             AND regexp_full_match(json_extract_string(j, '$.old_plan_servings'), '[0-9]+')) THEN 'bad_value'
  END AS reason
FROM v
