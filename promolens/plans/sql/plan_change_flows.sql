-- Plan changes from each old plan to each new plan.
WITH f AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
                          FROM web_track_events WHERE event = 'Subscription Plan Changed') WHERE rn = 1),
v AS (SELECT user_id,
        json_extract_string(try_cast(properties AS JSON), '$.old_plan_dinners') AS od,
        json_extract_string(try_cast(properties AS JSON), '$.old_plan_servings') AS os,
        json_extract_string(try_cast(properties AS JSON), '$.new_plan_dinners') AS nd,
        json_extract_string(try_cast(properties AS JSON), '$.new_plan_servings') AS ns FROM f)
SELECT CAST(od AS INTEGER) AS old_dinners, CAST(os AS INTEGER) AS old_servings, CAST(nd AS INTEGER) AS new_dinners,
       CAST(ns AS INTEGER) AS new_servings, CAST(COUNT(*) AS BIGINT) AS events, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users
FROM v WHERE regexp_full_match(od, '[0-9]+') AND regexp_full_match(os, '[0-9]+') AND regexp_full_match(nd, '[0-9]+') AND regexp_full_match(ns, '[0-9]+')
GROUP BY 1, 2, 3, 4
