-- Upgrades and downgrades of plan size per user and period.
WITH e AS (
  SELECT user_id, CAST(timezone('America/New_York', timezone('UTC', client_timestamp)) AS DATE) AS d,
         CASE WHEN regexp_full_match(json_extract_string(try_cast(properties AS JSON), '$.new_plan_dinners'), '[0-9]+') THEN CAST(json_extract_string(try_cast(properties AS JSON), '$.new_plan_dinners') AS BIGINT) END
       * CASE WHEN regexp_full_match(json_extract_string(try_cast(properties AS JSON), '$.new_plan_servings'), '[0-9]+') THEN CAST(json_extract_string(try_cast(properties AS JSON), '$.new_plan_servings') AS BIGINT) END AS nw,
         CASE WHEN regexp_full_match(json_extract_string(try_cast(properties AS JSON), '$.old_plan_dinners'), '[0-9]+') THEN CAST(json_extract_string(try_cast(properties AS JSON), '$.old_plan_dinners') AS BIGINT) END
       * CASE WHEN regexp_full_match(json_extract_string(try_cast(properties AS JSON), '$.old_plan_servings'), '[0-9]+') THEN CAST(json_extract_string(try_cast(properties AS JSON), '$.old_plan_servings') AS BIGINT) END AS od
  FROM web_track_events WHERE event = 'Subscription Plan Changed' AND user_id IS NOT NULL)
SELECT e.user_id, p.promo_period, BOOL_OR(nw > od) AS upgraded, BOOL_OR(nw < od) AS downgraded
FROM e JOIN (VALUES ('promo_period', DATE '2024-01-14'), ('post_promo_period', DATE '2024-01-28'), ('long_term', DATE '2024-03-31')) AS p(promo_period, end_date) ON e.d BETWEEN DATE '2024-01-08' AND p.end_date
WHERE nw IS NOT NULL AND od IS NOT NULL AND nw <> od
GROUP BY 1, 2
