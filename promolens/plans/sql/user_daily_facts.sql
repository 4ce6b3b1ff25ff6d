WITH changes AS (
  SELECT user_id, created_at, change_type,
         CAST(timezone('America/New_York', timezone('UTC', created_at)) AS DATE) AS day
  FROM membership_changes
), membership AS (
  SELECT user_id, day, bool_or(change_type = 0) AS activated, bool_or(change_type = 1) AS reactivated,
         bool_or(change_type = 2) AS canceled,
         coalesce(arg_max(coalesce(change_type, -1), struct_pack(a := created_at, b := coalesce(change_type, -1))) IN (0, 1, 4), false) AS active_after
  FROM changes GROUP BY ALL
), boxes AS (
  SELECT internal_user_id AS user_id, delivery_date AS day,
         list_sort(list(DISTINCT delivery_schedule_name) FILTER (delivery_schedule_type = 'normal')) AS schedules,
         list_sort(list(DISTINCT nth_delivery) FILTER (nth_delivery IS NOT NULL)) AS nth_deliveries,
         sum(gov) AS gov, count(*) FILTER (dessert_plates > 0) AS dessert_boxes
  FROM (SELECT DISTINCT * FROM order_boxes) WHERE status <> 'canceled' GROUP BY ALL
), sizes AS (
  SELECT user_id, CAST(timezone('America/New_York', timezone('UTC', client_timestamp)) AS DATE) AS day,
         list_transform(['new_plan_dinners', 'new_plan_servings', 'old_plan_dinners', 'old_plan_servings'],
                        lambda f: TRY_CAST(regexp_extract(CASE WHEN json_valid(properties) THEN json_extract_string(properties, '$.' || f) END, '^[0-9]+$') AS BIGINT)) AS n
  FROM web_track_events WHERE event = 'Subscription Plan Changed' AND user_id IS NOT NULL
), plans AS (
  SELECT user_id, day, bool_or(n[1] * n[2] > n[3] * n[4]) AS upgraded, bool_or(n[1] * n[2] < n[3] * n[4]) AS downgraded
  FROM sizes WHERE n[1] * n[2] <> n[3] * n[4] GROUP BY ALL
), gifts AS (
  SELECT sender_internal_user_id AS user_id,
         CAST(timezone('America/New_York', timezone('UTC', gift_card_order_placed_at)) AS DATE) AS day,
         count(DISTINCT gift_card_order_id) AS gift_cards
  FROM gift_card_orders GROUP BY ALL
), invites AS (
  SELECT referrer_internal_user_id AS user_id, CAST(timezone('America/New_York', timezone('UTC', sent_at)) AS DATE) AS day,
         true AS sent_referral, list_sort(list(DISTINCT sent_to_email) FILTER (sent_to_email IS NOT NULL)) AS invited
  FROM referral_invites GROUP BY ALL
), app AS (
  SELECT internal_user_id AS user_id, CAST(client_timestamp AS DATE) AS day, true AS used_the_app,
         bool_or(CAST(client_timestamp AS TIME) = TIME '00:00:00') AS app_at_midnight
  FROM app_events JOIN user_accounts ON external_user_id = external_id GROUP BY ALL
), days AS (
  SELECT user_id, day FROM membership UNION SELECT user_id, day FROM boxes UNION SELECT user_id, day FROM plans
  UNION SELECT user_id, day FROM gifts UNION SELECT user_id, day FROM invites UNION SELECT user_id, day FROM app
)
SELECT user_id, day, coalesce(activated, false) AS activated, coalesce(reactivated, false) AS reactivated,
       coalesce(canceled, false) AS canceled, active_after, coalesce(schedules, []) AS schedules,
       coalesce(nth_deliveries, []) AS nth_deliveries, coalesce(gov, 0) AS gov, coalesce(dessert_boxes, 0) AS dessert_boxes,
       coalesce(upgraded, false) AS upgraded, coalesce(downgraded, false) AS downgraded, coalesce(gift_cards, 0) AS gift_cards,
       coalesce(sent_referral, false) AS sent_referral, coalesce(invited, []) AS invited,
       coalesce(used_the_app, false) AS used_the_app, coalesce(app_at_midnight, false) AS app_at_midnight
FROM days LEFT JOIN membership USING (user_id, day) LEFT JOIN boxes USING (user_id, day) LEFT JOIN plans USING (user_id, day)
LEFT JOIN gifts USING (user_id, day) LEFT JOIN invites USING (user_id, day) LEFT JOIN app USING (user_id, day)
