-- Whole-history activity profile per account.
WITH sb AS (SELECT DISTINCT box_id, internal_user_id AS user_id, delivery_schedule_type AS t, delivery_date AS d, gov
            FROM order_boxes WHERE status = 'shipped'),
b AS (SELECT user_id, COUNT(*) FILTER (WHERE t = 'normal') AS boxes, SUM(gov) AS gov,
             MIN(d) FILTER (WHERE t = 'normal') AS first_delivery, MAX(d) FILTER (WHERE t = 'normal') AS last_delivery
      FROM sb GROUP BY 1),
w AS (SELECT user_id, COUNT(DISTINCT event_id) AS web_events FROM web_track_events WHERE user_id IS NOT NULL GROUP BY 1),
a AS (SELECT external_user_id, COUNT(DISTINCT app_event_id) AS app_events FROM app_events GROUP BY 1),
i AS (SELECT referrer_internal_user_id AS user_id, COUNT(*) AS invites FROM referral_invites GROUP BY 1),
g AS (SELECT sender_internal_user_id AS user_id, COUNT(DISTINCT gift_card_order_id) AS gift_cards FROM gift_card_orders GROUP BY 1),
l AS (SELECT user_id, change_type FROM (
        SELECT user_id, change_type, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at DESC, change_type DESC NULLS LAST) AS rn
        FROM membership_changes) WHERE rn = 1)
SELECT u.internal_user_id AS user_id, CAST(COALESCE(b.boxes, 0) AS BIGINT) AS boxes,
       CAST(COALESCE(b.gov, 0) AS DECIMAL(28,2)) AS gov, b.first_delivery, b.last_delivery,
       CAST(COALESCE(w.web_events, 0) AS BIGINT) AS web_events, CAST(COALESCE(a.app_events, 0) AS BIGINT) AS app_events,
       CAST(COALESCE(i.invites, 0) AS BIGINT) AS invites, CAST(COALESCE(g.gift_cards, 0) AS BIGINT) AS gift_cards,
       CASE WHEN l.user_id IS NULL THEN NULL ELSE COALESCE(l.change_type IN (0, 1, 4), false) END AS active
FROM user_accounts u
LEFT JOIN b ON b.user_id = u.internal_user_id LEFT JOIN w ON w.user_id = u.internal_user_id
LEFT JOIN a ON a.external_user_id = u.external_id LEFT JOIN i ON i.user_id = u.internal_user_id
LEFT JOIN g ON g.user_id = u.internal_user_id LEFT JOIN l ON l.user_id = u.internal_user_id
