-- Grants per discount name and how many the granted user redeemed.
WITH g AS (SELECT g.id, g.user_id, d.name AS discount_name FROM user_discounts g JOIN discounts d ON d.id = g.discount_id),
r AS (SELECT DISTINCT discount_or_promo_id AS id, internal_user_id AS user_id FROM discount_redemptions)
SELECT discount_name, CAST(COUNT(*) AS BIGINT) AS grants, CAST(COUNT(DISTINCT g.user_id) AS BIGINT) AS granted_users,
       CAST(COUNT(r.id) AS BIGINT) AS redeemed_grants, COUNT(r.id) / COUNT(*) AS redemption_rate
FROM g LEFT JOIN r ON r.id = g.id AND r.user_id = g.user_id GROUP BY 1
