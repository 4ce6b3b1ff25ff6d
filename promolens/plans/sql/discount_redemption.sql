-- Discount names redeemed by the user they were granted to.
SELECT g.user_id, d.name AS discount_name, CAST(COUNT(DISTINCT r.redemption_id) AS BIGINT) AS redemptions
FROM user_discounts g JOIN discounts d ON d.id = g.discount_id
JOIN discount_redemptions r ON r.discount_or_promo_id = g.id AND r.internal_user_id = g.user_id
GROUP BY 1, 2
