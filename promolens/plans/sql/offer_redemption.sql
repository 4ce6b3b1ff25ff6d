-- Redeemed offer campaign and discount per user, at any time.
SELECT internal_user_id AS user_id, offer_campaign_name, discount_name,
       MIN(offer_redeemed_at) AS first_redeemed_at, CAST(COUNT(*) AS BIGINT) AS grants
FROM marketing_offers GROUP BY 1, 2, 3 HAVING MIN(offer_redeemed_at) IS NOT NULL
