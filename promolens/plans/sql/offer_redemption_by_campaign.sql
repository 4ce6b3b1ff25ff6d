-- Offer uptake per offer campaign and discount.
SELECT offer_campaign_name, discount_name, CAST(COUNT(*) AS BIGINT) AS offers,
       CAST(COUNT(DISTINCT internal_user_id) AS BIGINT) AS users,
       CAST(COUNT(offer_redeemed_at) AS BIGINT) AS redeemed,
       COUNT(offer_redeemed_at) / COUNT(*) AS redemption_rate,
       AVG(epoch_us(offer_redeemed_at) - epoch_us(offer_created_at)) / 86400000000.0 AS avg_days_to_redeem
FROM marketing_offers GROUP BY 1, 2
