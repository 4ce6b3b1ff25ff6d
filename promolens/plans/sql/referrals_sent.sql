-- Distinct invited addresses and any invite, per referrer and period.
SELECT r.referrer_internal_user_id AS user_id, p.promo_period,
       CAST(COUNT(DISTINCT r.sent_to_email) AS BIGINT) AS num_referrals_sent, true AS sent_referral
FROM referral_invites r JOIN (VALUES ('promo_period', DATE '2024-01-14'), ('post_promo_period', DATE '2024-01-28'), ('long_term', DATE '2024-03-31')) AS p(promo_period, end_date) ON CAST(timezone('America/New_York', timezone('UTC', r.sent_at)) AS DATE) BETWEEN DATE '2024-01-08' AND p.end_date
GROUP BY 1, 2
