-- Active at each period end from the deciding change up to then.
WITH ranked AS (
  SELECT c.user_id, p.promo_period, c.change_type,
         ROW_NUMBER() OVER (PARTITION BY c.user_id, p.promo_period
                            ORDER BY c.created_at DESC, c.change_type DESC NULLS LAST) AS rn
  FROM membership_changes c JOIN (VALUES ('promo_period', DATE '2024-01-14'), ('post_promo_period', DATE '2024-01-28'), ('long_term', DATE '2024-03-31')) AS p(promo_period, end_date) ON CAST(timezone('America/New_York', timezone('UTC', c.created_at)) AS DATE) <= p.end_date)
SELECT user_id, promo_period, COALESCE(change_type IN (0, 1, 4), false) AS active_at_end
FROM ranked WHERE rn = 1
