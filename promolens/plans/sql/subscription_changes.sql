-- Activated / reactivated / canceled per user and period (New York dates).
SELECT c.user_id, p.promo_period,
       COALESCE(BOOL_OR(c.change_type = 0), false) AS activated,
       COALESCE(BOOL_OR(c.change_type = 1), false) AS reactivated,
       COALESCE(BOOL_OR(c.change_type = 2), false) AS canceled
FROM membership_changes c JOIN (VALUES ('promo_period', DATE '2024-01-14'), ('post_promo_period', DATE '2024-01-28'), ('long_term', DATE '2024-03-31')) AS p(promo_period, end_date)
  ON CAST(timezone('America/New_York', timezone('UTC', c.created_at)) AS DATE) BETWEEN DATE '2024-01-08' AND p.end_date
GROUP BY 1, 2
