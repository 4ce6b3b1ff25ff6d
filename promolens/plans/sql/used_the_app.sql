-- App use per user and period (times as stored; the end date counts only at midnight).
SELECT u.internal_user_id AS user_id, p.promo_period, true AS used_the_app
FROM app_events a JOIN user_accounts u ON a.external_user_id = u.external_id
JOIN (VALUES ('promo_period', DATE '2024-01-14'), ('post_promo_period', DATE '2024-01-28'), ('long_term', DATE '2024-03-31')) AS p(promo_period, end_date) ON CAST(a.client_timestamp AS DATE) >= DATE '2024-01-08' AND a.client_timestamp <= CAST(p.end_date AS TIMESTAMP)
GROUP BY 1, 2
