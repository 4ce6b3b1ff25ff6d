-- Gift card senders per period with their distinct orders.
SELECT g.sender_internal_user_id AS user_id, p.promo_period, true AS gift_card_purchase,
       CAST(COUNT(DISTINCT g.gift_card_order_id) AS BIGINT) AS orders
FROM gift_card_orders g JOIN (VALUES ('promo_period', DATE '2024-01-14'), ('post_promo_period', DATE '2024-01-28'), ('long_term', DATE '2024-03-31')) AS p(promo_period, end_date)
  ON CAST(timezone('America/New_York', timezone('UTC', g.gift_card_order_placed_at)) AS DATE) BETWEEN DATE '2024-01-08' AND p.end_date
GROUP BY 1, 2
