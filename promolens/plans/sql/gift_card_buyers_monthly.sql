-- Gift card buyers, orders and amount per New York month.
WITH g AS (SELECT DISTINCT gift_card_order_id, sender_internal_user_id, gift_card_order_placed_at, amount FROM gift_card_orders)
SELECT date_trunc('month', CAST(timezone('America/New_York', timezone('UTC', gift_card_order_placed_at)) AS DATE)) AS month,
       CAST(COUNT(DISTINCT sender_internal_user_id) AS BIGINT) AS buyers, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount
FROM g GROUP BY 1
