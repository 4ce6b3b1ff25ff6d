-- Validity intervals of kept status changes per user.
WITH k AS (SELECT user_id, created_at, MAX(change_type) AS change_type FROM membership_changes
           WHERE change_type IS NOT NULL GROUP BY 1, 2)
SELECT user_id, created_at AS valid_from, LEAD(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS valid_to,
       change_type, change_type IN (0, 1, 4) AS active
FROM k
