-- Invites per sending month and those that became an account within 30 days.
WITH i AS (SELECT invite_id, sent_at, lower(trim(sent_to_email)) AS k FROM referral_invites WHERE sent_to_email IS NOT NULL),
a AS (SELECT lower(trim(email)) AS k, created_at FROM user_accounts WHERE email IS NOT NULL),
c AS (SELECT DISTINCT i.invite_id FROM i JOIN a ON a.k = i.k
      WHERE a.created_at > i.sent_at AND a.created_at <= i.sent_at + INTERVAL 720 HOUR)
SELECT CAST(date_trunc('month', i.sent_at) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS invites,
       CAST(COUNT(c.invite_id) AS BIGINT) AS converted, COUNT(c.invite_id) / COUNT(*) AS conversion_rate
FROM i LEFT JOIN c USING (invite_id) GROUP BY 1
