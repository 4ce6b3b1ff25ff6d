-- E-mail addresses shared by several accounts, ignoring case and surrounding spaces.
SELECT lower(trim(email)) AS email_key, CAST(COUNT(*) AS BIGINT) AS accounts, list_sort(list(internal_user_id)) AS user_ids
FROM user_accounts WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
