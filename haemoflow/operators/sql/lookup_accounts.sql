-- Every account's upper-cased username and every stored e-mail, resolved to accounts.
WITH k AS (SELECT DISTINCT lookup_key FROM (SELECT upper(username) AS lookup_key FROM user_account
                                            UNION ALL SELECT email FROM user_account) WHERE lookup_key IS NOT NULL),
m AS (SELECT k.lookup_key, u.user_id, 'username' AS matched_on FROM k JOIN user_account u
        ON strip_accents(lower(k.lookup_key)) = strip_accents(lower(u.username))
      UNION ALL
      SELECT k.lookup_key, u.user_id, 'email' FROM k JOIN user_account u
        ON strip_accents(lower(k.lookup_key)) = strip_accents(lower(u.email)))
SELECT lookup_key, user_id, max(matched_on) AS matched_on FROM m GROUP BY lookup_key, user_id
