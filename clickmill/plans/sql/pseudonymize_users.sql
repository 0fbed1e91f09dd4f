SELECT registration_id, site_id, 'user_' || md5(email)[:8] AS pseudonym,
       count(DISTINCT email) OVER (PARTITION BY md5(email)[:8]) > 1 AS collides
FROM user_registrations
