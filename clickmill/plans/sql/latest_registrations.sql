SELECT row_number() OVER (ORDER BY ts DESC, user_id)::INT AS rank, user_id, ts, site_id, country
FROM user_registrations
QUALIFY rank <= 10000
