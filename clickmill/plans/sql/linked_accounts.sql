WITH RECURSIVE held AS (
    SELECT user_id, kind,
           translate(trim(sent, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS identifier
    FROM (SELECT user_id, unnest([1, 2]) AS kind, unnest([wallet_address, email]) AS sent FROM user_registrations)
    WHERE identifier <> ''
), spokes AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY kind, identifier) AS other FROM held
), links AS (
    SELECT user_id, other FROM spokes UNION SELECT other, user_id FROM spokes
), reached AS (
    -- Only a user without a smaller neighbour can name a group.
    SELECT user_id, user_id AS origin FROM user_registrations
    WHERE user_id NOT IN (SELECT user_id FROM links WHERE other < user_id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (user_id) WHERE other > origin
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id
