WITH RECURSIVE points AS (
    SELECT id, 'email ' || lower(trim(email, ' ')) AS point
    FROM app_users WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g')
    FROM app_users WHERE regexp_matches(phone, '[1-9]')
), hubs AS (
    SELECT id, min(id) OVER (PARTITION BY point) AS hub FROM points
), links AS (
    SELECT id AS one, hub AS other FROM hubs UNION SELECT hub, id FROM hubs
), reach AS (
    SELECT id AS user_id, id AS origin FROM app_users
    UNION
    SELECT other, origin FROM reach JOIN links ON one = user_id WHERE origin < other
), contacts AS (
    SELECT user_id, min(origin) AS contact_id FROM reach GROUP BY user_id
)
SELECT *, count(*) OVER (PARTITION BY contact_id) AS accounts FROM contacts
