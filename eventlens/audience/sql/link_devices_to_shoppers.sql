WITH RECURSIVE
devices AS (
    SELECT user_pseudo_id AS id, min(event_timestamp) FILTER (is_session) AS started
    FROM log WHERE user_pseudo_id IS NOT NULL GROUP BY ALL
),
links AS (
    SELECT DISTINCT user_pseudo_id AS id,
        list_filter(event_params, lambda p: p.key = 'account')[1].value.string_value AS account
    FROM app_events WHERE event_name = 'login' AND user_pseudo_id IS NOT NULL AND account <> ''
),
reaches(id, origin) AS (
    SELECT id, id FROM devices
    UNION
    SELECT there.id, origin
    FROM reaches JOIN links AS here USING (id) JOIN links AS there USING (account)
    WHERE origin < there.id
),
members AS (SELECT id, min(origin) AS shopper_id FROM reaches GROUP BY id),
shoppers AS (
    SELECT shopper_id, count(DISTINCT id) AS devices, count(DISTINCT account) AS accounts,
        min(started) AS first_session
    FROM members JOIN devices USING (id) LEFT JOIN links USING (id) GROUP BY shopper_id
)
SELECT id AS user_pseudo_id, shoppers.* FROM members JOIN shoppers USING (shopper_id)
