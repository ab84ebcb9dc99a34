WITH searched AS (
    SELECT platform, user_pseudo_id, translate(
        trim(list_filter(event_params, lambda p: p.key = 'search_term')[1].value.string_value, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS term
    FROM app_events WHERE event_name = 'search' AND platform IS NOT NULL
)
SELECT platform, row_number() OVER (PARTITION BY platform ORDER BY count(*) DESC, term) AS rank,
    term, count(*) AS searches, count(DISTINCT user_pseudo_id) AS users
FROM searched WHERE term <> '' GROUP BY platform, term QUALIFY rank <= 30
