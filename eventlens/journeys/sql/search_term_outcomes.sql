WITH steps AS (
    SELECT DISTINCT user_pseudo_id, event_timestamp, event_name,
        if(event_name = 'search', translate(
            trim(list_filter(event_params, lambda p: p.key = 'search_term')[1].value.string_value, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), NULL) AS term
    FROM app_events
    WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
        AND (event_name = 'view_item' OR term <> '')
),
moves AS (
    SELECT term, lead(term) OVER timeline AS next_term,
        coalesce(lead(event_timestamp) OVER timeline - event_timestamp <= 300000000, false) AS soon
    FROM steps
    WINDOW timeline AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp, event_name, term)
)
SELECT term, count(*) AS searches, count(*) FILTER (soon AND next_term IS NULL) AS viewed,
    count(*) FILTER (soon AND next_term <> term) AS refined,
    count(*) FILTER (NOT soon) AS abandoned,
    (
        SELECT next_term FROM moves AS other
        WHERE other.term = moves.term AND soon AND next_term <> other.term
        GROUP BY next_term ORDER BY count(*) DESC, next_term LIMIT 1
    ) AS usual_refinement
FROM moves WHERE term IS NOT NULL GROUP BY term
