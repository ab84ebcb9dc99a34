WITH RECURSIVE
occurrences AS (
    SELECT DISTINCT user_pseudo_id, event_timestamp, event_name, content,
        dense_rank() OVER (ORDER BY event_name, content NULLS FIRST) AS state
    FROM log WHERE user_pseudo_id IS NOT NULL AND date IS NOT NULL AND event_name IS NOT NULL
),
moves AS (
    SELECT state, event_name = 'ecommerce_purchase' AS bought,
        if(lead(event_timestamp) OVER timeline - event_timestamp <= 1800000000,
           lead(state) OVER timeline, NULL) AS successor
    FROM occurrences
    WINDOW timeline AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp, state)
),
states AS (SELECT state, event_name, content, count(*) AS seen FROM occurrences GROUP BY ALL),
-- The chance of first reaching a purchase in exactly so many steps.
arrivals(steps, state, chance) AS (
    SELECT DISTINCT 0, state, 1::DOUBLE FROM moves WHERE bought
    UNION ALL
    SELECT steps + 1, moves.state, sum(chance) / seen
    FROM arrivals JOIN moves ON successor = arrivals.state JOIN states ON states.state = moves.state
    WHERE steps < 10 AND NOT bought GROUP BY steps, moves.state, seen
)
SELECT event_name, content, seen AS occurrences, coalesce(sum(chance), 0) AS probability
FROM states LEFT JOIN arrivals USING (state) GROUP BY event_name, content, seen
