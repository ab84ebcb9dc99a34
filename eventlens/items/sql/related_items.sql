WITH interests AS (
    SELECT DISTINCT user_pseudo_id,
        list_filter(event_params, lambda p: p.key = 'item_id')[1].value.int_value AS item
    FROM app_events
    WHERE event_name IN ('view_item', 'add_to_cart', 'ecommerce_purchase')
        AND user_pseudo_id IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS users FROM interests
), pairs AS (
    SELECT one.item AS item_id, other.item AS related_item_id, count(*) AS shared_users,
        one.users AS item_users, other.users AS related_users,
        count(*) / (one.users + other.users - count(*)) AS jaccard
    FROM sized one JOIN sized other USING (user_pseudo_id)
    WHERE one.item <> other.item
    GROUP BY one.item, other.item, one.users, other.users
    HAVING count(*) >= 3
)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY jaccard DESC, related_item_id) AS rank,
    * EXCLUDE item_id
FROM pairs QUALIFY rank <= 10
