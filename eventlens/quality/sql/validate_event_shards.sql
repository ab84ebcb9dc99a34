WITH faults AS (
    SELECT shard_date,
        event_timestamp IS NULL AS no_timestamp,
        event_name IS NULL AS no_name,
        user_pseudo_id IS NULL AS no_user,
        coalesce(platform, '') NOT IN ('ANDROID', 'IOS') AS odd_platform,
        event_date IS DISTINCT FROM strftime(shard_date, '%Y%m%d') AS odd_date,
        content IS NULL AND event_name IN (
            'mt_home_banner_click', 'mt_home_promo_click', 'mt_home_product_click', 'UIOperation'
        ) AS no_content,
        is_order AND amount IS NULL AS no_amount,
        no_timestamp OR no_name OR no_user OR odd_platform OR odd_date OR no_content OR no_amount
            AS faulty
    FROM log
)
SELECT shard_date, count(*) AS events, count(nullif(COLUMNS(* EXCLUDE shard_date), false))
FROM faults GROUP BY shard_date
