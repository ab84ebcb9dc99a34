-- Views that the cross-check statements share. DuckDB dialect.
WITH
entries AS (
    SELECT *,
        make_timestamp(event_timestamp) AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Taipei' AS local_time,
        list_filter(event_params, lambda p: p.key = 'content')[1].value.string_value AS content,
        list_filter(event_params, lambda p: p.key = 'value')[1].value AS value_entry,
        list_filter(event_params, lambda p: p.key = 'price')[1].value AS price_entry
    FROM app_events
),
log AS (
    SELECT *,
        local_time::DATE AS date,
        date_trunc('week', local_time)::DATE AS local_week,
        date_trunc('week', shard_date)::DATE AS shard_week,
        shard_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' AS in_window,
        event_name = 'session_start' AS is_session,
        event_name = 'ecommerce_purchase' AS is_order,
        list_filter(
            [value_entry.double_value, value_entry.int_value::DOUBLE,
             price_entry.double_value, price_entry.int_value::DOUBLE],
            lambda x: NOT isnan(x) AND x <> 0
        )[1] AS amount
    FROM entries
),
home_clicks AS (
    SELECT *,
        CASE event_name
            WHEN 'mt_home_banner_click' THEN CASE
                WHEN contains(content, 'f幣') THEN 'coin_claim'
                WHEN contains(content, '折價券') THEN 'coupon_claim'
                WHEN contains(content, '生活提案') THEN 'lifestyle_click'
                ELSE 'ad_banner_click' END
            WHEN 'mt_home_promo_click' THEN if(contains(content, '喜好'), 'tag_click', 'deal')
            ELSE if(contains(content, '好康'), 'deal', 'product_click')
        END AS category
    FROM log
    WHERE event_name IN ('mt_home_banner_click', 'mt_home_promo_click', 'mt_home_product_click')
        AND platform IS NOT NULL AND event_timestamp IS NOT NULL AND content IS NOT NULL
),
search_tags AS (
    SELECT *,
        CASE WHEN contains(content, 'history') THEN 'history'
             WHEN contains(content, 'popular') THEN 'popular'
             WHEN contains(content, 'ATT') THEN 'voice'
             ELSE 'unknown' END AS source
    FROM log
    WHERE event_name = 'UIOperation' AND regexp_matches(content, '(?s)search.use')
),
counted_actions AS (
    SELECT * FROM log WHERE platform IS NOT NULL AND event_date IS NOT NULL
),
reported_actions AS (
    SELECT * FROM counted_actions
    WHERE event_name IN ('add_to_cart', 'begin_check', 'ecommerce_purchase', 'search')
),
-- One row per tag or search, with what it adds to the count of a source.
search_ledger AS (
    SELECT shard_date, in_window, platform, source, 1 AS change
    FROM search_tags WHERE platform IS NOT NULL
    UNION ALL
    SELECT shard_date, in_window, platform, 'keyboard', -1
    FROM search_tags WHERE platform IS NOT NULL
    UNION ALL
    SELECT shard_date, in_window, platform, 'keyboard', 1
    FROM counted_actions WHERE event_name = 'search'
),
all_banner_clicks AS (
    SELECT *,
        content[if(contains(content, '@{'), instr(content, '@{') + 2, 2):-2] AS topic,
        coalesce((
            SELECT arg_min(label, rule_id) FROM content_rules
            WHERE rule_set = 'store' AND contains(log.content, needle)
        ), 'Others') AS store
    FROM log
    WHERE event_name = 'mt_home_banner_click' AND contains(content, 'anner@')
),
banner_clicks AS (
    SELECT * FROM all_banner_clicks WHERE topic <> 'null'
),
request_windows AS (
    SELECT request_id,
        coalesce(end_date, (requested_at + INTERVAL 8 HOUR)::DATE) AS last_shard,
        coalesce(start_date, last_shard - 30) AS first_shard
    FROM report_requests
),
line_documents AS (
    SELECT *,
        if(regexp_full_match(table_name, 'events_[0-9]{8}'),
           try_strptime(table_name[8:], '%Y%m%d')::DATE, NULL) AS shard_date,
        if(json_valid(payload), payload, 'null')::JSON AS document
    FROM export_lines
),
checked_lines AS (
    SELECT *,
        CASE
            WHEN shard_date IS NULL THEN 'not_daily'
            WHEN json_type(document) <> 'OBJECT' THEN 'malformed'
            WHEN json_type(document, '$.event_params') NOT IN ('ARRAY', 'NULL')
                OR NOT list_has_all(['OBJECT', 'NULL'],
                    json_type(document, '$.event_params[*]')
                    || json_type(document, '$.event_params[*].value'))
                OR NOT list_has_all(['VARCHAR', 'NULL'],
                    json_type(document,
                        ['$.event_date', '$.event_name', '$.user_pseudo_id', '$.platform'])
                    || json_type(document, '$.event_params[*].key')
                    || json_type(document, '$.event_params[*].value.string_value'))
                OR NOT list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'],
                    json_type(document, '$.event_params[*].value.double_value'))
                OR len(list_filter(
                    [document -> '$.event_timestamp']
                    || (document -> '$.event_params[*].value.int_value'),
                    lambda n: json_type(n) <> 'NULL' AND (json_type(n) NOT IN ('BIGINT', 'UBIGINT')
                        OR try_cast(n::VARCHAR AS BIGINT) IS NULL))) > 0
                THEN 'wrong_type'
            WHEN (document ->> '$.event_name') IS NULL OR (document ->> '$.event_timestamp') IS NULL
                THEN 'incomplete'
        END AS reason
    FROM line_documents
),
delivered_events AS (
    SELECT line_id, table_name, shard_date, unnest(json_transform(document, '{
        "event_date": "VARCHAR", "event_timestamp": "BIGINT", "event_name": "VARCHAR",
        "user_pseudo_id": "VARCHAR", "platform": "VARCHAR",
        "event_params": [{"key": "VARCHAR", "value":
            {"string_value": "VARCHAR", "int_value": "BIGINT", "double_value": "DOUBLE"}}]}'))
    FROM checked_lines WHERE reason IS NULL
)
