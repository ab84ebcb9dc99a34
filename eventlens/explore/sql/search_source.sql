SELECT content, count(*) AS events, source,
    CASE source
        WHEN 'history' THEN '歷史記錄'
        WHEN 'popular' THEN '熱門搜尋'
        WHEN 'voice' THEN '語音輸入'
        ELSE 'Unknown'
    END AS label
FROM search_tags GROUP BY content, source
