WITH sources AS (
    SELECT platform, source, if(max(change) > 0, sum(change), NULL)::BIGINT AS searches
    FROM search_ledger WHERE in_window GROUP BY ALL
),
platforms AS (
    SELECT platform, if(bool_or(searches < 0), NULL, sum(searches))::BIGINT AS total
    FROM sources GROUP BY ALL
)
SELECT platform, source, searches,
    round_even(searches / total * 100 * 10, 0) / 10 AS share_pct,
    row_number() OVER (PARTITION BY platform ORDER BY searches DESC NULLS LAST, source) AS rank
FROM sources JOIN platforms USING (platform)
