SELECT platform, source, if(max(change) > 0, sum(change), NULL)::BIGINT AS searches
FROM search_ledger GROUP BY ALL
