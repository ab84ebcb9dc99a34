SELECT platform, count(*) AS searches FROM search_tags WHERE platform IS NOT NULL GROUP BY ALL
