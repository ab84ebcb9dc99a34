SELECT platform, source, count(*) AS searches, count(*) / max(totals.searches) AS share
FROM search_tags JOIN (${column_totals}) AS totals USING (platform) GROUP BY platform, source
