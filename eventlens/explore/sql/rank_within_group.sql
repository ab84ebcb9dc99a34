SELECT *,
    row_number() OVER (PARTITION BY platform ORDER BY searches DESC NULLS LAST, source) AS rank
FROM (${residual_count})
