SELECT row_number() OVER (ORDER BY clicks DESC, topic, store) AS rank, *
FROM (${count_by_keys}) QUALIFY rank <= 30
