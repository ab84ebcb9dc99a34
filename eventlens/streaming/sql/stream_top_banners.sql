FROM (${top_k})
