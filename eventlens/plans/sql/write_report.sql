FROM (${top_banners})
