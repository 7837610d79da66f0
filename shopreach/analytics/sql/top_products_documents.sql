SELECT * EXCLUDE (list_position) FROM ranked_listings WHERE list_position <= 5
