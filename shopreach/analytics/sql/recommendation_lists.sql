SELECT * FROM ranked_listings WHERE list_position <= 3
