SELECT src, dst FROM friend_edges WHERE src <> dst
