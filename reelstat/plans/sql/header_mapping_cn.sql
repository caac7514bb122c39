{header_mapping(movie_listings)}
