{header_mapping(movie_feed)}
